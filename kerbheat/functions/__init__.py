"""Column expressions for geometry, wall-clock time and statistics."""
