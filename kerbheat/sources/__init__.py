"""Readers and writers for trip files, zone files, results and stored tables."""
