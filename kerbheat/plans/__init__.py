"""Query plan helpers for running at scale: size-checked broadcast joins, salting, ranking and checkpointing."""
