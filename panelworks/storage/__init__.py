"""Storage for output tables, raw snapshots and intermediate results."""
