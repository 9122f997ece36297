"""Batch jobs that write to the lake: raw snapshots (bronze), clean tables (silver) and features (gold)."""
