"""Structured Streaming jobs that update tables incrementally as input files arrive.

Publishers restate past years and uploads can arrive days late, so no job uses a watermark: rows are never
dropped for arriving late. Spark can replay the last batch after a restart, so every sink here is idempotent.
"""
