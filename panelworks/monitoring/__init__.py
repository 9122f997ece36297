"""Audits of the daily runs, covering fetches, stored objects and data integrity."""
