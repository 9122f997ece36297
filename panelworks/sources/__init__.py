"""Readers for input tables, CSV responses, JSON snapshots and directories of such files."""
