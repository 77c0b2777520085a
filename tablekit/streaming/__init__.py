"""Incremental reports over record streams."""
