"""Batch jobs that validate stored tables and pending writes against the schema's constraints."""
