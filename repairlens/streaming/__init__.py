"""Structured Streaming forms of the ingest, row-local checks and status lookups."""
