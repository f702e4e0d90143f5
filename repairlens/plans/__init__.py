"""The audit: prepared tables, status lookups, checks, findings, runs and reports."""
