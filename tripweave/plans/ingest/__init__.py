"""Validation and ingestion of source files."""
