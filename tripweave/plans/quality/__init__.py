"""Data quality checks and audits for the raw and published tables."""
