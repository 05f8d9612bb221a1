"""Download, validate, profile and ingest published CSV files."""
