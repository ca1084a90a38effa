"""Ingestion of raw sheets, workbooks and CSV exports into the staging tables."""
