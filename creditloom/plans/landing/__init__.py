"""Validation and ingestion of CSV files from the landing zone."""
