"""Ingestion and validation of source data before the jobs run."""
