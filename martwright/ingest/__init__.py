"""Ingestion jobs that load raw files into tables and quarantine invalid records."""
