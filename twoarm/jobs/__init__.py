"""Ingestion, reporting and table maintenance jobs that read and write caller-supplied paths."""
