"""Validation of raw CSV uploads and ingestion into typed records."""
