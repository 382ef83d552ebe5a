"""Cleaning, normalization and data quality checks for scraped records."""
