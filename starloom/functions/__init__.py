"""Column expressions for cleaning, list and CSV parsing, text normalization and distances."""
