"""Readers and writers for input tables, raw CSV files and relational databases."""
