"""Incremental table updates and change tracking across crawls."""
