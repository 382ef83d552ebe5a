"""Reports on the current facility list, using the latest record for each facility code."""
