"""Extract records from fetched and captured web pages, and identify pages still to be fetched."""
