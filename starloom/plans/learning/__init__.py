"""Models that impute and validate facility data, trained with Spark on the full list."""
