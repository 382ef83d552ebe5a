"""Build, load and query the star schema."""
