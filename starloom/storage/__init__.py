"""Storage for intermediate results and for sets of tables that are published together."""
