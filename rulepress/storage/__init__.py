"""Storage for intermediate results, incremental tables and individual files."""
