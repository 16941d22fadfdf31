"""Table sinks for Parquet folders and SQL databases."""
