"""Readers for the raw inputs: Parquet datasets, JSON files and CSV files."""
