"""Data sources: the landing directory, delivered CSV files, Parquet tables and scratch storage."""
