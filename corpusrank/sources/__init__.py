"""Readers and writers for text formats and versioned Parquet tables."""
