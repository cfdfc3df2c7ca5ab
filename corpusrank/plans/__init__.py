"""End-to-end jobs that read a folder of Parquet tables and return a result DataFrame."""
