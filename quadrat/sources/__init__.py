"""Readers and writers: Parquet tables, delimited text, reports and versioned tables."""
