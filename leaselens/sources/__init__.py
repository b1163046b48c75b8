"""Readers and writers: typed Parquet tables and saved XML responses."""
