"""Readers and writers: Parquet tables, CSV files and uploads, JSON lines and relational databases."""
