"""Readers and writers: CSV exports, Parquet tables, file streams and relational databases."""
