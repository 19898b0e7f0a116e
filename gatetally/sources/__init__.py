"""Readers and writers for text file directories, Parquet tables, CSV, databases and web sources."""
