"""Readers and writers: Parquet tables, saved page files, stores and databases."""
