"""Readers and writers for Parquet tables, text file directories, topics, the catalog and relational databases."""
