"""End-to-end jobs that read from and write to caller-specified directories, topics, tables and databases."""
