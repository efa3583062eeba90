"""Predefined queries over a directory of Parquet tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Queries
write only to a new ``Workspace``, so calls are isolated from each other and never modify their input.
Each module has a companion ``*_sql`` module with equivalent reference queries in DuckDB SQL.
"""
