"""Temporary JDBC tables for running the database jobs on data stored in Parquet."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugeboard.session import is_local_mode
from gaugeboard.sources.jdbc import Database

JDBC_CONFIG_PREFIX = "spark.gaugeboard.jdbc."
EMBEDDED_URL = "jdbc:derby:memory:gaugeboard;create=true"


def get_session_database(spark: SparkSession) -> Database:
    """Return the database named by ``spark.gaugeboard.jdbc.url``, with its sibling settings as options.

    Without it, a single-process session uses the embedded Derby that ships with Spark. That database
    lives inside one JVM, so executors on a cluster cannot see it and the setting is required there.
    """
    options = {
        name.removeprefix(JDBC_CONFIG_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(JDBC_CONFIG_PREFIX)
    }
    if "url" in options:
        return Database(options.pop("url"), options)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {JDBC_CONFIG_PREFIX}url to a database that all executors can reach"
        )
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", os.devnull
    )
    return Database(EMBEDDED_URL)


@contextmanager
def scratch_table(
    spark: SparkSession, rows: DataFrame | None = None
) -> Iterator[tuple[Database, str]]:
    """Yield the session's database and a unique table name, populating the table with ``rows`` if provided.

    The table is dropped when the block ends, so results must be materialized inside it.
    """
    database = get_session_database(spark)
    table = f"scratch_{uuid.uuid4().hex[:16]}"
    try:
        if rows is not None:
            database.write(rows, table)
        yield database, table
    finally:
        _drop_table_if_exists(spark, database, table)


def _drop_table_if_exists(spark: SparkSession, database: Database, table: str) -> None:
    with database.connect(spark) as connection:
        metadata = connection.getMetaData()
        stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
        with closing(metadata.getTables(None, None, stored_name, None)) as result_set:
            exists = result_set.next()
        if exists:
            connection.createStatement().executeUpdate(f"DROP TABLE {table}")
