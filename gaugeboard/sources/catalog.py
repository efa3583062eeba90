"""Tables in the session's catalog, such as a Hive metastore. Table names are ``database.table``."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gaugeboard.session import scoped_settings
from gaugeboard.sources.folders import Folder

PREVIEW_ROWS = 3
MAX_OPEN_FILES = 32


def is_catalog_persistent(spark: SparkSession) -> bool:
    """Return whether tables created in this session persist after the process exits."""
    uses_hive_metastore = spark.conf.get("spark.sql.catalogImplementation") == "hive"
    return (
        uses_hive_metastore
        or spark.conf.get("spark.sql.catalog.spark_catalog", "builtin") != "builtin"
    )


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the session's warehouse."""
    location_clause = (
        "" if location is None else f" LOCATION {_quote_sql_string(location)}"
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database){location_clause}",
        {"database": database},
    )


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an empty managed Parquet table if it does not exist."""
    partition_clause = (
        f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toNullable().toDDL()}) USING parquet{partition_clause}",
        {"name": table},
    )


def register_external_table(
    spark: SparkSession, table: str, path: str, schema: str
) -> None:
    """Register existing Parquet files as an external table. Dropping the table does not delete the files."""
    spark.catalog.createTable(
        table,
        path=Folder(spark, path).uri,
        source="parquet",
        schema=StructType.fromDDL(schema),
    )


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table, picking up files added by streams or other sessions since the last read."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def preview(spark: SparkSession, table: str, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows without a full table scan."""
    return read_table(spark, table).limit(num_rows)


def save_table(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Save a DataFrame as a new managed table. Fails without changing anything if the table already exists."""
    rebalance_by_partition(df, partition_by).write.saveAsTable(
        table, "parquet", "errorifexists", list(partition_by) or None
    )


def append_table(df: DataFrame, table: str) -> None:
    """Append rows to an unpartitioned table, matching columns by name. Creates the table if it is missing."""
    df.write.saveAsTable(table, "parquet", "append")


def append_partition(
    df: DataFrame, table: str, partition: Mapping[str, object]
) -> None:
    """Append rows to one partition of an existing table, matching the other columns by name.

    Input that already has a partition column is rejected, since its values would be overwritten.
    """
    input_cols = _folded(df.columns)
    partition_cols = _folded(partition)
    if input_cols & partition_cols:
        raise ValueError(
            f"the rows already have the partition columns {sorted(input_cols & partition_cols)}"
        )
    table_cols = df.sparkSession.catalog.listColumns(table)
    if partition_cols != _folded(
        column.name for column in table_cols if column.isPartition
    ):
        raise ValueError(
            f"{table} is not partitioned by exactly {sorted(partition_cols)}"
        )
    expected_cols = _folded(column.name for column in table_cols) - partition_cols
    if input_cols != expected_cols:
        raise ValueError(
            f"{table} takes the columns {sorted(expected_cols)}, not {sorted(input_cols)}"
        )
    output_df = df.withColumns({name: lit(value) for name, value in partition.items()})
    output_df.select(*(column.name for column in table_cols)).write.insertInto(
        table, overwrite=False
    )


def describe_table(
    spark: SparkSession, table: str, partition: str | None = None
) -> dict:
    """Return the catalog metadata for a table or one of its partitions, e.g. ``month=03/day=02``."""
    statement = f"DESCRIBE TABLE EXTENDED IDENTIFIER(:name) {_build_partition_clause(partition) if partition else ''} AS JSON"
    return json.loads(spark.sql(statement, {"name": table}).collect()[0][0])


def is_parquet(metadata: dict) -> bool:
    """Return whether ``describe_table`` metadata describes a Spark or Hive table stored as Parquet."""
    return (
        "parquet"
        in f"{metadata.get('provider')} {metadata.get('input_format')}".lower()
    )


def get_table_location(
    spark: SparkSession, table: str, partition: str | None = None
) -> str:
    """Return the storage location of a table or one of its partitions."""
    return describe_table(spark, table, partition)["location"]


def list_partitions(spark: SparkSession, table: str) -> list[str]:
    """List the partitions registered in the catalog."""
    return [
        name
        for (name,) in spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", {"name": table}
        ).collect()
    ]


def add_partitions(spark: SparkSession, table: str, partitions: Sequence[str]) -> None:
    """Register the given partitions in the catalog, skipping any that already exist."""
    if partitions:
        clauses = " ".join(map(_build_partition_clause, partitions))
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {clauses}",
            {"name": table},
        )


def set_partition_location(
    spark: SparkSession, table: str, partition: str, location: str
) -> None:
    """Atomically point a partition at a new location. Files at the old location are left untouched."""
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) {_build_partition_clause(partition)} SET LOCATION {_quote_sql_string(location)}",
        {"name": table},
    )


def write_partition_folders(
    df: DataFrame, location: str, partition_by: Sequence[str]
) -> None:
    """Append rows as Parquet files in ``column=value`` folders, without updating the catalog."""
    rebalance_by_partition(df, partition_by).write.parquet(
        location, mode="append", partitionBy=list(partition_by)
    )


def register_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Recover partitions missing from the catalog, without modifying their files, and return all partitions."""
    spark.catalog.recoverPartitions(table)
    return spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", {"name": table})


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files; skewed partitions are still split across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers in a ``with`` block, so tasks write partitioned output without sorting it.

    A task falls back to sorting its remaining rows only once it reaches ``MAX_OPEN_FILES`` open files.
    """
    return scoped_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES}
    )


def _folded(names: Iterable[str]) -> set[str]:
    return {name.lower() for name in names}


def _build_partition_clause(partition: str) -> str:
    pairs = (map(unquote, segment.split("=")) for segment in partition.split("/"))
    return f"PARTITION ({', '.join(f'`{column}` = {_quote_sql_string(value)}' for column, value in pairs)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
