"""Small-file compaction for partitioned Parquet tables, leaving the data unchanged."""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    nullif,
    pmod,
    xxhash64,
)

from gaugeboard.sources import catalog
from gaugeboard.sources.folders import Folder

SMALL_FILE_BYTES = 16_000_000
TARGET_FILE_BYTES = 256_000_000

# Placeholder for a null value in a partition name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_REPORT_SCHEMA = (
    "_values ARRAY<STRING>, files_before LONG, bytes_before LONG, files_after LONG"
)


@dataclass(frozen=True)
class Partition:
    """A partition's ``name``, such as ``work_date=2020-03-02``, and the sizes of its data ``files`` by name."""

    name: str
    files: dict[str, int]

    @classmethod
    def measure(cls, spark: SparkSession, table: str, name: str) -> Partition:
        """Return a snapshot of the partition's current data files and their sizes."""
        return cls(
            name,
            Folder(spark, catalog.get_table_location(spark, table, name)).data_files(),
        )

    @property
    def size(self) -> int:
        """The total size of the data files in bytes."""
        return sum(self.files.values())

    @property
    def values(self) -> list[str]:
        """The partition column values as strings."""
        return [unquote(segment.partition("=")[2]) for segment in self.name.split("/")]


def compact_table(
    spark: SparkSession,
    table: str,
    small_file_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact partitions with multiple files averaging under ``small_file_bytes`` into files of about ``target_bytes``.

    A single job writes these partitions to a new hidden folder. After row counts and checksums are verified,
    each partition's catalog location is swapped atomically, so an interruption cannot lose or duplicate rows.
    The old files are retained for in-flight readers. Only compact partitions with no active writers; a
    partition is skipped if a concurrent modification is detected.

    Returns each partition's columns, ``files_before``, ``bytes_before`` and ``files_after``.
    """
    metadata = catalog.describe_table(spark, table)
    partition_cols = metadata.get("partition_columns")
    if not partition_cols or not catalog.is_parquet(metadata) or target_bytes < 1:
        raise ValueError(
            "compaction needs a partitioned Parquet table and a positive target size"
        )
    partitions = [
        Partition.measure(spark, table, name)
        for name in catalog.list_partitions(spark, table)
    ]
    fragmented = [
        part
        for part in partitions
        if len(part.files) > 1 and part.size < small_file_bytes * len(part.files)
    ]
    files_after = {part.name: len(part.files) for part in partitions}

    if fragmented:
        output_dir = Folder(spark, metadata["location"]).child(
            f"_compacted/{uuid.uuid4().hex}"
        )
        _rewrite_partitions(
            catalog.read_table(spark, table),
            partition_cols,
            fragmented,
            target_bytes,
            output_dir,
        )
        for part in fragmented:
            compacted_dir = output_dir.child(part.name)
            if (
                compacted_dir.exists()
                and Partition.measure(spark, table, part.name) == part
            ):
                catalog.set_partition_location(
                    spark, table, part.name, compacted_dir.uri
                )
                files_after[part.name] = len(compacted_dir.data_files())

    report_rows = [
        (part.values, len(part.files), part.size, files_after[part.name])
        for part in partitions
    ]
    report_df = spark.createDataFrame(report_rows, _REPORT_SCHEMA)
    schema = spark.table(table).schema
    values = (
        nullif(col("_values")[index], lit(NULL_PARTITION))
        for index in range(len(partition_cols))
    )
    typed_values = (
        value.cast(schema[name].dataType).alias(name)
        for name, value in zip(partition_cols, values)
    )
    return report_df.select(*typed_values, *report_df.columns[1:])


def _rewrite_partitions(
    df: DataFrame,
    partition_cols: list[str],
    partitions: list[Partition],
    target_bytes: int,
    output_dir: Folder,
) -> None:
    partition_key = array(
        *(
            coalesce(col(name).cast("string"), lit(NULL_PARTITION))
            for name in partition_cols
        )
    )
    keys = [lit(part.values) for part in partitions]
    file_counts = [math.ceil(part.size / target_bytes) for part in partitions]
    df = df.filter(partition_key.isin(keys))

    # Salt by source file and row index: this spreads even duplicate rows and, unlike rand(), is deterministic on retry.
    salt = xxhash64("_metadata.file_path", "_metadata.row_index")
    *file_offsets, total_files = accumulate(file_counts, initial=0)
    file_offset, file_count = (
        map_from_arrays(array(*keys), lit(values))[partition_key]
        for values in (file_offsets, file_counts)
    )
    # Use one task per output file, so each task streams its rows straight to that file.
    repartitioned_df = df.withColumn(
        "_file", (file_offset + pmod(salt, file_count)).cast("int")
    ).repartitionById(total_files, "_file")
    with catalog.concurrent_output_writers(df.sparkSession):
        repartitioned_df.drop("_file").write.option("maxRecordsPerFile", 0).parquet(
            output_dir.uri, partitionBy=partition_cols
        )

    written_df = df.sparkSession.read.schema(df.schema).parquet(output_dir.pattern)
    if _compute_partition_checksums(df, partition_cols) != _compute_partition_checksums(
        written_df.select(*df.columns), partition_cols
    ):
        raise RuntimeError(
            f"the rows in {output_dir.uri} differ from the table's, which is unchanged"
        )


def _compute_partition_checksums(
    df: DataFrame, partition_cols: list[str]
) -> set[tuple]:
    """Return each partition's row count and sum of row hashes. The hashes include a null flag for each column."""
    hash_inputs: list[Column] = [
        expr for name in df.columns for expr in (df[name], df[name].isNull())
    ]
    return set(
        df.groupBy(*partition_cols)
        .agg(count("*"), F.sum(xxhash64(*hash_inputs).cast("decimal(38, 0)")))
        .collect()
    )
