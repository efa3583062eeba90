"""Parquet tables with atomic, idempotent writes of numbered batches.

Plain Parquet has no ``MERGE`` and no transactions. Each batch is committed as one subfolder, so an
interrupted write leaves the table unchanged, and a replayed batch is detected by its number. The
subfolders are nested with a small fan-out, so finding the latest batch never requires a full listing.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import LongType, StructField, StructType

from gaugeboard.sources.folders import Folder
from gaugeboard.workspace import cached

MAX_FOLDERS = 16

_BATCH_COLUMN = "batch_no"
_NUMBERED_DIR_GLOB = "[0-9]*"
_DIR_FANOUT = 32
_AFTER_SEPARATOR = "-after-"
_MAX_FILTER_KEYS = 1000


class BatchTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)

    def claim(self, writer_id: str) -> None:
        """Reserve the table for a single writer. Others are rejected, as their batches would be mistaken for replays."""
        if self.folder.keep_first("_writer", writer_id) != writer_id:
            raise ValueError(
                f"{self.folder.uri} belongs to a stream with another checkpoint"
            )

    def read(self) -> DataFrame:
        """Return the table's rows."""
        return self.history().drop(_BATCH_COLUMN)

    def history(self) -> DataFrame:
        """Return every row ever written, with its ``batch_no``."""
        return self._scan([] if self.last_batch() is None else [self.folder])

    def last_batch(self) -> int | None:
        """Return the highest committed batch number, or ``None`` for a new table."""
        latest_folder = next(_iter_folders_newest_first(self.folder, depth=3), None)
        return (
            None
            if latest_folder is None
            else int(latest_folder.name.partition(_AFTER_SEPARATOR)[0])
        )

    def has(self, batch_no: int) -> bool:
        """Return whether the batch has been committed."""
        return self._find(batch_no) is not None

    def write(self, df: DataFrame, batch_no: int) -> bool:
        """Commit a batch and return ``True``, or ``False`` if it is already committed. Batch numbers must increase."""
        last_batch_no = self.last_batch()
        if last_batch_no is not None and batch_no <= last_batch_no:
            if self.has(batch_no):
                return False
            raise ValueError(
                f"batch {batch_no} comes too late: {self.folder.uri} already holds batch {last_batch_no}"
            )
        columns = (col(field.name).cast(field.dataType) for field in self.schema)
        df, parent_batch_no = self._compacted(
            df.select(*columns, lit(batch_no).cast("long").alias(_BATCH_COLUMN)),
            last_batch_no,
        )
        parent_suffix = (
            "" if parent_batch_no is None else f"{_AFTER_SEPARATOR}{parent_batch_no}"
        )
        self.folder.add_parquet(
            f"{_get_batch_group_path(batch_no)}/{batch_no:019}{parent_suffix}", df.write
        )
        return True

    def _compacted(
        self, df: DataFrame, last_batch_no: int | None
    ) -> tuple[DataFrame, int | None]:
        """Return the rows to write and the parent batch number: the latest batch not compacted into those rows."""
        return df, last_batch_no

    def _find(self, batch_no: int) -> Folder | None:
        return next(
            self.folder.child(_get_batch_group_path(batch_no)).descending(
                f"{batch_no:019}*"
            ),
            None,
        )

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_BATCH_COLUMN, LongType())])
        if not folders:
            return self.spark.range(0).select(
                *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
            )
        return self.spark.read.schema(schema).parquet(
            *(folder.uri for folder in folders), recursiveFileLookup=True
        )


class CompactedTable(BatchTable, ABC):
    """A merge-on-read table that combines its batches into one row per key.

    Files are sorted by the first key. A reader opens at most ``max_folders`` folders. At that limit, the
    next write compacts the newest folders into its batch. Compaction stops at any folder over twice the
    combined size of all newer ones, so write amplification is logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_folders: int = MAX_FOLDERS,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.max_folders = max_folders

    def read(self) -> DataFrame:
        """Return the table's rows. Filters on the first key are pushed down to the scan."""
        live_folders = self.live_folders()
        df = self._scan(live_folders)
        return (self._folded(df) if len(live_folders) > 1 else df).drop(_BATCH_COLUMN)

    def live_folders(self) -> list[Folder]:
        """Return the subfolders in the current snapshot, newest first. A retention job may clear all others."""
        return list(self._chain(self.last_batch()).values())

    @abstractmethod
    def _folded(self, df: DataFrame) -> DataFrame:
        """Merge the input into one row per key, preserving its columns."""

    def _chain(self, batch_no: int | None) -> dict[int, Folder]:
        folders_by_batch = {}
        while batch_no is not None:
            folders_by_batch[batch_no] = self._find(batch_no)
            parent_batch_no = folders_by_batch[batch_no].name.partition(
                _AFTER_SEPARATOR
            )[2]
            batch_no = int(parent_batch_no) if parent_batch_no else None
        return folders_by_batch

    def _compacted(
        self, df: DataFrame, last_batch_no: int | None
    ) -> tuple[DataFrame, int | None]:
        folders_by_batch = self._chain(last_batch_no)
        if len(folders_by_batch) < self.max_folders:
            return df.sortWithinPartitions(self.keys[0]), last_batch_no
        folders_to_compact = []
        total_bytes = 0
        parent_batch_no = None
        for batch_no, folder in folders_by_batch.items():
            if folders_to_compact and folder.size() > 2 * total_bytes:
                parent_batch_no = batch_no
                break
            folders_to_compact.append(folder)
            total_bytes += folder.size()
        return (
            self._folded(self._scan(folders_to_compact).union(df)).orderBy(*self.keys),
            parent_batch_no,
        )


class UpsertTable(CompactedTable):
    """A table that upserts each batch, inserting new keys and replacing the rows of existing ones."""

    def touched_by(self, df: DataFrame) -> DataFrame:
        """Return the existing rows whose first key occurs in ``df``, using predicate pushdown where possible."""
        key_col = col(self.keys[0])
        distinct_keys_df = df.select(col(self.keys[0]).alias("_touched")).distinct()
        key_values = [value for (value,) in distinct_keys_df.take(_MAX_FILTER_KEYS + 1)]
        if len(key_values) <= _MAX_FILTER_KEYS and None not in key_values:
            return self.read().filter(key_col.isin(key_values))
        return self.read().join(
            distinct_keys_df, key_col.eqNullSafe(col("_touched")), "left_semi"
        )

    def merge(self, df: DataFrame, batch_no: int, agg_exprs: Sequence[Column]) -> bool:
        """Like ``write``, but first aggregate ``df`` with the existing rows for the same keys using ``agg_exprs``."""
        with cached(df):
            existing_df = self.touched_by(df).withColumn("_touched", lit(False))
            union_df = existing_df.unionByName(df.withColumn("_touched", lit(True)))
            merged_df = union_df.groupBy(*self.keys).agg(
                *agg_exprs, F.max("_touched").alias("_touched")
            )
            return self.write(merged_df.filter("_touched"), batch_no)

    def _folded(self, df: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(_BATCH_COLUMN))
        )
        return df.withColumn("_age", recency_rank).filter(col("_age") == 1).drop("_age")


class AdditiveTable(CompactedTable):
    """A table whose batches hold deltas that are summed per key, so writers need not read the current values."""

    def _folded(self, df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        )
        return (
            df.groupBy(*self.keys)
            .agg(*sum_exprs, F.max(_BATCH_COLUMN).alias(_BATCH_COLUMN))
            .select(*df.columns)
        )


def _get_batch_group_path(batch_no: int) -> str:
    return f"{batch_no // _DIR_FANOUT**3:015}/{batch_no // _DIR_FANOUT**2 % _DIR_FANOUT:02}/{batch_no // _DIR_FANOUT % _DIR_FANOUT:02}"


def _iter_folders_newest_first(folder: Folder, depth: int) -> Iterator[Folder]:
    for subfolder in folder.descending(_NUMBERED_DIR_GLOB):
        yield from (
            _iter_folders_newest_first(subfolder, depth - 1) if depth else [subfolder]
        )
