"""A landing folder for incoming rows, which streams read in bounded micro-batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import StructType

from gaugeboard.sources.folders import Folder

MAX_ROWS_PER_FILE = 100_000


class Inbox:
    """An append-only folder of Parquet files, written with at most ``file_rows`` rows per file."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_rows: int = MAX_ROWS_PER_FILE,
    ):
        self.spark = spark
        self.schema = schema
        self.file_rows = file_rows
        self.folder = Folder(spark, path)
        self.folder.create()

    def deliver(self, df: DataFrame, delivery_id: str | None = None) -> None:
        """Append rows atomically. Passing a ``delivery_id`` makes the write idempotent across retries."""
        folder_name = f"delivery-{delivery_id or uuid.uuid4().hex}"
        if not self.folder.child(folder_name).exists():
            self.folder.add_parquet(
                folder_name, df.write.option("maxRecordsPerFile", self.file_rows)
            )

    def read(self) -> DataFrame:
        """Return all rows delivered so far."""
        return self.spark.read.schema(self.schema).parquet(
            self.folder.uri, recursiveFileLookup=True
        )

    def stream(self, max_rows: int | None = None, strict: bool = True) -> DataFrame:
        """Stream the rows, oldest files first, with at most ``max_rows`` per micro-batch.

        Spark rate-limits file streams by file count, so the row limit is divided evenly among a batch's files.
        An oversized file fails the stream, regardless of which writer produced it. With ``strict=False`` such
        files are allowed, for consumers that split batches themselves.
        """
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if max_rows is None:
            return reader.parquet(self.folder.uri)
        max_files = max(max_rows // self.file_rows, 1)
        stream_df = reader.option("maxFilesPerTrigger", max_files).parquet(
            self.folder.uri
        )
        if not strict:
            return stream_df
        error_message = concat(
            lit(f"a batch of {max_rows} rows cannot take the long file "),
            "_metadata.file_path",
        )
        within_limit = when(
            col("_metadata.row_index") < max_rows // max_files, True
        ).otherwise(raise_error(error_message))
        return stream_df.filter(within_limit)
