"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gaugeboard.session import is_local_mode, scoped_settings
from gaugeboard.sources.catalog import create_database
from gaugeboard.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if none is set yet.

    On a cluster, configure a directory that all executors can access in ``spark.checkpoint.dir``.
    It is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gaugeboard-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate its lineage with a reliable checkpoint."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but clean up shuffle files immediately so they don't accumulate across large steps."""
    with scoped_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows.select("*"))


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. Unlike a checkpoint, this gives the planner real size statistics."""
    path = Workspace(rows.sparkSession).path("rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` for the duration of a ``with`` block. Lineage is kept, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def reset_plan_statistics(rows: DataFrame) -> DataFrame:
    """Discard the planner's size estimate for ``rows``.

    Checkpoints preserve the estimate, and a join multiplies the estimates of its inputs. In a loop that joins
    its previous result twice, the estimate's digit count doubles on every iteration until planning stalls.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.javaRDD(), rows._jdf.schema()),
        spark,
    )


class Workspace:
    """A unique directory and a lazily created catalog database for the outputs of one run."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.name = f"gaugeboard_{uuid.uuid4().hex[:16]}"
        self.root = Folder(spark, ensure_checkpoint_dir(spark)).child(self.name).uri

    def path(self, name: str) -> str:
        """Return the path of the named output in this workspace."""
        return f"{self.root}/{name}"

    @cached_property
    def database(self) -> str:
        """The catalog database whose managed tables are stored in this workspace."""
        create_database(self.spark, self.name, self.path("warehouse"))
        return self.name

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this workspace's database."""
        return f"{self.database}.{name}"
