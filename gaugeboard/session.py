"""Helpers to build a SparkSession and to read or temporarily override its configuration."""

from __future__ import annotations

import math
import re
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

Code = TypeVar("Code", bound=Callable)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MIN_PARTITIONS = 4

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These three settings reduce planning and codegen overhead, which iterative jobs and streams incur at every step.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "gaugeboard",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession for the library's jobs. The defaults do not affect job results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_partition_count(
    spark: SparkSession, total_size: int, size_per_partition: int
) -> int:
    """Return a partition count for a known workload size, capped at the session's shuffle partition count."""
    return min(
        get_shuffle_partitions(spark),
        max(MIN_PARTITIONS, math.ceil(total_size / size_per_partition)),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if automatic broadcast joins are disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_iterative_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create an isolated session for an iterative job, with the settings of ``spark`` and a fixed partition count.

    With adaptive query execution disabled, checkpoints preserve their partitioning, so the static side
    of a repeated join is shuffled once and a chain of steps runs as one job. Identical steps also reuse
    generated code. Concurrent queries on ``spark`` are not affected.
    """
    overrides = {
        SHUFFLE_PARTITIONS: str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind the logical plan of ``df`` to another session in the same application. No data is computed or copied."""
    view_name = f"gaugeboard_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def runs_in_tasks(code: Code) -> Code:
    """Register the callable's module for pickling by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[code.__module__])
    return code
