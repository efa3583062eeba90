"""Skew-tolerant joins that stay parallel when a single key holds a large fraction of the rows."""

from __future__ import annotations

import copy
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from gaugeboard.functions.numbers import floor_to_multiple, bucket_starts
from gaugeboard.operators.ordering import top_k
from gaugeboard.session import get_broadcast_threshold, get_shuffle_partitions
from gaugeboard.workspace import materialize, reset_plan_statistics

_WORD_BYTES = 8
_SPLITS_PER_TASK = 4
_TOLERANCES_PER_BUCKET = 16


class LookupTable:
    """A table with one row per key, materialized and measured once, for joining onto larger tables.

    It is broadcast if its measured size is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise
    it is shuffled, and the hot keys of the other side are salted across many tasks.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        same_keys_as: LookupTable | None = None,
    ):
        """Pass ``same_keys_as`` to reuse the size of a lookup that differs only in fixed-width values."""
        self.keys = list(keys)
        self.rows = reset_plan_statistics(materialize(rows))
        if same_keys_as is None:
            row_bytes = sum(
                (_field_bytes(field) for field in rows.schema),
                lit(_WORD_BYTES).cast("long"),
            )
            self.row_count, self.size = self.rows.agg(
                count("*"), coalesce(F.sum(row_bytes), lit(0))
            ).first()
        else:
            self.row_count = same_keys_as.row_count
            self.size = same_keys_as.size

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within the session's broadcast threshold."""
        return self.size <= get_broadcast_threshold(self.rows.sparkSession)

    def select(self, *value_cols: str) -> LookupTable:
        """Return a copy with only the keys and ``value_cols``, without recomputing the lookup."""
        projected = copy.copy(self)
        projected.rows = self.rows.select(*self.keys, *value_cols)
        return projected

    def attach(
        self,
        facts: DataFrame,
        how: Literal["inner", "left"] = "inner",
        splits: DataFrame | None = None,
        **renames: str,
    ) -> DataFrame:
        """Join onto ``facts`` after applying ``renames`` to this table's columns, including the join keys.

        In a loop, pass ``splits`` from ``compute_skew_splits`` so that hot keys are detected only once.
        """
        rows = self.rows.toDF(*(renames.get(name, name) for name in self.rows.columns))
        keys = [renames.get(key, key) for key in self.keys]
        if self.fits_broadcast:
            return facts.join(broadcast(rows), keys, how)
        return salted_join(facts, rows, keys, how, splits)


def compute_skew_splits(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the number of salt buckets for each of the most frequent keys.

    The r-th most frequent key holds at most 1/r of the rows, so splitting it n/r ways leaves no
    bucket above 1/n. n is a small multiple of the shuffle partition count, so the buckets hash
    evenly across partitions. The result has at most n fixed-width rows, so it can be broadcast.
    """
    max_splits = get_shuffle_partitions(facts.sparkSession) * _SPLITS_PER_TASK
    key_counts = facts.groupBy(xxhash64(*keys).alias("_key_hash")).count()
    hot_keys = top_k(key_counts, [desc("count"), "_key_hash"], max_splits)
    return materialize(
        hot_keys.select("_key_hash", ceil(max_splits / col("place")).alias("_splits"))
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    splits: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join ``lookup`` onto ``facts``, salting each hot key of ``facts`` across many tasks."""
    key_hash = xxhash64(*keys).alias("_key_hash")
    splits = broadcast(compute_skew_splits(facts, keys) if splits is None else splits)
    split_count = coalesce("_splits", lit(1))

    def with_splits(rows: DataFrame) -> DataFrame:
        return (
            rows.select("*", key_hash)
            .join(splits, "_key_hash", "left")
            .drop("_key_hash")
        )

    # The partition id spreads out duplicate rows and, unlike a random salt, is stable across task retries.
    salt = pmod(xxhash64(*facts.columns, spark_partition_id()), split_count)
    salted = with_splits(facts).withColumn("_salt", salt).drop("_splits")
    cast_lookup = lookup.withColumns(
        {key: col(key).cast(facts.schema[key].dataType) for key in keys}
    )
    replicated = (
        with_splits(cast_lookup)
        .withColumn("_salt", explode(sequence(lit(0), split_count - 1)))
        .drop("_splits")
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
) -> DataFrame:
    """Join each event to the latest state for its key, looking back at most ``tolerance``.

    ``time_col`` must be an integer column in both tables, and ``states`` must be unique per key and time.
    Unmatched events get nulls. Rows are partitioned into time buckets, and states near the end of a
    bucket are replicated into the next, so a hot key is distributed over its whole time range.
    """
    bucket_width = max(tolerance, 1) * _TOLERANCES_PER_BUCKET
    timestamp = col(time_col)
    value_cols = [name for name in states.columns if name not in (*keys, time_col)]
    state_buckets = bucket_starts(timestamp, timestamp + tolerance, bucket_width)
    bucketed_states = states.dropna(subset=[*keys, time_col]).select(
        *keys,
        time_col,
        explode(state_buckets).alias("_bucket"),
        struct(time_col, *value_cols).alias("_state"),
    )
    merged = events.withColumn(
        "_bucket", floor_to_multiple(timestamp, bucket_width)
    ).unionByName(bucketed_states, allowMissingColumns=True)

    is_event = col("_state").isNull()
    window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(time_col, is_event)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = merged.withColumn(
        "_latest", last("_state", ignorenulls=True).over(window)
    ).filter(is_event)
    latest = col("_latest")
    within_tolerance = timestamp - latest[time_col] <= tolerance
    return matched.select(
        *events.columns,
        *(when(within_tolerance, latest[name]).alias(name) for name in value_cols),
    )


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        raise TypeError(f"cannot measure the nested column {field.name}")
    if isinstance(field.dataType, (StringType, BinaryType)):
        return coalesce(octet_length(field.name), lit(0)) + 2 * _WORD_BYTES
    return lit(_WORD_BYTES)
