"""Resample sources to target weights with entropy balancing, using only built-in DataFrame functions.

Entropy balancing (Hainmueller, Political Analysis 2012) finds the sampling rates closest in relative entropy to
sampling each document once, subject to every source meeting its token target. The rates are ``exp(tilt * size)``,
capped at the copy limit, with one exponential tilt parameter per source. The tilts minimize a convex dual whose
gradient is the token surplus and whose Hessian is diagonal, so each Newton step is a single aggregation.

The tilt is multiplied by size, so long documents are dropped first when downsampling and repeated first when
upsampling. Rates are rounded to integer copy counts by Pareto sampling (Rosén, 1997), with a cutoff where the source
meets its target. If a long document at the cutoff causes a source to miss its target, a new cutoff is computed for
the shorter documents to compensate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    nullif,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gaugeboard.operators.joins import salted_join
from gaugeboard.operators.ordering import (
    RunningAggregate,
    with_global_row_number,
    with_running_aggregates,
)
from gaugeboard.session import get_broadcast_threshold, estimate_partition_count
from gaugeboard.workspace import materialize, materialize_as_parquet

TOLERANCE = 1e-6
MAX_ITERATIONS = 100
# Stop refining a source's cutoffs once its rounding error is within this fraction of its target.
ROUNDING_TOLERANCE = 0.005

_ROWS_PER_TASK = 500_000
# Estimated row size: per-source statistics plus up to 64 cutoffs, one for each halving of a 64-bit size.
_SOURCE_ROW_BYTES = 128 + 64 * 32

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace. Return 0 for null text."""
    return coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Assign weights by source name. Unlisted sources, including null, get ``default``."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(weight_map[col("source")], lit(float(default)))
    )


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Assign weights by cycling through ``pattern``, with sources sorted in code point order, nulls last."""
    weight = get(
        lit([float(weight) for weight in pattern]),
        ((col("_place") - 1) % len(pattern)).cast("int"),
    )
    order = [asc_nulls_last("source")]
    return (
        lambda sources: with_global_row_number(sources, order, "_place")
        .withColumn("weight", weight)
        .drop("_place")
    )


class SourceMix:
    """Per-document sampling plan, fitted on all rows of ``doc_id``, ``source`` and ``size`` (in tokens).

    A token budget of ``volume_ratio`` times the total size is allocated to sources by weight. Each target is capped
    at ``max_copies`` times the source's size, and the excess is redistributed. A source's sampled token count
    differs from its target by at most half the size of one document or one group of duplicate rows, and by less when
    re-rounding shorter documents helps. The result is deterministic for the same rows and ``seed``.

    Null is treated as a regular source. Documents with a zero or null size are sampled once. Rows with the same ID,
    source and size each get the same number of copies. Other columns are ignored, and empty input gives an empty mix.
    """

    def __init__(
        self,
        sizes: DataFrame,
        weight_fn: WeightFunction,
        volume_ratio: float = 1.0,
        max_copies: int = 4,
        seed: int = 0,
    ):
        if volume_ratio < 0 or max_copies < 1:
            raise ValueError(
                "the volume must not be negative, and max_copies must be at least 1"
            )
        self.max_copies, self.seed = max_copies, seed
        spark = sizes.sparkSession
        df = sizes.select(*_input_columns(col("size")), "source")
        histogram = materialize(df.groupBy("_source", "source", "size").count())
        n_partitions = estimate_partition_count(
            spark, histogram.count(), _ROWS_PER_TASK
        )

        nonzero_size = nullif("size", lit(0))
        sources = histogram.groupBy("_source", "source").agg(
            F.sum(col("size") * col("count")).alias("source_size"),
            F.sum(F.pow(nonzero_size, 2) * col("count")).alias("_squares"),
            F.min(nonzero_size).alias("_shortest"),
            F.max(nonzero_size).alias("_longest"),
        )
        sources = materialize(weight_fn(sources).coalesce(n_partitions))
        source_bytes = (
            sources.agg(F.sum(octet_length("_source") + _SOURCE_ROW_BYTES)).first()[0]
            or 0
        )
        self._fits_broadcast = source_bytes <= get_broadcast_threshold(spark)

        targets = _with_token_targets(sources, volume_ratio, max_copies)
        tilts = self._balance(
            histogram.drop("source").coalesce(n_partitions), targets, n_partitions
        )
        self.sources = self._with_cuts(df, tilts, n_partitions)

    def decisions(self, sizes: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` for every row."""
        joined_df = self._attach(
            sizes.select(*_input_columns(col("size"))), self.sources
        )
        rate = self._rate().alias("rate")
        copies = self._copies().alias("copies")
        return joined_df.select("doc_id", "size", "source_size", "target", rate, copies)

    def apply(self, documents: DataFrame, size: Column) -> DataFrame:
        """Repeat or drop each row according to its sampled copy count, preserving all columns."""
        joined_df = self._attach(
            documents.select(struct("*").alias("_row"), *_input_columns(size)),
            self.sources,
        )
        return joined_df.select(
            "_row", explode(array_repeat(lit(0), self._copies()))
        ).select("_row.*")

    def _attach(self, df: DataFrame, sources: DataFrame) -> DataFrame:
        if self._fits_broadcast:
            return df.join(broadcast(sources), "_source")
        return salted_join(df, sources, ["_source"])

    def _rate(self) -> Column:
        return least(exp(col("tilt") * col("size")), lit(float(self.max_copies)))

    def _ticket(self) -> Column:
        """Return the Pareto sampling key, or null for an integer rate. Lower keys get an extra copy first."""
        probability = self._rate() - floor(self._rate())
        uniform = (
            shiftrightunsigned(xxhash64(lit(self.seed), "doc_id", "size"), 12) + 0.5
        ) / 2**52
        return try_divide(uniform * (1 - probability), (1 - uniform) * probability)

    def _copies(self) -> Column:
        cutoff = get(
            F.filter("cuts", lambda entry: col("size") < entry.below), 0
        ).cutoff
        return (
            floor(self._rate()) + when(self._ticket() <= cutoff, 1).otherwise(0)
        ).cast("int")

    def _balance(
        self, histogram: DataFrame, targets: DataFrame, n_partitions: int
    ) -> DataFrame:
        """Solve for each source's tilt with Newton's method, using bisection when a step would leave the bracket."""
        tilt = col("tilt")
        target = col("target")
        size = col("size")
        log_ratio = log(try_divide(target, "source_size"))
        bounds = [log_ratio / col("_shortest"), log_ratio / col("_longest")]
        initial_tilt = (
            when(target <= 0, -1000.0)
            .when(
                target >= self.max_copies * col("source_size"),
                math.log(self.max_copies) + 1,
            )
            .otherwise(log_ratio * col("source_size") / col("_squares"))
        )
        source_cols = ["_source", "source_size", "target"]
        state = targets.select(
            *source_cols,
            initial_tilt.alias("tilt"),
            least(*bounds).alias("low"),
            greatest(*bounds).alias("high"),
        )

        expected_tokens = col("count") * size * self._rate()
        gradient = col("tokens") - target
        is_active = F.abs(gradient) > TOLERANCE * target
        low = when(gradient < 0, tilt).otherwise(col("low"))
        high = when(gradient > 0, tilt).otherwise(col("high"))
        newton = tilt - try_divide(gradient, "hessian")
        next_tilt = (
            when(~is_active, tilt)
            .when(newton.between(low, high), newton)
            .otherwise((low + high) / 2)
        )
        for _ in range(MAX_ITERATIONS):
            totals = (
                self._attach(histogram, state)
                .groupBy(*source_cols, "tilt", "low", "high")
                .agg(
                    F.sum(expected_tokens).alias("tokens"),
                    F.sum(
                        when(self._rate() < self.max_copies, expected_tokens * size)
                    ).alias("hessian"),
                )
            )
            next_state = totals.select(
                *source_cols,
                next_tilt.alias("tilt"),
                low.alias("low"),
                high.alias("high"),
                is_active.alias("open"),
            )
            state = materialize(next_state.coalesce(n_partitions))
            if not state.filter("open").count():
                return state.select(*source_cols, "tilt")
        raise RuntimeError(f"the tilts have not settled after {MAX_ITERATIONS} steps")

    def _with_cuts(
        self, df: DataFrame, tilts: DataFrame, n_partitions: int
    ) -> DataFrame:
        """Add each source's sampling cutoffs as ``cuts``, latest first.

        A document uses the latest cutoff whose size limit (``below``) exceeds its size. Only documents shorter than
        twice the rounding error can reduce it. The error never increases and the limit at least halves on each
        iteration, so few cutoffs are needed. A source that is large relative to its documents needs only one.
        """
        size_limit = col("below")
        error = F.abs(col("taken") - col("target"))
        infinity = lit(math.inf)
        is_active = (error > ROUNDING_TOLERANCE * col("target")) & (error < col("miss"))
        cutoffs = when(size_limit.isNull(), col("cuts")).otherwise(
            array_prepend("cuts", struct("below", "cutoff"))
        )
        updates = {
            "cuts": cutoffs,
            "below": when(is_active, least(2 * error, size_limit / 2)),
            "miss": error,
        }

        empty_cutoffs = array().cast("ARRAY<STRUCT<below: DOUBLE, cutoff: DOUBLE>>")
        state = tilts.withColumns(
            {"cuts": empty_cutoffs, "below": infinity, "miss": infinity}
        )
        while (active_sources := state.filter(size_limit.isNotNull())).count():
            cutoffs_df = self._attach(df, active_sources).transform(self._cutoffs)
            next_state = (
                state.join(cutoffs_df, "_source", "left")
                .withColumns(updates)
                .select(state.columns)
            )
            state = materialize_as_parquet(next_state.coalesce(n_partitions))
        return state.drop("below", "miss")

    def _cutoffs(self, df: DataFrame) -> DataFrame:
        """Return each source's cutoff and resulting token count.

        The cutoff is the largest sampling key, among documents below the size limit, that reduces the rounding error.
        """
        size = col("size")
        is_eligible = col("size") < col("below")
        grouped_df = df.groupBy(
            "_source", "target", when(is_eligible, self._ticket()).alias("ticket")
        ).agg(
            F.sum(size).alias("extra"),
            F.sum(
                size * when(is_eligible, floor(self._rate())).otherwise(self._copies())
            ).alias("whole"),
        )
        cumulative_df = with_running_aggregates(
            grouped_df,
            ["_source"],
            [asc_nulls_last("ticket")],
            extras=RunningAggregate(F.sum, col("extra")),
            wholes=RunningAggregate(F.sum, col("whole"), whole_group=True),
        )
        sampled_tokens = col("wholes") + col("extras")
        reduces_error = col("ticket").isNotNull() & (
            sampled_tokens - col("extra") / 2 < col("target")
        )
        return cumulative_df.groupBy("_source").agg(
            F.max(when(reduces_error, col("ticket"))).alias("cutoff"),
            F.max(when(reduces_error, sampled_tokens).otherwise(col("wholes"))).alias(
                "taken"
            ),
        )


def _input_columns(size: Column) -> list[Column]:
    """Return the document ID, the size and a non-null join key for the source."""
    join_key = coalesce(concat(lit("="), "source"), lit(""))
    return [
        col("doc_id").cast("long"),
        coalesce(size, lit(0)).cast("long").alias("size"),
        join_key.alias("_source"),
    ]


def _with_token_targets(
    sources: DataFrame, volume_ratio: float, max_copies: int
) -> DataFrame:
    """Add each source's token ``target`` by water-filling, redistributing the excess from capped sources by weight."""
    weight = col("weight")
    max_tokens = (col("source_size") * max_copies).cast("double")
    tokens_per_weight, n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (max_tokens <= weight * tokens_per_weight)
        totals = sources.agg(
            F.sum("source_size").alias("size"),
            count_if(is_capped).alias("n_full"),
            F.sum(when(is_capped, max_tokens).otherwise(0.0)).alias("given"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            return sources.withColumn(
                "target", least(max_tokens, weight * tokens_per_weight)
            )
        tokens_per_weight = max(
            tokens_per_weight,
            (volume_ratio * totals.size - totals.given) / totals.open_weight,
        )
        n_capped = totals.n_full
