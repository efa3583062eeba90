"""Exact and sketch-based word counts for text messages."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from gaugeboard.functions.numbers import floor_to_multiple
from gaugeboard.functions.text import split_words
from gaugeboard.functions.times import local_date
from gaugeboard.session import get_shuffle_partitions
from gaugeboard.workspace import materialize

INTERVAL_MS = 2000

# 2 ** 14 registers take at most 16 KB a day and have a standard error of 0.8%.
_REGISTER_BITS = 14


def explode_words(messages: DataFrame) -> DataFrame:
    """Return one row per ``word`` in each ``payload``, preserving case, punctuation and Unicode form."""
    return messages.withColumn("word", explode(split_words(col("payload")))).drop(
        "payload"
    )


def count_words_per_interval(
    messages: DataFrame, interval_ms: int = INTERVAL_MS
) -> DataFrame:
    """Count the ``occurrences`` of each word per tumbling window of ``sent_ms``."""
    bucketed = messages.withColumn(
        "interval_start_ms", floor_to_multiple(col("sent_ms"), interval_ms)
    )
    return (
        explode_words(bucketed)
        .groupBy("interval_start_ms", "word")
        .agg(count("*").alias("occurrences"))
    )


def build_vocabulary_sketches(messages: DataFrame) -> DataFrame:
    """Return each day's exact ``word_count`` and a mergeable HyperLogLog ``sketch`` of its words."""
    return (
        explode_words(messages.withColumn("work_date", local_date(col("sent_ms"))))
        .groupBy("work_date")
        .agg(
            count("*").alias("word_count"),
            hll_sketch_agg("word", _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and overall distinct word counts using only the stored sketches."""
    sizes = sketches.rollup("work_date").agg(
        when(grouping("work_date") == 1, "all").otherwise("day").alias("grain"),
        F.sum("word_count").alias("word_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_words"),
    )
    return sizes.select("grain", "work_date", "word_count", "distinct_words")


def find_frequent_words(messages: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find words with a relative frequency of at least ``min_support``, in one pass and bounded memory.

    Input partitions are assigned to groups that each build a frequent-items sketch, and the top-k
    counts are summed across groups. Sketching and top-k truncation each add an error of at most
    ``min_support * total_words / 8`` to an ``estimate``. A threshold of ``0.75 * min_support``
    therefore returns every word that meets ``min_support``, and none below half of it.
    """
    max_items_tracked = lit(math.ceil(24 / min_support))
    k = lit(math.ceil(8 / min_support))
    group = pmod(
        spark_partition_id(), lit(get_shuffle_partitions(messages.sparkSession))
    ).alias("group")
    group_summaries = materialize(
        explode_words(messages.select("payload", group))
        .groupBy("group")
        .agg(
            call_function("approx_top_k", "word", k, max_items_tracked).alias(
                "leaders"
            ),
            count("*").alias("size"),
        )
    )
    total_words = group_summaries.agg(F.sum("size")).first()[0] or 0
    return (
        group_summaries.select(inline("leaders"))
        .groupBy(col("item").alias("word"))
        .agg(
            F.sum("count").alias("estimate"),
            lit(total_words).cast("long").alias("total_words"),
        )
        .filter(col("estimate") >= 0.75 * min_support * total_words)
    )
