"""Parse and analyse the wide status log lines that machine controllers emit on state changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    get,
    greatest,
    lead,
    least,
    length,
    lit,
    regexp_extract,
    substring,
    unix_date,
    when,
)

from gaugeboard.functions.moments import (
    feature_columns,
    moment_merge_aggregates,
    moment_aggregates,
)
from gaugeboard.functions.numbers import floor_to_multiple, bucket_starts, to_number
from gaugeboard.functions.text import has_fields, split_fields
from gaugeboard.functions.times import (
    MILLIS_PER_DAY,
    UTC,
    local_date,
    local_to_epoch_millis,
    millis_of_day,
    parse_local_time,
)
from gaugeboard.operators.joins import as_of_join
from gaugeboard.operators.rows import (
    BadRowPolicy,
    apply_bad_row_policy,
    with_columns_no_pushdown,
)
from gaugeboard.signals.readings import filter_numeric_readings

# Each line has 27 unquoted, comma-separated fields. Only those in FIELD_INDEX are used.
DELIMITER = ","
FIELD_COUNT = 27
FIELD_INDEX = {
    "time": 0,
    "state": 1,
    "program": 2,
    "spindle_speed": 3,
    "feed_rate": 4,
    "spindle_load": 5,
    "machine": 26,
}
DATE_LENGTH = 10
MACHINE_PREFIX = "m"

MEASURES = ("spindle_speed", "feed_rate", "spindle_load")
LOG_COLUMNS = ("logged_at", "machine_id", "state", "program", *MEASURES)
UNKNOWN_STATE = "UNKNOWN"


def with_composite_key(lines: DataFrame, on_bad: BadRowPolicy = "fail") -> DataFrame:
    """Add a ``composite_key`` of date and machine, e.g. ``2020-03-02-m19``, without validating either part.

    A ``line`` is bad if it is null, ends before its machine field, or has a time field shorter than a date.
    """
    error = (
        when(col("line").isNull(), "null_line")
        .when(~has_fields(col("_fields"), DELIMITER, FIELD_COUNT), "too_few_fields")
        .when(length(_get_field("time")) < DATE_LENGTH, "short_time")
    )
    key = concat(
        substring(_get_field("time"), 1, DATE_LENGTH), lit("-"), _get_field("machine")
    )
    keyed_df = _split(lines).withColumns(
        {"composite_key": when(error.isNull(), key), "error": error}
    )
    return apply_bad_row_policy(keyed_df.drop("_fields"), on_bad, ["line"])


def parse_controller_lines(
    lines: DataFrame, on_bad: BadRowPolicy = "fail"
) -> DataFrame:
    """Add the typed ``LOG_COLUMNS``. A valid timestamp and machine ID are required; malformed measures become null."""
    machine_digits = regexp_extract(
        _get_field("machine"), rf"\A{MACHINE_PREFIX}([0-9]{{1,18}})\z", 1
    )
    typed_df = with_columns_no_pushdown(
        _split(lines),
        logged_at=parse_local_time(_get_field("time")),
        machine_id=machine_digits.try_cast("long"),
        state=_get_field("state"),
        program=_get_field("program"),
        **{name: to_number(_get_field(name)) for name in MEASURES},
    )
    error = (
        when(col("line").isNull(), "null_line")
        .when(col("logged_at").isNull(), "bad_time")
        .when(col("machine_id").isNull(), "bad_machine")
    )
    return apply_bad_row_policy(
        typed_df.drop("_fields").withColumn("error", error), on_bad, ["line"]
    )


def compute_features_by_state(
    readings: DataFrame, lines: DataFrame, state_ttl_seconds: int = 60
) -> DataFrame:
    """Return the signal features per machine and controller state.

    Each reading is as-of joined to its machine's latest state, logged at most ``state_ttl_seconds`` earlier.
    Ties within a second resolve to the maximum state, and unmatched readings get ``UNKNOWN``. Log timestamps
    are whole seconds, so readings strictly inside a second share a state and are pre-aggregated before the join.
    """
    log_df = with_columns_no_pushdown(
        _split(lines),
        time_ms=local_to_epoch_millis(parse_local_time(_get_field("time")), UTC),
    )
    states_df = log_df.groupBy(_get_field("machine").alias("machine"), "time_ms").agg(
        F.max(_get_field("state")).alias("state")
    )

    timestamped_df = with_columns_no_pushdown(
        filter_numeric_readings(readings), ms=millis_of_day(col("stamp"))
    ).filter(col("ms").isNotNull())
    bucket_ms = least(col("ms"), floor_to_multiple(col("ms"), 1000) + 1)
    time_ms = unix_date("work_date").cast("long") * MILLIS_PER_DAY + bucket_ms
    moments_df = timestamped_df.groupBy("machine_id", time_ms.alias("time_ms")).agg(
        *moment_aggregates("reading")
    )
    keyed_df = moments_df.withColumn(
        "machine", concat(lit(MACHINE_PREFIX), col("machine_id").cast("string"))
    )

    joined_df = as_of_join(
        keyed_df, states_df, ["machine"], "time_ms", state_ttl_seconds * 1000
    ).fillna({"state": UNKNOWN_STATE})
    totals_df = joined_df.groupBy("machine_id", "state").agg(*moment_merge_aggregates())
    return totals_df.select("machine_id", "state", *feature_columns())


def compute_utilisation(lines: DataFrame, state_ttl_seconds: int = 60) -> DataFrame:
    """Return the duration of each state per machine and day, and its share of the machine's total for that day.

    A state lasts until the machine's next line, capped at ``state_ttl_seconds``. Ties within a second resolve
    to the maximum state. Days are processed independently, with each state replicated to every day it overlaps.
    """
    time_ms = col("time_ms")
    day_start_ms = col("day_ms")
    ttl_ms = state_ttl_seconds * 1000
    log_df = parse_controller_lines(lines, "drop").withColumn(
        "time_ms", local_to_epoch_millis(col("logged_at"), UTC)
    )
    states_df = log_df.groupBy("machine_id", "time_ms").agg(
        F.max("state").alias("state")
    )
    daily_states_df = states_df.withColumn(
        "day_ms", explode(bucket_starts(time_ms, time_ms + ttl_ms, MILLIS_PER_DAY))
    )

    next_time_ms = lead(time_ms).over(
        Window.partitionBy("machine_id", "day_ms").orderBy(time_ms)
    )
    duration_ms = least(
        next_time_ms, time_ms + ttl_ms, day_start_ms + MILLIS_PER_DAY
    ) - greatest(time_ms, day_start_ms)
    intervals_df = daily_states_df.withColumn("held_ms", duration_ms).filter(
        col("held_ms") > 0
    )
    totals_df = intervals_df.groupBy("machine_id", "day_ms", "state").agg(
        expr("sum(held_ms) DIV 1000 AS state_seconds")
    )
    time_share = col("state_seconds") / F.sum("state_seconds").over(
        Window.partitionBy("machine_id", "day_ms")
    )
    work_date = local_date(day_start_ms, UTC).alias("work_date")
    return totals_df.select(
        "machine_id",
        work_date,
        "state",
        "state_seconds",
        time_share.alias("time_share"),
    )


def _split(lines: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        lines, _fields=split_fields(col("line"), DELIMITER, FIELD_COUNT)
    )


def _get_field(name: str) -> Column:
    return get("_fields", FIELD_INDEX[name])
