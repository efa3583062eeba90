"""Parse messages into readings and cast their text fields to numbers.

Readings are landed as raw sensor text (``slot_id``, ``stamp`` and ``raw_value``) and cast on read.
The row-level transformations here support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    length,
    substring,
    when,
)

from gaugeboard.functions.numbers import to_number
from gaugeboard.functions.text import has_fields, split_fields
from gaugeboard.operators.rows import (
    BadRowPolicy,
    is_bad_row,
    apply_bad_row_policy,
    with_columns_no_pushdown,
)

TEXT_COLUMNS = ("slot_id", "stamp", "raw_value")
MESSAGE_KEY = ("topic", "topic_partition", "topic_offset")

# The payload format is "stamp TAB value". The fourth character of an HHmmss.SSS timestamp, the last
# digit of the minute, identifies the time slot.
FIELD_DELIMITER = "\t"
SLOT_POSITION = 4
SLOT_WIDTH = 1


def extract_slot_id(
    timestamp: Column, position: int = SLOT_POSITION, width: int = SLOT_WIDTH
) -> Column:
    """Extract the time slot ID from a timestamp string, or return null if the string is too short."""
    return when(
        length(timestamp) >= position + width - 1, substring(timestamp, position, width)
    )


def parse_readings(
    messages: DataFrame,
    on_bad: BadRowPolicy = "fail",
    slot_position: int = SLOT_POSITION,
    slot_width: int = SLOT_WIDTH,
) -> DataFrame:
    """Split each ``payload`` into ``TEXT_COLUMNS``, without trimming or numeric validation.

    A bad message gets null text columns and the first matching error: ``null_payload``, ``no_value``
    (nothing but TABs follows the timestamp) or ``short_stamp``. Extra fields are ignored.
    """
    split_df = with_columns_no_pushdown(
        messages, _fields=split_fields(col("payload"), FIELD_DELIMITER, 2)
    )
    fields = col("_fields")
    timestamp = get(fields, 0)
    raw_value = get(fields, 1)
    slot_id = extract_slot_id(timestamp, slot_position, slot_width)
    error = (
        when(col("payload").isNull(), "null_payload")
        .when(~has_fields(fields, FIELD_DELIMITER, 2), "no_value")
        .when(slot_id.isNull(), "short_stamp")
    )
    text_cols = (
        when(~is_bad_row(), expr).alias(name)
        for name, expr in zip(TEXT_COLUMNS, (slot_id, timestamp, raw_value))
    )
    parsed_df = split_df.withColumn("error", error).select(
        *messages.columns, *text_cols, "error"
    )
    return apply_bad_row_policy(parsed_df, on_bad, ["payload"])


def parse_message_readings(messages: DataFrame) -> DataFrame:
    """Parse payloads into an unvalidated ``stamp`` and a ``reading``, dropping those with a non-numeric value."""
    fields = split_fields(col("payload"), FIELD_DELIMITER, 2)
    return filter_numeric_readings(
        with_columns_no_pushdown(
            messages, stamp=get(fields, 0), raw_value=get(fields, 1)
        )
    )


def cast_readings(
    readings: DataFrame, on_bad: BadRowPolicy = "fail", slot_type: str = "float"
) -> DataFrame:
    """Add the numeric columns ``time_slot``, ``stamp_number`` and ``reading``, cast from ``TEXT_COLUMNS``.

    A row is bad if any cast fails, and its ``error`` names the first non-numeric source column.
    """
    numeric_cols = {
        "time_slot": to_number(col("slot_id"), slot_type),
        "stamp_number": to_number(col("stamp")),
        "reading": to_number(col("raw_value")),
    }
    error = coalesce(
        *(
            when(col(numeric_col).isNull(), text_col)
            for numeric_col, text_col in zip(numeric_cols, TEXT_COLUMNS)
        )
    )
    return apply_bad_row_policy(
        with_columns_no_pushdown(readings, **numeric_cols).withColumn("error", error),
        on_bad,
        TEXT_COLUMNS,
    )


def filter_numeric_readings(readings: DataFrame) -> DataFrame:
    """Keep rows with a numeric ``raw_value`` and add it as ``reading``. The slot and timestamp are not validated."""
    return with_columns_no_pushdown(
        readings, reading=to_number(col("raw_value"))
    ).filter(col("reading").isNotNull())


def filter_recorded_readings(readings: DataFrame) -> DataFrame:
    """Apply ``filter_numeric_readings`` to the rows with a non-null ``recording_id``."""
    return filter_numeric_readings(readings.filter(col("recording_id").isNotNull()))


def filter_by_slot(readings: DataFrame, slot_id: float) -> DataFrame:
    """Keep one slot's readings. IDs are compared numerically, so ``8``, ``08`` and ``8.0`` all match."""
    return readings.filter(to_number(col("slot_id")).eqNullSafe(float(slot_id)))


def deduplicate(readings: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``loaded_at``, returning the earliest load time and the number of copies."""
    dedup_keys = [name for name in readings.columns if name != "loaded_at"]
    return readings.groupBy(*dedup_keys).agg(
        F.min("loaded_at").alias("first_loaded_at"), count("*").alias("copies")
    )


def build_quality_report(readings: DataFrame) -> DataFrame:
    """Count invalid readings, slot mismatches and late-arriving rows per machine and day."""
    is_valid = ~is_bad_row()
    expected_slot = extract_slot_id(col("stamp"))
    is_slot_mismatch = when(
        expected_slot.between("0", "9"),
        expected_slot.try_cast("double") != col("time_slot"),
    )
    return (
        cast_readings(readings, "keep", slot_type="double")
        .groupBy("machine_id", "work_date")
        .agg(
            count("*").alias("row_count"),
            count_if(is_valid).alias("good_rows"),
            count_if(col("time_slot").isNull()).alias("bad_slots"),
            count_if(col("stamp_number").isNull()).alias("bad_stamps"),
            count_if(col("reading").isNull()).alias("bad_values"),
            count_if(is_valid & is_slot_mismatch).alias("wrong_slots"),
            count_if(col("loaded_at").cast("date") > col("work_date")).alias(
                "late_rows"
            ),
        )
    )
