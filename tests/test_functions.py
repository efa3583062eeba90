"""Tests for column expressions and row-level operators. The malformed strings are synthetic test data."""

import math
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gaugeboard.functions import times
from gaugeboard.functions.numbers import floor_to_multiple, to_number
from gaugeboard.functions.text import has_fields, split_fields
from gaugeboard.operators.rows import drop_blank, parse_times, split_by_time
from gaugeboard.session import scoped_settings
from gaugeboard.signals.controller import parse_controller_lines, with_composite_key
from gaugeboard.signals.features import aggregate_features
from gaugeboard.signals.readings import cast_readings, parse_readings
from gaugeboard.sports.scorelines import parse_scorelines
from tests.support import collect_rows, table

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, dtype, values, column_fn):
    return [
        row[0]
        for row in table(spark, f"x {dtype}", zip(values))
        .select(column_fn(col("x")))
        .collect()
    ]


@few_examples
@given(st.lists(st.text("019+-.eE fdx\t\n", max_size=7), min_size=200, max_size=300))
def test_to_number_accepts_only_finite_ascii_decimals(spark, texts):
    def reference_to_number(text):
        if re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        ) and math.isfinite(float(text)):
            return float(text)
        return None

    assert evaluate(spark, "STRING", texts, to_number) == list(
        map(reference_to_number, texts)
    )


def test_to_number_returns_null_on_target_type_overflow(spark):
    assert evaluate(
        spark, "STRING", ["1e39", "0.5"], lambda text: to_number(text, "float")
    ) == [None, 0.5]


def test_floor_to_multiple_is_exact_for_negative_and_large_values(spark):
    numbers = [-2001, -1, 0, 1999, 2**63 - 1]
    floored = evaluate(
        spark, "BIGINT", numbers, lambda number: floor_to_multiple(number, 2000)
    )
    assert floored == [n // 2000 * 2000 for n in numbers]


@few_examples
@given(st.lists(st.text("a|", max_size=7), min_size=50, max_size=100))
def test_has_fields_ignores_trailing_empty_fields(spark, lines):
    actual = evaluate(
        spark,
        "STRING",
        lines,
        lambda line: has_fields(split_fields(line, "|", 3), "|", 3),
    )
    assert actual == [len(line.rstrip("|").split("|")) >= 3 for line in lines]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.floats(-1e6, 1e6), st.integers(1, 7)),
        min_size=10,
        max_size=20,
    )
)
def test_feature_inequalities_hold_exactly(spark, groups):
    readings_df = table(
        spark,
        "slot INT, reading DOUBLE",
        [(slot, value) for slot, value, n in groups for _ in range(n)],
    )
    for row in aggregate_features(readings_df, ["slot"]).collect():
        assert row.min_value <= row.average_value <= row.max_value
        assert (
            abs(row.average_value)
            <= row.root_mean_square
            <= max(-row.min_value, row.max_value)
        )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/New_York"])
def test_time_functions_are_independent_of_session_time_zone(spark, zone):
    dst_gap_time = datetime(2020, 3, 8, 2, 30)
    epoch_ms = 1_583_605_800_000
    with scoped_settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamps = [
            datetime(2019, 10, 1),
            dst_gap_time,
            datetime(1970, 1, 1, 7, 59, 59, 1),
            None,
        ]
        epoch_seconds = evaluate(
            spark, "TIMESTAMP_NTZ", timestamps, times.local_to_epoch_seconds
        )
        assert epoch_seconds == [1569859200, 1583605800, -1, None]
        default_formatted = evaluate(
            spark, "BIGINT", [epoch_ms + 999, None], times.format_epoch_millis
        )
        assert default_formatted == [str(dst_gap_time), None]
        custom_formatted = evaluate(
            spark,
            "BIGINT",
            [epoch_ms],
            lambda ms: times.format_epoch_millis(ms, "EEE, d MMM h:mm a"),
        )
        assert custom_formatted == ["Sun, 8 Mar 2:30 AM"]
        texts = ["08/03/2020 02:30", "30/02/2020 02:30", "08/03/2020 02:30 x"]
        parsed = evaluate(
            spark,
            "STRING",
            texts,
            lambda text: times.parse_local_time(text, "dd/MM/yyyy HH:mm"),
        )
        assert parsed == [dst_gap_time, None, None]


def test_named_time_zones_apply_daylight_saving(spark):
    noon_times = [datetime(2020, 1, 1, 12), datetime(2020, 7, 1, 12)]
    epoch_seconds = evaluate(
        spark,
        "TIMESTAMP_NTZ",
        noon_times,
        lambda time: times.local_to_epoch_seconds(time, "Europe/Berlin"),
    )
    assert [seconds % 86_400 // 3600 for seconds in epoch_seconds] == [11, 10]


def test_format_epoch_millis_defaults_to_current_time(spark):
    year = spark.range(1).select(times.format_epoch_millis(pattern="yyyy")).first()[0]
    assert abs(int(year) - datetime.now().year) <= 1


def test_drop_blank_treats_ascii_space_and_control_characters_as_blank(spark):
    texts_df = table(
        spark, "text STRING", zip([None, "", " ", "\t\x01", "\u3000", " a"])
    )
    assert collect_rows(drop_blank(texts_df, "text")) == [("\u3000",), (" a",)]


def test_split_by_time_assigns_boundary_to_later_period(spark):
    days = [datetime(2020, 1, day) for day in (1, 2, 3, 4)]
    period_dfs = split_by_time(
        table(spark, "time TIMESTAMP_NTZ", zip([*days, None])),
        "time",
        [days[1], days[3]],
    )
    assert [[row.time for row in period_df.collect()] for period_df in period_dfs] == [
        days[:1],
        days[1:3],
        days[3:],
    ]


WIDE_LINE = "2017-12-18 14:48:00," + "1," * 25 + "m7"
PARSER_CASES = {
    "messages": (
        parse_readings,
        "payload STRING",
        {
            ("1448\t\tx",): None,
            (None,): "null_payload",
            ("1448\t",): "no_value",
            ("144\t1",): "short_stamp",
        },
    ),
    "readings": (
        cast_readings,
        "slot_id STRING, stamp STRING, raw_value STRING",
        {
            ("8", "1", "1"): None,
            ("x", "x", "x"): "slot_id",
            ("8", "14:48", "1"): "stamp",
            ("8", "1", ""): "raw_value",
        },
    ),
    "scorelines": (
        parse_scorelines,
        "game STRING",
        {
            ("快船99-7676人",): None,
            ("湖人102",): "one_side",
            ("湖人-快船",): "no_score",
            ("LAL102-112LAC",): "no_team",
        },
    ),
    "times": (
        lambda df, *on_bad: parse_times(
            df, "text", "time", times.DATE_TIME_PATTERN, *on_bad
        ),
        "text STRING",
        {
            ("2020-02-29 00:00:00",): None,
            ("2020-02-30 00:00:00",): "bad_time",
            ("2020-2-3 0:0:0",): "bad_time",
        },
    ),
    "keys": (
        with_composite_key,
        "line STRING",
        {
            (WIDE_LINE,): None,
            (WIDE_LINE[:-2],): "too_few_fields",
            (WIDE_LINE[11:],): "short_time",
        },
    ),
    "controller": (
        parse_controller_lines,
        "line STRING",
        {
            (WIDE_LINE,): None,
            (None,): "null_line",
            (WIDE_LINE[1:],): "bad_time",
            (WIDE_LINE + " ",): "bad_machine",
        },
    ),
}


@pytest.mark.parametrize(
    "parse, schema, errors", PARSER_CASES.values(), ids=PARSER_CASES
)
def test_on_bad_mode_keeps_drops_or_raises_on_invalid_rows(
    spark, parse, schema, errors
):
    input_df = table(spark, schema, errors)
    assert [row.error for row in parse(input_df, "keep").collect()] == list(
        errors.values()
    )
    valid_df = table(spark, schema, list(errors)[:1])
    assert collect_rows(parse(input_df, "drop")) == collect_rows(parse(valid_df)) != []
    with pytest.raises(Exception, match="bad row"):
        parse(input_df).count()
    with pytest.raises(ValueError, match="on_bad"):
        parse(input_df, "ignore")


def test_slot_position_and_width_are_configurable(spark):
    messages_df = table(spark, "payload STRING", [("144800.5\t1",), ("14480\t1",)])
    parsed_df = parse_readings(messages_df, "keep", slot_position=3, slot_width=4)
    assert collect_rows(parsed_df.select("slot_id", "error")) == [
        ("4800", None),
        (None, "short_stamp"),
    ]
