"""Tests that time series results are independent of partitioning and that shuffle volume stays low.

All readings are synthetic, including the deliberately malformed ones.
"""

import math
from datetime import date, datetime

import pytest

from gaugeboard.plans import signals, signals_sql
from gaugeboard.session import SHUFFLE_PARTITIONS, scoped_settings
from tests.odd_tables import format_time_of_day, write_table
from tests.support import assert_matches_sql, collect_rows, sum_shuffle_metric


def make_reading(recording_id, time_of_day, value):
    return (
        1,
        recording_id,
        date(2020, 3, 2),
        "0",
        time_of_day,
        value,
        datetime(2020, 3, 2),
    )


def make_series(recording_id, times_ms):
    return [
        make_reading(
            recording_id, format_time_of_day(ms), f"{math.sin(ms) * (1 + ms % 7):.4f}"
        )
        for ms in times_ms
    ]


def with_edge_case_rows(rows):
    """Add duplicates, conflicting values for a timestamp, and rows with an invalid recording ID, timestamp or value."""
    conflicting_rows = [make_reading(row[1], row[4], "-2.5") for row in rows[::11]]
    invalid_fields = [
        (None, "1"),
        ("", "1"),
        ("246000.000", "1"),
        (format_time_of_day(7), None),
        (format_time_of_day(7), ""),
        (format_time_of_day(7), "NaN"),
    ]
    return [
        *rows,
        *rows[::3],
        *conflicting_rows,
        *make_series(None, range(100)),
        *(make_reading(1, *fields) for fields in invalid_fields),
    ]


@pytest.mark.parametrize("partitions", [1, 2, 8])
def test_rolling_windows_span_partitions_and_skip_invalid_rows(
    spark, tmp_path, at_scale, partitions
):
    boundary_times = [
        boundary + offset
        for boundary in range(5000, 330_000, 5000)
        for offset in (-1, 0, 1)
    ]
    rows = (
        make_series(1, range(0, 330_000, 700))
        + make_series(-2, boundary_times)
        + make_series(3, [0, 86_399_999])
    )
    write_table(tmp_path, "readings", with_edge_case_rows(rows))
    with scoped_settings(spark, {SHUFFLE_PARTITIONS: partitions}):
        assert_matches_sql(
            signals.rolling_rms(spark, str(tmp_path)),
            str(tmp_path),
            signals_sql.ROLLING_RMS,
        )


def test_mean_overflow_does_not_affect_earlier_points(spark, tmp_path):
    # Rows are written round-robin to three files, so one file's sum overflows to +inf and another's to -inf.
    overflow_rows = [
        make_reading(1, format_time_of_day(20), "1e308"),
        make_reading(1, format_time_of_day(20), "-1e308"),
    ]
    write_table(
        tmp_path,
        "readings",
        [*overflow_rows, make_reading(1, format_time_of_day(10), "2"), *overflow_rows],
    )
    earlier, later = sorted(collect_rows(signals.rolling_rms(spark, str(tmp_path))))
    assert earlier == (1, 10, 1, 2.0, 2.0)
    assert later[:3] == (1, 20, 2) and not math.isfinite(later[4])


def test_all_zero_recording_has_positive_zero_rms_and_peak(spark, tmp_path):
    write_table(
        tmp_path,
        "readings",
        [
            make_reading(1, format_time_of_day(ms), value)
            for ms, value in [(4999, "0"), (5000, "-0")]
        ],
    )
    levels_df = signals.rolling_rms(spark, str(tmp_path)).select(
        "rolling_rms", "rolling_peak"
    )
    assert repr(collect_rows(levels_df)) == "[(0.0, 0.0), (0.0, 0.0)]"


def test_empty_input_returns_empty_rolling_rms_and_spectrum(spark, empty_dir):
    assert signals.rolling_rms(spark, empty_dir).collect() == []
    assert signals.spectrum_bands(spark, empty_dir).collect() == []


def test_rolling_rms_does_not_shuffle_overlap_rows_or_duplicate_timestamps(
    spark, tmp_path
):
    points = make_series(1, range(0, 400_000, 200))
    write_table(tmp_path, "readings", points + points[:1] * 2000)
    assert (
        0
        < sum_shuffle_metric(signals.rolling_rms(spark, str(tmp_path)), "recordsRead")
        < 2.2 * len(points)
    )


@pytest.mark.parametrize("partitions", [1, 8])
def test_spectrum_blocks_span_minutes_and_hours_and_skip_invalid_rows(
    spark, tmp_path, at_scale, partitions
):
    times_by_recording = {
        1: range(3_500_000, 3_700_000, 300),
        2: range(0, 86_400_000, 610_000),
        3: range(60_000 - 64, 60_000 + 64),
        4: range(60_000 - 1, 60_000 + 63),
        5: range(60_000 - 30, 60_000 + 33),
    }
    write_table(
        tmp_path,
        "readings",
        with_edge_case_rows(
            [row for item in times_by_recording.items() for row in make_series(*item)]
        ),
    )
    with scoped_settings(spark, {SHUFFLE_PARTITIONS: partitions}):
        bands_df = signals.spectrum_bands(spark, str(tmp_path))
        assert_matches_sql(bands_df, str(tmp_path), signals_sql.BAND_POWERS)
        assert {row.recording_id: row.block_count for row in bands_df.collect()} == {
            1: 10,
            2: 2,
            3: 2,
            4: 1,
        }


def test_spectrum_shuffles_each_point_twice_without_duplicate_timestamps(
    spark, tmp_path
):
    points = make_series(1, range(0, 200_000, 20))
    write_table(tmp_path, "readings", points + points[:1] * 10_000)
    # Each point costs 40 bytes in the averaging shuffle and 32 in the shuffle by minute. Resending its value would add 8.
    assert (
        0
        < sum_shuffle_metric(signals.spectrum_bands(spark, str(tmp_path)), "dataSize")
        < 80 * len(points)
    )
