"""Conversions between strings, local timestamps and epoch values.

Local (wall-clock) timestamps are ``TIMESTAMP_NTZ`` and time zones are passed as arguments, so results
never depend on the session time zone, even for times that fall in one of its DST gaps.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    current_timestamp,
    expr,
    floor,
    get_json_object,
    lit,
    struct,
    substring,
    substring_index,
    timestamp_millis,
    to_json,
    try_to_timestamp,
    unix_millis,
    when,
)

# Time zone and datetime formats used by the plant and league data.
LOCAL_ZONE = "+08:00"
DATE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
DATE_PATTERN = "yyyy-MM-dd"

UTC = "+00:00"
MILLIS_PER_DAY = 86_400_000

_DATE_TIME_REGEX = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_CLOCK_MINUTE_REGEX = r"\A(?:[01][0-9]|2[0-3])[0-5][0-9]"
_CLOCK_STAMP_REGEX = _CLOCK_MINUTE_REGEX + r"[0-5][0-9]\.[0-9]{3}\z"


def local_literal(dt: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``TIMESTAMP_NTZ`` literal."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_millis_to_local(millis: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert epoch milliseconds to a local timestamp in ``zone``."""
    utc_ts = local_literal(datetime(1970, 1, 1)) + millis * expr(
        "INTERVAL '0.001' SECOND"
    )
    offset = _fixed_offset(zone)
    return (
        convert_timezone(lit("UTC"), lit(zone), utc_ts)
        if offset is None
        else utc_ts + offset
    )


def epoch_seconds_to_local(seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert epoch seconds to a local timestamp in ``zone``."""
    return epoch_millis_to_local(seconds.cast("long") * 1000, zone)


def local_date(millis: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert epoch milliseconds to a date in ``zone``."""
    return epoch_millis_to_local(millis, zone).cast("date")


def local_to_epoch_seconds(local: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a local timestamp in ``zone`` to epoch seconds, rounding down."""
    return floor(_exact_epoch_seconds(local, zone)).cast("long")


def local_to_epoch_millis(local: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a local timestamp in ``zone`` to epoch milliseconds, rounding down."""
    return floor(_exact_epoch_seconds(local, zone) * 1000).cast("long")


def parse_local_time(text: Column, pattern: str = DATE_TIME_PATTERN) -> Column:
    """Parse a local timestamp, returning null unless the entire string is a valid time matching ``pattern``.

    Parsing is strict, with no trimming or rollover: 30 February, hour 24 and unpadded fields return null.
    """
    if pattern == DATE_TIME_PATTERN:
        return when(text.rlike(_DATE_TIME_REGEX), text.try_cast("timestamp_ntz"))
    utc_ts = try_to_timestamp(concat(text, lit("|Z")), lit(pattern + "'|'X"))
    return epoch_millis_to_local(unix_millis(utc_ts), UTC)


def format_epoch_millis(
    millis: Column | None = None,
    pattern: str = DATE_TIME_PATTERN,
    zone: str = LOCAL_ZONE,
) -> Column:
    """Format epoch milliseconds as a local time string in ``zone``. Defaults to the current time."""
    if millis is None:
        millis = unix_millis(current_timestamp())
    if pattern in (DATE_TIME_PATTERN, DATE_PATTERN):
        text = epoch_millis_to_local(millis, zone).cast("string")
        return substring_index(text, "." if pattern == DATE_TIME_PATTERN else " ", 1)
    # ``date_format`` always uses the session time zone, whereas ``to_json`` accepts an explicit one.
    record = struct(timestamp_millis(millis).alias("time"))
    return get_json_object(
        to_json(record, {"timestampFormat": pattern, "timeZone": zone}), "$.time"
    )


def extract_clock_minute(time_str: Column) -> Column:
    """Return the ``HHmm`` prefix of a time string, or null if it is not a valid time of day."""
    return when(time_str.rlike(_CLOCK_MINUTE_REGEX), substring(time_str, 1, 4))


def millis_of_day(time_str: Column) -> Column:
    """Convert an ``HHmmss.SSS`` string to milliseconds since midnight, or null if it is malformed."""

    def parse_digits(start: int, length: int) -> Column:
        return substring(time_str, start, length).try_cast("long")

    millis = (
        (parse_digits(1, 2) * 60 + parse_digits(3, 2)) * 60 + parse_digits(5, 2)
    ) * 1000 + parse_digits(8, 3)
    return when(time_str.rlike(_CLOCK_STAMP_REGEX), millis)


def _fixed_offset(zone: str) -> Column | None:
    """Return a fixed offset such as ``+08:00`` as an interval to avoid per-row zone lookups, or None for other zones."""
    if re.fullmatch(r"[+-][0-9]{2}:[0-9]{2}", zone):
        return expr(f"INTERVAL '{zone}' HOUR TO MINUTE")
    return None


def _exact_epoch_seconds(local: Column, zone: str) -> Column:
    offset = _fixed_offset(zone)
    utc_ts = (
        convert_timezone(lit(zone), lit("UTC"), local)
        if offset is None
        else local - offset
    )
    return (utc_ts - local_literal(datetime(1970, 1, 1))).cast("decimal(19,6)")
