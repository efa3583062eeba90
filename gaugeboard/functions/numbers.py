"""Strict numeric parsing, bucketing and clamping."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, nanvl, pmod, sequence, when

# An ASCII decimal with optional sign, exponent and surrounding spaces. Possessive quantifiers prevent
# backtracking, so an invalid field with thousands of digits is rejected in one pass.
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def to_number(text: Column, data_type: str = "double") -> Column:
    """Parse text as a ``double`` or ``float``, returning null unless it is a decimal that is finite in that type.

    A plain cast is too permissive for sensor data: it accepts ``NaN``, ``Infinity``, ``1.5f`` and
    hexadecimal notation.
    """
    parsed = text.try_cast(data_type)
    # Modulo infinity preserves finite values and turns an overflow into NaN, so the text is parsed only once.
    finite_value = nanvl(
        parsed % lit(math.inf).cast(data_type), lit(None).cast(data_type)
    )
    return when(text.rlike(NUMBER_PATTERN), finite_value)


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``. Exact for all 64-bit values."""
    return value - pmod(value, lit(step))


def bucket_starts(start: Column, end: Column, step: int) -> Column:
    """Return the start of each bucket of width ``step`` that overlaps an inclusive integer range."""
    return sequence(
        floor_to_multiple(start, step), floor_to_multiple(end, step), lit(step)
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null value to the inclusive range from ``low`` to ``high``."""
    return greatest(lit(low), least(lit(high), value))
