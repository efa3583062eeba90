"""Text predicates and splitting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    get,
    lit,
    replace,
    split,
    substring_index,
)


def is_not_blank(text: Column) -> Column:
    """Check for a character above U+0020. ``trim`` is not enough because it leaves tabs and control characters."""
    return text.rlike(r"[^\x00-\x20]")


def split_words(text: Column) -> Column:
    """Split on U+0020 spaces and drop empty tokens. Other whitespace is not treated as a delimiter."""
    return array_remove(split(text, " "), "")


def base_name(path: Column) -> Column:
    """Return the path component after the last ``/``."""
    return substring_index(path, "/", -1)


def replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace every literal occurrence of each key with its value, in mapping order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def split_fields(line: Column, delimiter: str, num_fields: int) -> Column:
    """Split off the first ``num_fields`` fields, leaving any remainder unsplit as the last element.

    The delimiter must be a single character. Quoting is not supported.
    """
    return split(line, _escape_regex_char(delimiter), num_fields + 1)


def has_fields(fields: Column, delimiter: str, num_fields: int) -> Column:
    """Check that a ``split_fields`` result has at least ``num_fields`` fields, ignoring trailing empty fields."""
    last_field = get(fields, num_fields - 1)
    remainder = get(fields, num_fields)
    return coalesce(
        (last_field != "") | (replace(remainder, lit(delimiter)) != ""), lit(False)
    )


def _escape_regex_char(character: str) -> str:
    return "\\" + character if character in ".$|()[{^?*+\\" else character
