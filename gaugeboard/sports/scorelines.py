"""Parse teams and scores from free-text scorelines such as ``湖人102-112快船``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline, regexp_extract, struct, when

from gaugeboard.functions.text import replace_all, split_fields
from gaugeboard.operators.rows import (
    BadRowPolicy,
    apply_bad_row_policy,
    with_columns_no_pushdown,
)

# Maps team names containing digits to aliases that cannot be parsed as a score.
TEAM_ALIASES = {"76人": "七六人"}

# A scoreline has two dash-separated sides, each with a team name in CJK ideographs and a score in ASCII digits.
SIDE_SEPARATOR = "-"
TEAM_PATTERN = r"[\u4E00-\u9FFF]+"
SCORE_PATTERN = "[0-9]+"

# Valid values of the ``outcome`` and ``venue`` columns.
WON, LOST, DRAWN = "胜", "负", "平"
HOME, AWAY = "主", "客"

SCORELINE_COLUMNS = ("team1", "score1", "team2", "score2")


def normalize_team_names(
    text: Column, aliases: Mapping[str, str] = TEAM_ALIASES
) -> Column:
    """Replace team names containing digits with their aliases, in a scoreline or team name column."""
    return replace_all(text, aliases)


def parse_scorelines(
    games: DataFrame,
    on_bad: BadRowPolicy = "fail",
    aliases: Mapping[str, str] = TEAM_ALIASES,
    team_pattern: str = TEAM_PATTERN,
) -> DataFrame:
    """Add the ``SCORELINE_COLUMNS`` parsed from the ``game`` column.

    The first team name and first score on each side are used, in either order, and anything after a
    second dash is ignored. A row is invalid, with all four columns null, if a team or score is missing
    or a score overflows 64 bits.
    """
    split_games = games.withColumn(
        "_sides",
        split_fields(normalize_team_names(col("game"), aliases), SIDE_SEPARATOR, 2),
    )
    parsed_columns = {}
    for side_no in (1, 2):
        side = get("_sides", side_no - 1)
        parsed_columns[f"team{side_no}"] = regexp_extract(side, team_pattern, 0)
        parsed_columns[f"score{side_no}"] = regexp_extract(
            side, SCORE_PATTERN, 0
        ).try_cast("long")
    error = (
        when(col("game").isNull(), "null_text")
        .when(col("team2").isNull(), "one_side")
        .when((col("team1") == "") | (col("team2") == ""), "no_team")
        .when(col("score1").isNull() | col("score2").isNull(), "no_score")
    )
    parsed = (
        with_columns_no_pushdown(split_games, **parsed_columns)
        .drop("_sides")
        .withColumn("error", error)
    )
    if on_bad == "keep":
        parsed = parsed.withColumns(
            {name: when(col("error").isNull(), col(name)) for name in parsed_columns}
        )
    return apply_bad_row_policy(parsed, on_bad, ["game"])


def explode_team_sides(
    scorelines: DataFrame, columns: tuple[str, str, str, str] = SCORELINE_COLUMNS
) -> DataFrame:
    """Explode each game into one row per side, with ``team``, ``scored``, ``opponent`` and ``conceded``."""
    output_columns = ("team", "scored", "opponent", "conceded")
    side_structs = [
        struct(
            *(
                col(column).alias(name)
                for column, name in zip(side_columns, output_columns)
            )
        )
        for side_columns in (columns, columns[2:] + columns[:2])
    ]
    passthrough_columns = [
        name for name in scorelines.columns if name not in (*columns, *output_columns)
    ]
    return scorelines.select(*passthrough_columns, inline(array(*side_structs)))


def with_own_result(games: DataFrame) -> DataFrame:
    """Add ``own_result``, the outcome for ``team`` derived from the scores, dropping invalid scorelines.

    The result is null if ``team`` is missing, or matches neither or both sides.
    """
    team = normalize_team_names(col("team"))
    is_team1 = team == col("team1")
    is_team2 = team == col("team2")
    result = (
        when(col("score1") == col("score2"), DRAWN)
        .when((col("score1") > col("score2")) == is_team1, WON)
        .otherwise(LOST)
    )
    return parse_scorelines(games, "drop").withColumn(
        "own_result", when(is_team1 != is_team2, result)
    )


def find_outcome_mismatches(games: DataFrame) -> DataFrame:
    """Return rows whose team or outcome is inconsistent with the scoreline, with the reason in ``problem``."""
    outcome = col("outcome")
    mismatch_reason = (
        when(col("own_result").isNull(), "no_side")
        .when(outcome.isNull() | ~outcome.isin(WON, LOST, DRAWN), "unknown_outcome")
        .when(outcome != col("own_result"), "wrong_outcome")
    )
    return (
        with_own_result(games)
        .select(*games.columns, mismatch_reason.alias("problem"))
        .filter(col("problem").isNotNull())
    )
