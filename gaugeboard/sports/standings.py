"""Win rates without deduplication: every row with a winner counts for both teams.

A game scraped once per team is counted twice, which doubles the counts but leaves the rates unchanged.
See ``gaugeboard.sports.fixtures`` for reports on deduplicated games.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    month,
    try_divide,
    year,
)

from gaugeboard.operators.ordering import with_global_row_number
from gaugeboard.operators.rows import filter_strictly_between
from gaugeboard.sources.batch_table import UpsertTable
from gaugeboard.sports.scorelines import (
    AWAY,
    HOME,
    LOST,
    TEAM_ALIASES,
    WON,
    parse_scorelines,
    explode_team_sides,
    with_own_result,
    normalize_team_names,
)

# Column names used when passing extracted games downstream.
INTERNAL_COLUMN_NAMES = {
    "team": "name",
    "played_at": "time",
    "outcome": "result",
    "venue": "hosts",
    "game": "game",
}

SEASON_FIRST_MONTH = 7


@dataclass(frozen=True)
class Season:
    """A wall-clock time range with exclusive bounds."""

    start: datetime
    end: datetime

    def games(self, games: DataFrame) -> DataFrame:
        """Filter to the games played in this season."""
        return filter_strictly_between(games, "played_at", self.start, self.end)


DEFAULT_SEASON = Season(datetime(2019, 10, 1), datetime(2020, 4, 1))


def season_year(timestamp: Column) -> Column:
    """Return the start year of the season containing a date or timestamp. Seasons start on 1 July."""
    return year(timestamp) - (month(timestamp) < SEASON_FIRST_MONTH).cast("int")


def get_decided_sides(
    games: DataFrame, aliases: Mapping[str, str] = TEAM_ALIASES
) -> DataFrame:
    """Return one row per side of each game, excluding invalid scorelines and draws."""
    return explode_team_sides(
        parse_scorelines(games, "drop", aliases).filter(col("score1") != col("score2"))
    )


def win_count_aggregates() -> list[Column]:
    """Return the ``wins`` and ``games`` aggregate expressions for per-side rows."""
    return [
        count_if(col("scored") > col("conceded")).alias("wins"),
        count("*").alias("games"),
    ]


def win_rate() -> Column:
    """Return ``wins`` divided by ``games``."""
    return (col("wins") / col("games")).alias("win_rate")


def count_wins(
    games: DataFrame,
    group_columns: Sequence[str] = (),
    aliases: Mapping[str, str] = TEAM_ALIASES,
) -> DataFrame:
    """Count each team's ``wins`` and ``games``, excluding draws. Teams with only draws are omitted."""
    return (
        get_decided_sides(games, aliases)
        .groupBy(*group_columns, "team")
        .agg(*win_count_aggregates())
    )


def compute_standings(
    games: DataFrame, aliases: Mapping[str, str] = TEAM_ALIASES
) -> DataFrame:
    """Return each team's record, ``win_rate`` and rank (``place``) by win rate, breaking ties by team name."""
    rates = count_wins(games, aliases=aliases).select("*", win_rate())
    return with_global_row_number(rates, [desc("win_rate"), "team"], "place")


def compute_home_away_splits(games: DataFrame) -> DataFrame:
    """Compute each team's home and away records. A row counts only for the team it was scraped for."""
    decided_games = with_own_result(games.filter(col("venue").isin(HOME, AWAY))).filter(
        col("own_result").isin(WON, LOST)
    )

    def build_venue_aggregates(prefix: str, venue: str) -> list[Column]:
        matches_venue = col("venue") == venue
        win_count = count_if(matches_venue & (col("own_result") == WON))
        game_count = count_if(matches_venue)
        return [
            win_count.alias(f"{prefix}_wins"),
            game_count.alias(f"{prefix}_games"),
            try_divide(win_count, game_count).alias(f"{prefix}_rate"),
        ]

    team = normalize_team_names(col("team")).alias("team")
    return decided_games.groupBy(team).agg(
        *build_venue_aggregates("home", HOME), *build_venue_aggregates("away", AWAY)
    )


class SeasonTallyTable:
    """Persisted win and game counts per season and team, updated incrementally from numbered loads."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "season INT, team STRING, wins BIGINT, games BIGINT, last_load INT"
        self.table = UpsertTable(spark, path, schema, ["season", "team"])

    def apply(self, games: DataFrame, load_no: int) -> bool:
        """Merge a load into the counts without reprocessing earlier loads. Return False if it was already applied."""
        if self.table.has(load_no):
            return False
        games_with_season = games.filter(col("played_at").isNotNull()).withColumn(
            "season", season_year(col("played_at"))
        )
        load_counts = count_wins(games_with_season, ["season"]).withColumn(
            "last_load", lit(load_no)
        )
        merge_aggregates = [
            F.sum("wins").alias("wins"),
            F.sum("games").alias("games"),
            F.max("last_load").alias("last_load"),
        ]
        return self.table.merge(load_counts, load_no, merge_aggregates)

    def read(self) -> DataFrame:
        """Return the cumulative counts and win rates, with the ``last_load`` that updated each row."""
        return self.table.read().select(
            "season", "team", "wins", "games", win_rate(), "last_load"
        )
