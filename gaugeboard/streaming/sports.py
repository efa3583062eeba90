"""Streaming standings and leaderboards, updated incrementally from scraped rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gaugeboard.sources.batch_table import UpsertTable
from gaugeboard.sports.leaderboards import (
    LEADERBOARD_SPECS,
    LeaderboardSpec,
    build_leaderboard_entries,
    rank_top_entries,
    filter_eligible_players,
)
from gaugeboard.sports.standings import (
    get_decided_sides,
    win_count_aggregates,
    win_rate,
)
from gaugeboard.streaming.runner import LiveResult, StreamOptions, write_batches


class LiveStandings(LiveResult):
    """Streaming all-time win rates, with one state row per team."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "team STRING, wins BIGINT, games BIGINT, last_played_at TIMESTAMP_NTZ"
        self.table = UpsertTable(spark, path, schema, ["team"])

    def start(self, games: DataFrame, options: StreamOptions) -> StreamingQuery:
        team_totals = (
            get_decided_sides(games)
            .groupBy("team")
            .agg(*win_count_aggregates(), F.max("played_at").alias("last_played_at"))
        )
        return write_batches(team_totals, self.table, options)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "team", "wins", "games", win_rate(), "last_played_at"
        )


class LiveLeaderboards(LiveResult):
    """Streaming leaderboards for each league.

    An evicted entry can never re-enter a leaderboard, so the stored leaderboards are the only state needed.
    Each micro-batch reads only the leaderboards of the leagues it contains and re-ranks them with its new entries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        boards: Sequence[LeaderboardSpec] = LEADERBOARD_SPECS,
    ):
        schema = "league_id BIGINT, board_no INT, place INT, team STRING, player STRING, metric_value DOUBLE"
        self.table = UpsertTable(
            spark, path, schema, ["league_id", "board_no", "place"]
        )
        self.boards = boards

    def start(self, players: DataFrame, options: StreamOptions) -> StreamingQuery:
        eligible_players = filter_eligible_players(
            players.filter(col("league_id").isNotNull())
        )
        return write_batches(
            eligible_players, self.table, options, self._changed_boards
        )

    def _changed_boards(self, batch_df: DataFrame) -> DataFrame:
        group_cols = ["league_id"]
        existing_entries = self.table.touched_by(batch_df).drop("place")
        return rank_top_entries(
            existing_entries.unionByName(
                build_leaderboard_entries(batch_df, group_cols, self.boards)
            ),
            group_cols,
            self.boards,
        )
