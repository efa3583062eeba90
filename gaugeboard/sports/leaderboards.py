"""Player leaderboards and per-team counts of star players (those who appear on a leaderboard)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    desc_nulls_last,
    element_at,
    inline,
    lit,
    struct,
    when,
)

from gaugeboard.operators.ordering import top_k
from gaugeboard.operators.rows import filter_above_thresholds
from gaugeboard.sports.scorelines import TEAM_ALIASES, normalize_team_names
from gaugeboard.sports.standings import win_rate


@dataclass(frozen=True)
class LeaderboardSpec:
    """Defines a leaderboard of the ``size`` rows with the highest ``metric``, or the lowest if ``lowest`` is set."""

    metric: str
    size: int
    lowest: bool = False

    def badness(self) -> Column:
        """Return an ascending sort key that ranks the best value first. Null is treated as the lowest metric value."""
        value = coalesce(col(self.metric).cast("double"), lit(-math.inf))
        return value if self.lowest else -value


# The seven leaderboards, in priority order for crediting a player who appears on several.
LEADERBOARD_SPECS = (
    LeaderboardSpec("points", 50),
    LeaderboardSpec("fouls", 5, lowest=True),
    LeaderboardSpec("turnovers", 5, lowest=True),
    LeaderboardSpec("blocks", 10),
    LeaderboardSpec("steals", 11),
    LeaderboardSpec("assists", 10),
    LeaderboardSpec("rebounds", 10),
)

# A player is eligible when strictly above each of these thresholds.
ELIGIBILITY_THRESHOLDS = {"appearances": 4, "starts": 4, "mins": 10}

TOP_TEAM_COUNT = 10
METRICS = tuple(board.metric for board in LEADERBOARD_SPECS)
PLAYER_COLUMNS = ("team", "player", *ELIGIBILITY_THRESHOLDS, *METRICS)


def has_team_and_player() -> Column:
    """Return a predicate that is true when both ``team`` and ``player`` are non-null."""
    return col("team").isNotNull() & col("player").isNotNull()


def filter_eligible_players(
    players_df: DataFrame, thresholds: Mapping[str, float] = ELIGIBILITY_THRESHOLDS
) -> DataFrame:
    """Keep rows that exceed every eligibility threshold and have a non-null team and player."""
    return filter_above_thresholds(players_df, thresholds).filter(has_team_and_player())


def build_single_leaderboard(
    eligible_df: DataFrame, board: LeaderboardSpec
) -> DataFrame:
    """Return one leaderboard over all rows, ordered as in ``rank_top_entries``, without a full sort."""
    metric_order = (
        asc_nulls_first(board.metric) if board.lowest else desc_nulls_last(board.metric)
    )
    return top_k(eligible_df, [metric_order, "player", "team"], board.size).select(
        "place", "team", "player", board.metric
    )


def build_leaderboard_entries(
    eligible_df: DataFrame,
    group_cols: Sequence[str] = (),
    boards: Sequence[LeaderboardSpec] = LEADERBOARD_SPECS,
) -> DataFrame:
    """Unpivot each row into one entry per leaderboard, with a 1-based ``board_no`` and its ``metric_value``."""
    entries = [
        struct(
            lit(board_no).alias("board_no"),
            col(board.metric).cast("double").alias("metric_value"),
        )
        for board_no, board in enumerate(boards, start=1)
    ]
    return eligible_df.select(*group_cols, "team", "player", inline(array(*entries)))


def rank_top_entries(
    entries_df: DataFrame,
    group_cols: Sequence[str] = (),
    boards: Sequence[LeaderboardSpec] = LEADERBOARD_SPECS,
) -> DataFrame:
    """Rank the entries within each leaderboard as ``place``, and keep the top ``size`` of each.

    Null is treated as the lowest value, so it ranks first on ascending leaderboards and last on the others.
    Ties are broken by player, then team. Results are mergeable: re-ranking a union of top entries gives
    the same result as ranking the union of their inputs.
    """

    def lookup_by_board(values: list) -> Column:
        return element_at(lit(values), col("board_no"))

    value = coalesce("metric_value", lit(-math.inf))
    sort_key = when(
        lookup_by_board([board.lowest for board in boards]), value
    ).otherwise(-value)
    max_size = max(board.size for board in boards)
    ranked_df = top_k(
        entries_df, [sort_key, "player", "team"], max_size, [*group_cols, "board_no"]
    )
    top_entries_df = ranked_df.filter(
        col("place") <= lookup_by_board([board.size for board in boards])
    )
    metric = lookup_by_board([board.metric for board in boards]).alias("metric")
    return top_entries_df.select(
        *group_cols, "board_no", "place", metric, "team", "player", "metric_value"
    )


def build_leaderboards(
    eligible_df: DataFrame,
    group_cols: Sequence[str] = (),
    boards: Sequence[LeaderboardSpec] = LEADERBOARD_SPECS,
) -> DataFrame:
    """Return all leaderboards for each group in one DataFrame, sharing the scan and shuffle between them."""
    return rank_top_entries(
        build_leaderboard_entries(eligible_df, group_cols, boards), group_cols, boards
    )


def get_credited_players(
    ranked_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate leaderboard entries by player, keeping the team of the first entry by ``board_no``, then ``place``.

    The leaderboards are already truncated, so a duplicate still occupies its rank and no other player is promoted.
    """
    first_entries_df = ranked_df.groupBy(*group_cols, "player").agg(
        F.min(struct("board_no", "place", "team")).alias("first"),
        F.size(collect_set("board_no")).alias("board_count"),
    )
    return first_entries_df.select(
        *group_cols,
        "player",
        "first.team",
        "first.board_no",
        "first.place",
        "board_count",
    )


def count_stars_by_team(
    eligible_df: DataFrame,
    group_cols: Sequence[str] = (),
    boards: Sequence[LeaderboardSpec] = LEADERBOARD_SPECS,
) -> DataFrame:
    """Count each team's credited players as ``stars``. Teams with none are omitted."""
    credited_df = get_credited_players(
        build_leaderboards(eligible_df, group_cols, boards), group_cols
    )
    return credited_df.groupBy(*group_cols, "team").agg(count("*").alias("stars"))


def get_top_teams(
    stars_df: DataFrame, group_cols: Sequence[str] = (), k: int = TOP_TEAM_COUNT
) -> DataFrame:
    """Return the top ``k`` teams by stars in each group, with their ``place``. Ties are broken by team name."""
    return top_k(stars_df, [desc("stars"), "team"], k, group_cols)


def merge_stars_by_team_alias(
    stars_df: DataFrame, aliases: Mapping[str, str] = TEAM_ALIASES
) -> DataFrame:
    """Normalize team names in ``count_stars_by_team`` output to match scorelines, and sum the stars per name."""
    return stars_df.groupBy(
        normalize_team_names(col("team"), aliases).alias("team")
    ).agg(F.sum("stars").alias("stars"))


def compute_win_rates_by_stars(
    win_counts_df: DataFrame,
    eligible_df: DataFrame,
    boards: Sequence[LeaderboardSpec] = LEADERBOARD_SPECS,
) -> DataFrame:
    """Aggregate ``count_wins`` output by team star count, to show whether teams with more stars win more often."""
    stars_df = merge_stars_by_team_alias(
        count_stars_by_team(eligible_df, boards=boards)
    )
    # Safe to broadcast: the number of teams with stars is bounded by the total size of the leaderboards.
    joined_df = win_counts_df.join(broadcast(stars_df), "team", "left").fillna(
        {"stars": 0}
    )
    return joined_df.groupBy("stars").agg(
        count("*").alias("team_count"),
        F.sum("wins").alias("wins"),
        F.sum("games").alias("games"),
        avg(win_rate()).alias("mean_win_rate"),
    )
