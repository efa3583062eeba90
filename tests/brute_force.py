"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np


def compute_connected_components(edges: Sequence[tuple]) -> list[tuple]:
    """Return each node with the minimum node and size of its connected component."""
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def compute_pagerank(results: Sequence[tuple[str, str]]) -> list[tuple]:
    """Return each team's loss count and PageRank from (winner, loser) pairs."""
    teams = sorted({team for result in results for team in result})
    losses = Counter(loser for _, loser in results)
    transition_matrix = np.zeros((len(teams), len(teams)))
    transition_matrix[:, [losses[team] == 0 for team in teams]] = 1 / len(teams)
    for winner, loser in results:
        transition_matrix[teams.index(winner), teams.index(loser)] += 1 / losses[loser]
    scores = np.linalg.solve(
        np.eye(len(teams)) - 0.85 * transition_matrix, np.full(len(teams), 0.15)
    )
    return [(team, losses[team], score) for team, score in zip(teams, scores.tolist())]


def compute_colley_ratings(results: Sequence[tuple[str, str]]) -> list[tuple]:
    """Return each team's wins, losses and Colley rating from (winner, loser) pairs."""
    teams = sorted({team for result in results for team in result})
    wins, losses = (Counter(side) for side in zip(*results))
    colley_matrix = 2 * np.eye(len(teams))
    for result in results:
        team_indices = [teams.index(team) for team in result]
        colley_matrix[np.ix_(team_indices, team_indices)] += [[1, -1], [-1, 1]]
    ratings = np.linalg.solve(
        colley_matrix, [1 + (wins[team] - losses[team]) / 2 for team in teams]
    )
    return [
        (team, wins[team], losses[team], rating)
        for team, rating in zip(teams, ratings.tolist())
    ]


def compute_elo_ratings(fixtures: Sequence[tuple]) -> list[tuple]:
    """Return each team's monthly fixture count and Elo rating from (time, team_a, team_b, score_a, score_b) rows."""
    games_by_month = defaultdict(list)
    ratings = defaultdict(lambda: 1500.0)
    history = []
    for played_at, a, b, score_a, score_b in fixtures:
        games_by_month[played_at.date().replace(day=1)] += [
            (a, b, score_a - score_b),
            (b, a, score_b - score_a),
        ]
    for month in sorted(games_by_month):
        residuals_by_team = defaultdict(list)
        for team, opponent, margin in games_by_month[month]:
            expected = 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
            residuals_by_team[team].append((margin > 0) + (margin == 0) / 2 - expected)
        for team, residuals in residuals_by_team.items():
            ratings[team] += 100 * sum(residuals) / len(residuals)
            history.append((team, month, len(residuals), ratings[team]))
    return history


def standardize(rows: Sequence[Sequence[float]]) -> np.ndarray:
    """Drop constant columns and scale the rest to zero mean and unit variance."""
    values = np.array(rows, dtype=float)
    values = values[:, np.ptp(values, axis=0) > 0]
    return (values - values.mean(axis=0)) / values.std(axis=0)


def compute_knn_distances(vectors: dict[tuple, Sequence[float]], k: int) -> list[tuple]:
    """Return ranks and distances of each key's ``k`` nearest neighbours, excluding keys with the same last field."""
    points = np.array(list(vectors.values()))
    names = np.array([key[-1] for key in vectors], dtype=object)
    rows = []
    for key, point in zip(vectors, points):
        distances = np.sort(np.linalg.norm(points[names != key[-1]] - point, axis=1))
        rows += [
            (*key, rank, distance)
            for rank, distance in enumerate(distances[:k].tolist(), start=1)
        ]
    return rows
