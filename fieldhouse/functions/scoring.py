"""Fantasy scoring: position-dependent linear formulas over stat columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAT_COLUMNS = ["passing_yards", "passing_tds", "interceptions", "rushing_yards", "rushing_tds",
                "receptions", "receiving_yards", "receiving_tds"]

# Reception weight of each scoring format.
RECEPTION_WEIGHTS = {"Standard": 0.0, "Half PPR": 0.5, "PPR": 1.0}

# Points per unit of each stat, by position; a stat missing from a position's
# entry does not count for it. Receptions take the format's reception weight.
# K and DEF are not scored.
POSITION_WEIGHTS = {
    "QB": {"passing_yards": 0.04, "passing_tds": 4.0, "interceptions": -2.0, "rushing_yards": 0.1},
    "RB": {"rushing_yards": 0.1, "rushing_tds": 6.0, "receptions": "r", "receiving_yards": 0.1},
    "WR": {"receptions": "r", "receiving_yards": 0.1, "receiving_tds": 6.0},
    "TE": {"receptions": "r", "receiving_yards": 0.1, "receiving_tds": 6.0},
}

SKILL_POSITIONS = ["QB", "RB", "WR", "TE"]


def reception_weight(scoring: str) -> float:
    if scoring not in RECEPTION_WEIGHTS:
        raise ValueError(f"unknown scoring format {scoring!r}; expected one of {sorted(RECEPTION_WEIGHTS)}")
    return RECEPTION_WEIGHTS[scoring]


def stat_weight(position: str, stat: str, scoring: str = "Half PPR") -> float:
    """Points per unit of ``stat`` for ``position`` (0 when it does not count)."""
    weight = POSITION_WEIGHTS.get(position, {}).get(stat, 0.0)
    return reception_weight(scoring) if weight == "r" else float(weight)


def _score(position_weights: dict, stats: dict[str, Column], r: float) -> Column:
    total = None
    for stat, weight in position_weights.items():
        w = r if weight == "r" else weight
        term = F.coalesce(stats[stat], F.lit(0.0)) * F.lit(w)
        total = term if total is None else total + term
    return total


def fantasy_points(position: Column, stats: dict[str, Column], scoring: str = "Half PPR") -> Column:
    """Score one stat line; a null stat counts 0, an unscored position gives null."""
    r = reception_weight(scoring)
    expr = F.when(F.lit(False), F.lit(None).cast("double"))
    for pos, weights in POSITION_WEIGHTS.items():
        expr = expr.when(position == F.lit(pos), _score(weights, stats, r))
    return expr


def line_points(scoring: str = "Half PPR", position: str = "position") -> Column:
    """``fantasy_points`` over a wide stat-line row with the standard column names."""
    return fantasy_points(F.col(position), {c: F.col(c) for c in STAT_COLUMNS}, scoring)


def stat_points(position: Column, stat_type: Column, value: Column, scoring: str = "Half PPR") -> Column:
    """Points of one long-form stat row: value times the stat's weight for the position, else 0."""
    r = reception_weight(scoring)
    weight = F.lit(0.0)
    cases = F.when(F.lit(False), F.lit(0.0))
    for pos, weights in POSITION_WEIGHTS.items():
        for stat, w in weights.items():
            cases = cases.when((position == F.lit(pos)) & (stat_type == F.lit(stat)), F.lit(r if w == "r" else w))
    weight = cases.otherwise(F.lit(0.0))
    return value * weight
