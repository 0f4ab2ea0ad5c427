"""Row filters used by reports and loads. Each is a plain ``where`` that Catalyst pushes to the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.functions.scoring import SKILL_POSITIONS

ALL = "All"


def for_position(df: DataFrame, position: str, column: str = "position") -> DataFrame:
    """Exact position match; 'All' keeps every row."""
    return df if position == ALL else df.where(F.col(column) == F.lit(position))


def for_period(df: DataFrame, season: int, week: int | None = None) -> DataFrame:
    """Season equality and, when given, week equality (prunes season partitions)."""
    out = df.where(F.col("season") == F.lit(season))
    return out if week is None else out.where(F.col("week") == F.lit(week))


def for_player(df: DataFrame, player_id: int) -> DataFrame:
    return df.where(F.col("player_id") == F.lit(player_id))


def skill_players(df: DataFrame, column: str = "position") -> DataFrame:
    """Rows whose position is exactly QB, RB, WR or TE."""
    return df.where(F.col(column).isin(*SKILL_POSITIONS))


def open_injuries(df: DataFrame) -> DataFrame:
    """Injury reports without a return date."""
    return df.where(F.col("return_date").isNull())


def valid_code(column: str):
    """Non-null, non-empty team code."""
    return F.col(column).isNotNull() & (F.col(column) != F.lit(""))
