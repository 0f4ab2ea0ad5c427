"""Scoring jobs: fantasy points from stat lines, rescoring of stored stats, and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.functions.scoring import STAT_COLUMNS, fantasy_points, line_points
from fieldhouse.operators.filters import skill_players

# Categories of the base projection source, per position.
BASE_SOURCE = "espn"
BASE_CATEGORIES = {"QB": ["passing_yards", "passing_tds"], "RB": ["rushing_yards"], "WR": ["receiving_yards"],
                   "TE": ["receiving_yards"]}
# Adjusted sources: points times (0.9 + 0.1 * ((player_id + c) mod 3)).
ADJUSTED_SOURCES = {"yahoo": 121, "sleeper": 115}


def score_stat_lines(stat_lines: DataFrame, scoring: str = "Half PPR") -> DataFrame:
    """Each stat line with its position-dependent fantasy points (null for unscored positions)."""
    return stat_lines.select("player_id", "game_id", "season", "week", "position",
                             line_points(scoring).alias("fantasy_points"))


def rescore_player_games(stats: DataFrame, players: DataFrame, scoring: str = "Half PPR") -> DataFrame:
    """Per player-game: stored points beside points recomputed from the stored stat values.

    Repeated (player, game, stat_type) rows count once, the one with the
    largest stat_id. Rows are hash-partitioned once on (player_id, game_id),
    which serves both the per-stat reduction and the per-game roll-up.
    """
    keyed = stats.select("stat_id", "player_id", "game_id", "season", "week", "stat_type", "value",
                         "fantasy_points").repartition("player_id", "game_id")
    kept = (keyed.groupBy("player_id", "game_id", "stat_type")
            .agg(F.max_by(F.struct("value", "fantasy_points", "season", "week", "stat_id"), "stat_id").alias("_k")))
    per_game = kept.groupBy("player_id", "game_id").agg(
        F.max_by(F.struct(F.col("_k.season").alias("season"), F.col("_k.week").alias("week")),
                 F.col("_k.stat_id")).alias("_period"),
        F.sum("_k.fantasy_points").alias("stored_points"),
        *[F.max(F.when(F.col("stat_type") == F.lit(c), F.col("_k.value"))).alias(c) for c in STAT_COLUMNS])
    joined = per_game.join(players.select("player_id", "position"), "player_id")
    rescored = fantasy_points(F.col("position"), {c: F.col(c) for c in STAT_COLUMNS}, scoring)
    return joined.select("player_id", "game_id", F.col("_period.season").alias("season"),
                         F.col("_period.week").alias("week"), "position", "stored_points",
                         rescored.alias("rescored_points"))


def build_projections(stat_lines: DataFrame, players: DataFrame, season: int = 2025, start_week: int = 10,
                      n: int = 3, scoring: str = "Half PPR") -> DataFrame:
    """Project weeks ``start_week .. start_week + n - 1`` for every skill player from season-to-date lines.

    The base line is the mean of each stat over the player's distinct lines of
    the season before ``start_week`` (null counted 0). The base source gets one
    row per category of the position; each adjusted source gets a ``total``
    row of the scaled points.
    """
    lines = (stat_lines.where((F.col("season") == F.lit(season)) & (F.col("week") < F.lit(start_week)))
             .dropDuplicates())
    dim = skill_players(players).select("player_id", F.col("position").alias("_position"))
    base = (lines.join(dim, "player_id").groupBy("player_id", "_position")
            .agg(*[F.avg(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in STAT_COLUMNS])
            .withColumnRenamed("_position", "position"))
    base = base.withColumn("points", line_points(scoring))
    entry = "struct<source:string,stat_category:string,projected_points:double,projected_value:double>"
    categories = F.when(F.lit(False), F.lit(None).cast(f"array<{entry}>"))
    for position, cats in BASE_CATEGORIES.items():
        categories = categories.when(F.col("position") == F.lit(position), F.array(*[
            F.struct(F.lit(BASE_SOURCE).alias("source"), F.lit(c).alias("stat_category"),
                     F.col("points").alias("projected_points"), F.col(c).alias("projected_value")) for c in cats]))
    adjusted = F.array(*[
        F.struct(F.lit(src).alias("source"), F.lit("total").alias("stat_category"),
                 (F.col("points") * (F.lit(0.9) + F.lit(0.1) * F.pmod(F.col("player_id") + F.lit(c), F.lit(3))))
                 .alias("projected_points"),
                 F.lit(None).cast("double").alias("projected_value"))
        for src, c in ADJUSTED_SOURCES.items()])
    rows = base.select("player_id", F.explode(F.sequence(F.lit(start_week), F.lit(start_week + n - 1))).alias("week"),
                       F.concat(categories.cast(f"array<{entry}>"), adjusted.cast(f"array<{entry}>")).alias("_rows"))
    return rows.select("player_id", F.lit(season).alias("season"), "week", F.inline("_rows")).select(
        "player_id", "season", "week", "source", "stat_category", "projected_points", "projected_value")
