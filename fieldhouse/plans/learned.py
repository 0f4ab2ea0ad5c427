"""Weekly projections learned from the weeks already played.

A player's season mean is drawn towards the typical week of their position, more so the fewer weeks it rests on, and never
by more than a limit, so that outstanding players stay outstanding. How strongly and how far is learned: each candidate
projects all past weeks from the weeks before them, and the one with the smallest mean error wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldhouse.operators.filters import skill_players
from fieldhouse.plans.analytics import weekly_player_points

PULLS = (0, 1, 2, 4, 8, 16, 32)  # weeks that the typical week counts for; 0 leaves the mean as it is
LIMITS = (1, 2, 3, 5, 8, 12)  # points by which a mean may move
SOURCE = "learned"


def _drawn(mean: Column, weeks: Column, typical: Column, pull: Column, limit: Column) -> Column:
    shift = pull / (weeks + pull) * (typical - mean)
    return mean + F.greatest(-limit, F.least(limit, shift))


def _choices(examples: DataFrame) -> DataFrame:
    """Per position, the pull and limit whose projections come nearest to the weeks in ``examples``."""
    tried = [(pull, limit) for pull in PULLS for limit in LIMITS if pull or limit == LIMITS[0]]
    number = lambda value: F.lit(float(value))
    errors = [F.avg(F.abs(_drawn(F.col("mean"), F.col("weeks"), F.col("typical"), number(pull), number(limit)) - F.col("points")))
              .alias(f"e{i}") for i, (pull, limit) in enumerate(tried)]
    ranked = F.array(*[F.struct(F.col(f"e{i}").alias("error"), number(pull).alias("pull"), number(limit).alias("limit"))
                       for i, (pull, limit) in enumerate(tried)])
    return (examples.groupBy("position").agg(*errors)
            .select("position", F.array_min(ranked).alias("best")).select("position", "best.pull", "best.limit"))


def train_weekly_projections(stats: DataFrame, players: DataFrame, season: int = 2025, start_week: int = 10,
                             weeks: int = 3) -> DataFrame:
    """Projected points of every skill player for ``weeks`` weeks from ``start_week``, learned from all earlier weeks.

    Returns ``player_id, season, week, baseline_points, projected_points``; the baseline is the player's mean over the
    season's earlier weeks, and only players who have one get rows. Later stat rows have no influence.
    """
    before = stats.where((F.col("season") < season) | ((F.col("season") == season) & (F.col("week") < start_week)))
    played = (weekly_player_points(before).where("fantasy_points is not null and week is not null")
              .select("player_id", "season", "week", F.col("fantasy_points").alias("points"))
              .join(skill_players(players).select("player_id", "position"), "player_id"))
    typical = played.groupBy("position").agg(F.percentile_approx("points", 0.5).alias("typical"))
    # What was known of a player one to ``weeks`` weeks before each week played; a window holds one player's season.
    def known(ahead: int) -> Column:
        earlier = Window.partitionBy("player_id", "season").orderBy("week").rangeBetween(Window.unboundedPreceding, -ahead)
        return F.struct(F.avg("points").over(earlier).alias("mean"), F.count("points").over(earlier).alias("weeks"))

    examples = (played.select("position", "points", *[known(i + 1).alias(f"known_{i}") for i in range(weeks)])
                .select("position", "points", F.explode(F.array(*[f"known_{i}" for i in range(weeks)])).alias("known"))
                .select("position", "points", "known.*").where("weeks > 0").join(typical, "position"))
    season_so_far = (played.where(F.col("season") == season).groupBy("player_id", "position")
                     .agg(F.avg("points").alias("mean"), F.count("*").alias("weeks")))
    choices = typical.join(_choices(examples), "position", "left").fillna({"pull": 0.0, "limit": 0.0})
    projected = _drawn(F.col("mean"), F.col("weeks"), F.col("typical"), F.col("pull"), F.col("limit"))
    return (season_so_far.join(choices, "position")
            .select("player_id", F.lit(season).alias("season"), F.explode(F.sequence(F.lit(start_week), F.lit(start_week + weeks - 1)))
                    .alias("week"), F.col("mean").alias("baseline_points"),
                    F.when(F.col("pull") == 0, F.col("mean")).otherwise(projected).alias("projected_points")))


def projection_errors(projected: DataFrame, stats: DataFrame) -> DataFrame:
    """Mean absolute errors of learned and baseline projections over the weeks already played, week by week."""
    actual = weekly_player_points(stats).where("fantasy_points is not null").select("player_id", "season", "week", "fantasy_points")
    error = lambda name: F.avg(F.abs(F.col(f"{name}_points") - F.col("fantasy_points"))).alias(f"{name}_error")
    return (projected.join(actual, ["player_id", "season", "week"]).groupBy("season", "week")
            .agg(F.count("*").alias("players"), error("projected"), error("baseline")))


def as_projections(projected: DataFrame) -> DataFrame:
    """Learned projections as rows of the projections table, under a source of their own."""
    return projected.select("player_id", "season", "week", F.lit(SOURCE).alias("source"), F.lit("total").alias("stat_category"),
                            "projected_points", F.lit(None).cast("double").alias("projected_value"))
