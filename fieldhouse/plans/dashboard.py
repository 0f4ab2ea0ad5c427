"""Every dashboard report for every filter choice at once.

A report's answers for all choices are one table: its rows, with the choice in ``for_season``, ``for_week``,
``for_position`` and ``for_player_id``. Each is one grouped plan, not a run per choice, and the stat rows are read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse.functions.feeds import upcoming_week
from fieldhouse.functions.labels import stat_label
from fieldhouse.operators.filters import ALL, skill_players
from fieldhouse.operators.joins import player_dimension
from fieldhouse.operators.topk import top_k_per_group
from fieldhouse.plans import reports
from fieldhouse.plans.reports import GROUP_KEYS
from fieldhouse.sources.tables import stored

POSITIONS = ["QB", "RB", "WR", "TE", "K", "DEF"]
WEEKS = range(1, 18)
CHOICES = {"season": "int", "week": "int", "position": "string", "player_id": "bigint"}


def _position_choices() -> Column:
    """The position choices that show a row: all positions, and its own if that can be chosen."""
    own = F.when(F.col("position").isin(POSITIONS), F.col("position"))
    return F.explode(F.array_compact(F.array(F.lit(ALL), own)))


def _average() -> Column:
    return F.when(F.sum("scored") > 0, F.sum("points") / F.sum("scored")).alias("avg_fantasy_points")


def _labels_text(labels: Column) -> Column:
    return F.when(F.size(labels) > 0, F.array_join(F.array_sort(labels), ", "))


def dashboard_reports(stats: DataFrame, players: DataFrame, teams: DataFrame, projections: DataFrame, injuries: DataFrame,
                      season: int = 2026) -> dict[str, DataFrame]:
    """The answers of each report for the seasons up to ``season``, by the report's name."""
    seasons = [season - 2, season - 1, season]
    dim = player_dimension(players, teams)
    weekly = stored(stats.where(F.col("season").isin(seasons)).groupBy(F.col("season").alias("for_season"), "week", "player_id").agg(
        F.sum("fantasy_points").alias("points"), F.count("fantasy_points").alias("scored"),
        F.collect_list(stat_label(F.col("stat_type"), F.col("value"))).alias("labels")), "dashboard")
    compared = stored(_weekly_comparison(projections.where(F.col("season").isin(seasons)), dim), "dashboard")
    by_player = weekly.groupBy("for_season", "player_id").agg(F.sum("points").alias("points"), F.sum("scored").alias("scored"))
    skilled = by_player.join(skill_players(dim), "player_id")
    return {
        "top_performers": _top_performers(weekly, dim),
        "top_projections": _top_projections(compared),
        "top_projections_by_position": top_k_per_group(
            skill_players(compared), ["for_season", "for_week", "position"],
            [F.col("avg_projection").desc_nulls_last(), F.col("player_name").asc_nulls_last(), F.col("team").asc_nulls_last()], 10),
        "position_weekly_average": (
            weekly.drop("labels").join(players.where(F.col("position").isin(POSITIONS)).select("player_id", "position"), "player_id")
            .groupBy("for_season", F.col("position").alias("for_position"), "week").agg(_average())),
        "team_performance": skilled.groupBy("for_season", "team").agg(_average(), F.count("*").alias("player_count")),
        "team_position_value": skilled.groupBy("for_season", "team", "position").agg(_average(), F.count("*").alias("player_count")),
        "player_trend": weekly.join(players, "player_id", "left_semi").select(
            "for_season", F.col("player_id").alias("for_player_id"), "week", F.col("points").alias("fantasy_points"),
            _labels_text(F.col("labels")).alias("stats")),
        "injury_report": reports.injury_report(injuries, players, teams).select(_position_choices().alias("for_position"), "*"),
        "player_directory": reports.player_directory(players),
        "injuries_by_status": reports.injuries_by_status(injuries, players),
        "injuries_by_position": reports.injuries_by_position(injuries, players),
        "injuries_by_team": reports.injuries_by_team(injuries, players, teams),
    }


def _top_performers(weekly: DataFrame, dim: DataFrame) -> DataFrame:
    """The ten best groups of each season, week and position choice."""
    groups = (weekly.where(F.col("week").isin(list(WEEKS))).join(dim, "player_id")
              .groupBy("for_season", F.col("week").alias("for_week"), *GROUP_KEYS)
              .agg(F.sum("points").alias("fantasy_points"), _labels_text(F.flatten(F.collect_list("labels"))).alias("key_stats")))
    order = [F.col("fantasy_points").desc_nulls_first(), *[F.col(c).asc_nulls_last() for c in GROUP_KEYS]]
    return top_k_per_group(groups.select(_position_choices().alias("for_position"), "*"), ["for_season", "for_week", "for_position"], order, 10)


def _weekly_comparison(projections: DataFrame, dim: DataFrame) -> DataFrame:
    """Each source's mean projection and their consensus, under every week whose choice shows it."""
    shown = F.array(*[F.struct(F.lit(week).alias("chosen"), F.lit(upcoming_week(week)).alias("week")) for week in WEEKS])
    compared = reports.projection_comparison(projections.join(dim, "player_id"), by=["season", "week"])
    chosen = F.explode(F.filter(shown, lambda choice: choice["week"] == F.col("week"))["chosen"]).alias("for_week")
    return compared.select("*", chosen).drop("week").withColumnRenamed("season", "for_season")


def _top_projections(compared: DataFrame) -> DataFrame:
    """The fifteen best projections of each season and week, and all those of each position."""
    order = [F.col("avg_projection").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in GROUP_KEYS]]
    best = top_k_per_group(compared, ["for_season", "for_week"], order, 15).withColumn("for_position", F.lit(ALL))
    return best.unionByName(compared.where(F.col("position").isin(POSITIONS)).withColumn("for_position", F.col("position")))


def choice_counts(answers: dict[str, DataFrame]) -> DataFrame:
    """The rows held for each report and filter choice; a filter that a report doesn't take is null."""
    counts = []
    for name, rows in answers.items():
        taken = [F.col(f"for_{c}").alias(c) for c in CHOICES if f"for_{c}" in rows.columns]
        counted = rows.groupBy(*taken).agg(F.count("*").alias("row_count")).where("row_count > 0")
        counts.append(counted.select(F.lit(name).alias("report"), *[
            (F.col(c) if c in counted.columns else F.lit(None)).cast(kind).alias(c) for c, kind in CHOICES.items()], "row_count"))
    return reduce(DataFrame.union, counts)
