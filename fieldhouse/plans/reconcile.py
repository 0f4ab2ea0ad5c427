"""The warehouse's season totals beside those of an independent provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.functions.feeds import kind_lookup
from fieldhouse.functions.names import name_form

# The provider's (table, stat) of each stat type that the warehouse holds.
STAT_TYPES = {
    ("passing", "yds"): "passing_yards", ("passing", "td"): "passing_tds", ("passing", "int"): "interceptions",
    ("rushing", "yds"): "rushing_yards", ("rushing", "td"): "rushing_tds",
    ("receiving", "rec"): "receptions", ("receiving", "yds"): "receiving_yards", ("receiving", "td"): "receiving_tds",
}
TOLERANCE = 0.001


def reconcile_season_stats(provided: DataFrame, people: DataFrame, players: DataFrame, stats: DataFrame) -> DataFrame:
    """Each season total of the provider (``timed_season_stats``) beside the sum of the person's stored stats.

    A provider's player is found by name form and team. ``status`` tells whether the values are ``equal`` or ``different``,
    the stored one is ``missing``, or the name stands for no player or several (``unknown_player``, ``ambiguous_player``).
    A stat row that was loaded again counts once.
    """
    kept = provided.withColumn("stat", kind_lookup(STAT_TYPES, F.col("stat_type"), F.col("stat_name"))).where(
        "stat is not null and season is not null and player_name is not null and team is not null and stat_value is not null")
    order = F.struct("message_ts", "kafka_partition", "kafka_offset", "idx")
    totals = (kept.select("season", name_form("player_name").alias("name"), "team", F.col("stat").alias("stat_type"), "stat_value",
                          order.alias("at"))
              .groupBy("season", "name", "team", "stat_type").agg(F.max_by("stat_value", "at").alias("provider_value")))
    named = (players.where("team is not null").join(people, "player_id").select(name_form("name").alias("name"), "team", "person_id")
             .groupBy("name", "team").agg(F.min("person_id").alias("low"), F.max("person_id").alias("high")))
    # Rows without a game can't repeat one another, so each is a game of its own.
    game = F.struct("game_id", F.when(F.col("game_id").isNull(), F.col("stat_id"))).alias("game")
    stored_totals = (stats.where(F.col("stat_type").isin(*STAT_TYPES.values())).join(people, "player_id")
                     .groupBy("person_id", "season", "stat_type", game).agg(F.max_by("value", "stat_id").alias("value"))
                     .groupBy("person_id", "season", "stat_type").agg(F.sum("value").alias("warehouse_value")))
    found = (totals.join(named, ["name", "team"], "left").withColumn("person_id", F.when(F.col("low") == F.col("high"), F.col("low")))
             .join(stored_totals, ["person_id", "season", "stat_type"], "left"))
    status = (F.when(F.col("low").isNull(), "unknown_player").when(F.col("person_id").isNull(), "ambiguous_player")
              .when(F.col("warehouse_value").isNull(), "missing")
              .when(F.abs(F.col("provider_value") - F.col("warehouse_value")) < TOLERANCE, "equal").otherwise("different"))
    return found.select("season", "name", "team", "stat_type", "person_id", "provider_value", "warehouse_value", status.alias("status"))
