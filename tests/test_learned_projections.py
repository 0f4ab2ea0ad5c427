"""Projections learned from past weeks: they look at nothing later and don't fall behind the season mean."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldhouse import jobs
from fieldhouse.plans import learned


@pytest.mark.parametrize("season,week", [(2025, 10), (2024, 14)])
def test_error_is_no_greater_than_the_season_means(spark, sf001, season, week):
    t = jobs.Tables(spark, sf001)
    projected = learned.train_weekly_projections(t.player_stats, t.players, season, week).cache()
    errors = learned.projection_errors(projected, t.player_stats).agg(
        F.sum("players").alias("n"), F.sum(F.col("players") * F.col("projected_error")).alias("projected"),
        F.sum(F.col("players") * F.col("baseline_error")).alias("baseline")).first()
    assert errors.n >= 50 and errors.projected <= errors.baseline
    assert projected.where(F.col("projected_points").isNull() | F.isnan("projected_points")).count() == 0
    means = (t.player_stats.where((F.col("season") == season) & (F.col("week") < week)).groupBy("player_id", "week")
             .agg(F.sum("fantasy_points").alias("points")).where("points is not null").groupBy("player_id").agg(F.avg("points").alias("mean"))
             .join(t.players.where(F.col("position").isin("QB", "RB", "WR", "TE")), "player_id"))
    rows = {(r.player_id, r.week): r.baseline_points for r in projected.collect()}
    assert rows == {(r.player_id, week + i): pytest.approx(r["mean"]) for r in means.collect() for i in range(3)}


def test_later_rows_have_no_influence(spark, sf001):
    t = jobs.Tables(spark, sf001)
    later = (F.col("season") > 2024) | ((F.col("season") == 2024) & (F.col("week") >= 8))
    changed = t.player_stats.withColumn("fantasy_points", F.when(later, 999.0).otherwise(F.col("fantasy_points"))).where("stat_id % 3 > 0 or not (season > 2024)")
    a, b = ({(r.player_id, r.week): round(r.projected_points, 9) for r in learned.train_weekly_projections(stats, t.players, 2024, 8).collect()}
            for stats in (t.player_stats, changed))
    assert a == b and a


def test_learned_projections_join_the_table_as_a_source(spark, sf001, tmp_path):
    as_of = dt.datetime(2026, 9, 1, 4)
    learned_rows = jobs.train_weekly_projections(spark, sf001, as_of=as_of, warehouse_root=str(tmp_path))
    load = jobs.WarehouseLoad(spark, str(tmp_path), sf001, as_of)
    assert load.current("projections").where(F.col("source") == learned.SOURCE).count() == learned_rows.count() > 0
