"""Building blocks: distributed surrogate keys and sketch-based distinct counts."""

from pyspark.sql import functions as F

from fieldhouse import schemas
from fieldhouse.operators.keys import assign_ids
from fieldhouse.plans import reports


def test_assigned_ids_do_not_depend_on_partitioning(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("k"), F.lit("x").alias("v"))
    first = assign_ids(rows.repartition(3), ["k"], "new_id", 100, buckets=8)
    second = assign_ids(rows.repartition(11, "v").orderBy(F.rand(5)), ["k"], "new_id", 100, buckets=8)
    a = {r.k: r.new_id for r in first.collect()}
    b = {r.k: r.new_id for r in second.collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 5101))


def _team_rows(spark, players_per_team):
    player_rows, stat_rows = [], []
    pid = 0
    for team, count in players_per_team.items():
        for _ in range(count):
            pid += 1
            player_rows.append((pid, team))
            stat_rows.append((pid, pid, 1, 1, 2025, "rushing_yards", 10.0, "RB", None, 1.0, None, None))
    base = {f.name: None for f in schemas.PLAYERS.fields}
    players = spark.createDataFrame([{**base, "player_id": p, "name": f"P{p}", "position": "RB", "team": t}
                                     for p, t in player_rows], schemas.PLAYERS)
    stats = spark.createDataFrame(stat_rows, schemas.PLAYER_STATS)
    teams = spark.createDataFrame([], schemas.TEAMS)
    return stats, players, teams


def test_sketch_counts_exact_when_small_and_close_when_large(spark):
    stats, players, teams = _team_rows(spark, {"SMALL": 97, "LARGE": 20000})
    got = {r.team: r.player_count for r in reports.approx_team_player_counts(stats, players, teams).collect()}
    assert got["SMALL"] == 97
    assert abs(got["LARGE"] - 20000) <= 0.05 * 20000
