"""Raw-zone files and snapshot tables round-trip through Spark without deleting anything."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from fieldhouse import jobs, schemas
from fieldhouse.plans import players
from fieldhouse.sources import raw_zone, snapshots


def test_raw_objects_newest_landing_wins(spark, sf001):
    root = tempfile.mkdtemp(prefix="raw-objects-")
    latest = jobs.land_raw_payloads(spark, sf001).cache()
    raw_zone.write_objects(latest, root, "20260101T000000-a")
    changed = latest.orderBy("bucket", "object_key").limit(3).withColumn("payload", F.lit('{"v": 2}'))
    raw_zone.write_objects(changed, root, "20260102T000000-b")
    current = raw_zone.read_objects(spark, root)
    assert current.count() == latest.count()
    assert current.where(F.col("payload") == '{"v": 2}').count() == 3
    assert sorted(os.listdir(root)) == ["landing=20260101T000000-a", "landing=20260102T000000-b"]


def test_raw_lines_from_files_match_the_line_table(spark, sf001):
    root = tempfile.mkdtemp(prefix="raw-zone-")
    table = jobs.Tables(spark, sf001).raw_zone_lines
    keys = table.select("bucket", "object_key").distinct().orderBy("bucket", "object_key").collect()
    chosen = [keys[0], keys[-1]]
    for bucket, key in chosen:
        os.makedirs(os.path.dirname(os.path.join(root, bucket, key)), exist_ok=True)
        rows = (table.where((F.col("bucket") == bucket) & (F.col("object_key") == key))
                .dropDuplicates(["line_no"]).orderBy("line_no").collect())
        with open(os.path.join(root, bucket, key), "w") as fh:
            fh.write("\n".join(r.body for r in rows))
    lines = raw_zone.raw_lines(spark, root, sorted({b for b, _ in chosen}))
    expected = table.join(spark.createDataFrame(chosen, "bucket string, object_key string"), ["bucket", "object_key"])
    assert lines.select("bucket", "object_key", "line_no", "body").exceptAll(
        expected.select("bucket", "object_key", "line_no", "body").dropDuplicates()).count() == 0
    unified = players.unify_players(lines, dt.datetime(2026, 1, 1))
    assert unified.count() == players.unify_players(expected.dropDuplicates(["bucket", "object_key", "line_no"]),
                                                    dt.datetime(2026, 1, 1)).count()


def test_snapshot_tables_replace_only_changed_seasons(spark):
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    base = {f.name: None for f in schemas.PLAYER_STATS.fields}
    first = spark.createDataFrame([{**base, "stat_id": i, "season": s, "value": 1.0}
                                   for i, s in enumerate([2024, 2024, 2025])], schemas.PLAYER_STATS)
    snapshots.write_snapshot(first, warehouse, "player_stats", "20260101T000000-a", ["season"])
    second = spark.createDataFrame([{**base, "stat_id": 9, "season": 2025, "value": 2.0}], schemas.PLAYER_STATS)
    changed = spark.createDataFrame([(2025,)], "season int")
    snapshots.write_snapshot(second, warehouse, "player_stats", "20260102T000000-b", ["season"], changed)
    current = snapshots.read_current(spark, warehouse, "player_stats", "season")
    assert sorted((r.stat_id, r.season) for r in current.collect()) == [(0, 2024), (1, 2024), (9, 2025)]
    assert len(os.listdir(os.path.join(warehouse, "player_stats"))) == 2


def test_provider_readers_and_missing_tables(spark, sf001):
    from fieldhouse.plans.daily import create_missing_tables

    root = tempfile.mkdtemp(prefix="raw-providers-")
    table = jobs.Tables(spark, sf001).raw_zone_lines
    for bucket in raw_zone.BUCKETS:
        key = table.where(F.col("bucket") == bucket).select("object_key").orderBy("object_key").first()[0]
        os.makedirs(os.path.dirname(os.path.join(root, bucket, key)), exist_ok=True)
        rows = (table.where((F.col("bucket") == bucket) & (F.col("object_key") == key))
                .dropDuplicates(["line_no"]).orderBy("line_no").collect())
        with open(os.path.join(root, bucket, key), "w") as fh:
            fh.write("\n".join(r.body for r in rows))
    for reader, source in [(players.read_espn_players, "espn"), (players.read_nfl_players, "nfl"),
                           (players.read_sleeper_players, "sleeper")]:
        df = reader(spark, root)
        assert df.count() > 0 and {r.source for r in df.select("source").distinct().collect()} == {source}
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    created = create_missing_tables(spark, warehouse, "20260101T000000-a")
    assert len(created) == 9
    assert create_missing_tables(spark, warehouse, "20260102T000000-b") == []
    assert snapshots.read_current(spark, warehouse, "teams").schema == schemas.TEAMS


def test_compaction_keeps_the_current_state(spark):
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    base = {f.name: None for f in schemas.PLAYER_STATS.fields}

    def rows(items):
        return spark.createDataFrame([{**base, "stat_id": i, "season": s} for i, s in items], schemas.PLAYER_STATS)

    snapshots.write_snapshot(rows([(1, 2024), (2, 2025)]), warehouse, "player_stats", "20260101T000000-a", ["season"])
    changed = spark.createDataFrame([(2025,)], "season int")
    snapshots.write_snapshot(rows([(3, 2025)]), warehouse, "player_stats", "20260102T000000-b", ["season"], changed)
    before = sorted((r.stat_id, r.season) for r in snapshots.read_current(spark, warehouse, "player_stats", "season").collect())
    snapshots.compact(spark, warehouse, "player_stats", "season", "20260103T000000-c")
    after = sorted((r.stat_id, r.season) for r in snapshots.read_current(spark, warehouse, "player_stats", "season").collect())
    assert before == after == [(1, 2024), (3, 2025)]
    names = sorted(os.listdir(os.path.join(warehouse, "player_stats")))
    assert names[0].endswith(".full") and names[-1].endswith(".full") and len(names) == 3
