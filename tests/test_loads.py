"""Loads into an existing warehouse, ingest from files, and leagues."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fieldhouse import jobs, schemas
from fieldhouse.plans import warehouse
from fieldhouse.plans.loads import WarehouseLoad
from fieldhouse.sources.snapshots import read_current
from tests.test_warehouse import table

AS_OF, LATER = dt.datetime(2026, 9, 1, 4), dt.datetime(2026, 9, 2, 4)


def line(**values):
    return {"player_id": 1, "game_id": 1, "season": 2025, "week": 1, "position": "QB", "passing_yards": 100.0} | values


def stats_load(spark, root, lines, as_of):
    rows = table(spark, schemas.STAT_LINES, lines) if lines else spark.createDataFrame([], schemas.STAT_LINES)
    load = WarehouseLoad(spark, root, f"{root}/none", as_of)
    stats = load.merge("player_stats", lambda t: warehouse.upsert_player_stats(t, rows, as_of))
    step = load.steps[-1]
    return {(r.game_id, r.season): (r.stat_id, r.value) for r in stats.collect()}, step[2:5], step[5]


def test_no_changed_stat_is_lost_whatever_its_season(spark, tmp_path):
    root = str(tmp_path)
    first, counts, _ = stats_load(spark, root, [line(), line(game_id=2, season=2024)], AS_OF)
    assert counts == (2, 2, 0)
    # Another season in the line of a known game, a line without a season, and an untouched season.
    second, counts, _ = stats_load(spark, root, [line(game_id=2, passing_yards=7.0), line(game_id=3, season=None)], LATER)
    assert second == {**first, (2, 2024): (first[2, 2024][0], 7.0), (3, None): (3, 100.0)}
    assert counts == (2, 1, 1)  # rows written: only the seasons that changed


def test_an_empty_load_writes_nothing_and_stops_nothing(spark, tmp_path):
    before, _, _ = stats_load(spark, str(tmp_path), [line()], AS_OF)
    assert stats_load(spark, str(tmp_path), [], LATER) == (before, (0, 0, 0), None)


def test_daily_load_goes_on_without_stat_lines(spark, tiny, tmp_path):
    t = jobs.Tables(spark, tiny)
    for name in ("raw_zone_lines", "feed_messages"):
        getattr(t, name).write.parquet(f"{tmp_path}/in/{name}.parquet")
    t.stat_lines.limit(0).write.parquet(f"{tmp_path}/in/stat_lines.parquet")  # and no processed game feed at all
    jobs.daily_warehouse_load(spark, tiny, AS_OF, f"{tmp_path}/w")
    summary = jobs.daily_warehouse_load(spark, f"{tmp_path}/in", LATER, f"{tmp_path}/w").collect()
    steps = {r.step: r for r in summary}
    assert (steps["player_stats"].rows, steps["injuries"].updated > 0) == (0, True)
    assert read_current(spark, f"{tmp_path}/w", "load_summary").count() == len(summary)


def test_players_are_ingested_from_the_archived_files(spark, sf001, tmp_path):
    raw, root = f"{tmp_path}/raw", f"{tmp_path}/w"
    found = jobs.ingest_landed_players(spark, sf001, AS_OF, raw_root=raw, warehouse_root=root).drop("processed_at")
    expected = []
    text = lambda value: value if value is None or isinstance(value, str) else json.dumps(value)
    for row in jobs.land_raw_payloads(spark, sf001).where("object_key like 'players/%'").collect():
        data = json.loads(row.payload)
        if row.bucket == "raw-espn-data":
            records = data if isinstance(data, list) else data.get("players", [])
            expected += [tuple(text(r.get(k)) for k in ("id", "fullName", "position", "proTeamId")) + ("espn",)
                         for r in records if isinstance(r, dict)]
        if row.bucket == "raw-sleeper-data":
            expected += [tuple(text(r.get(k)) for k in ("player_id", "full_name", "position", "team")) + ("sleeper",)
                         for r in data.values() if isinstance(r, dict)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr) and expected
    players = WarehouseLoad(spark, root, sf001, AS_OF).current("players").cache()
    players.count()
    again = jobs.ingest_landed_players(spark, sf001, AS_OF, raw_root=raw, warehouse_root=root).drop("processed_at")
    assert again.exceptAll(found).count() == found.exceptAll(again).count() == 0
    after = WarehouseLoad(spark, root, sf001, AS_OF).current("players")
    assert after.exceptAll(players).count() == players.exceptAll(after).count() == 0


def test_leagues_keep_their_keys_and_take_the_latest_document(spark, sf001, tmp_path):
    leagues = jobs.load_fantasy_leagues(spark, sf001, AS_OF, warehouse_root=str(tmp_path)).cache()
    latest = {}
    for r in jobs.league_documents(spark, sf001).collect():
        if r.league_id is not None and r.name is not None and len(r.name) <= 100:
            order = (r.message_ts is not None, r.message_ts, r.kafka_partition, r.kafka_offset)
            key = (r.source, r.league_id)
            if key not in latest or order > latest[key][0]:
                latest[key] = (order, r.name, r.team_count)
    assert {(r.platform, r.source_id): (r.name, r.teams_count) for r in leagues.collect()} == {k: v[1:] for k, v in latest.items()}
    again = jobs.load_fantasy_leagues(spark, sf001, AS_OF, warehouse_root=str(tmp_path))
    assert again.exceptAll(leagues).count() == leagues.exceptAll(again).count() == 0


@pytest.mark.parametrize("name", ["players", "games"])
def test_a_merge_reads_its_target_once(spark, sf001, name):
    from tests.test_plans import plan_text

    t = jobs.Tables(spark, sf001)
    merged = (warehouse.upsert_players(t.players, t.raw_zone_lines, AS_OF) if name == "players"
              else warehouse.upsert_games(t.games, warehouse.resolve_game_teams(t.unified_games, t.teams), AS_OF))
    physical = plan_text(merged).split("== Physical Plan ==")[1]
    assert sum("FileScan parquet" in line and f"/{name}.parquet" in line for line in physical.splitlines()) == 1
