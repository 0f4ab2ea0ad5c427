"""Warehouse merges: matched rows update, new keys get fresh ids, and a second run changes nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldhouse import jobs, schemas
from fieldhouse.plans import feeds, scoring, warehouse

AS_OF = dt.datetime(2026, 9, 1, 4)


def rows_of(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in (r[i] for i in key)))


def assert_second_run_is_noop(first, second, key):
    assert first.count() == second.count()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def assert_new_ids(before, after, id_col):
    top = before.agg(F.max(id_col)).first()[0] or 0
    new = after.join(before.select(id_col), id_col, "left_anti")
    assert new.where(F.col(id_col) <= top).count() == 0
    assert after.select(id_col).distinct().count() == after.count() - (before.count() - before.select(id_col).distinct().count())


def table(spark, schema, rows):
    base = {f.name: None for f in schema.fields}
    return spark.createDataFrame([{**base, **r} for r in rows], schema)


def test_upsert_players_updates_matches_and_adds_keys(spark):
    t0 = dt.datetime(2020, 1, 1)
    target = table(spark, schemas.PLAYERS, [
        dict(player_id=10, source="espn", source_id="1", name="Old", position="RB", team="X", age=30,
             created_at=t0, updated_at=t0),
        dict(player_id=11, source="espn", source_id="1", name="Old copy", position="RB", team="Y",
             created_at=t0, updated_at=t0),  # repeated key: both rows update
        dict(player_id=12, source="nfl", source_id="00-1", name="Keep", position="QB", created_at=t0, updated_at=t0),
    ])
    lines = spark.createDataFrame([
        ("raw-espn-data", "players/2026/batch_0_50.json", 0, '{"id": "1", "fullName": "New", "proTeamId": 7}',
         dt.datetime(2026, 1, 2)),
        ("raw-espn-data", "players/2026/batch_50_50.json", 3, '{"id": "1", "fullName": "Older", "position": "WR"}',
         dt.datetime(2026, 1, 1)),
        ("raw-espn-data", "players/2026/batch_0_50.json", 1, '{"id": "2", "fullName": "Fresh", "proTeamId": "9"}',
         dt.datetime(2026, 1, 2)),
        ("raw-espn-data", "players/2026/batch_0_50.json", 2, '{"id": null, "fullName": "No id"}',
         dt.datetime(2026, 1, 2)),
        ("raw-espn-data", "players/2026/batch_0_50.json", 4, '{"id": "3", "fullName": "' + "x" * 101 + '"}',
         dt.datetime(2026, 1, 2)),
        ("raw-espn-data", "players/2026/batch_0_50.json", 5, '{"id": "4", "fullName": "Trunc',
         dt.datetime(2026, 1, 2)),
    ], schemas.RAW_ZONE_LINES)
    out = warehouse.upsert_players(target, lines, AS_OF)
    got = {r.player_id: r for r in out.collect()}
    assert set(got) == {10, 11, 12, 13}
    assert got[10].name == "New" and got[10].position is None and got[10].team == "7" and got[10].age == 30
    assert got[11].name == "New" and got[11].updated_at == AS_OF and got[11].created_at == t0
    assert got[12].name == "Keep" and got[12].updated_at == t0
    assert got[13].source_id == "2" and got[13].team == "9" and got[13].created_at == AS_OF
    _, rejects = warehouse.incoming_players(lines)
    assert sorted(r.reason for r in rejects.collect()) == ["name_too_long", "no_source_id"]
    assert_second_run_is_noop(out, warehouse.upsert_players(out, lines, AS_OF), [0])


def test_ensure_teams_adds_unseen_codes_exactly(spark):
    t0 = dt.datetime(2020, 1, 1)
    teams = table(spark, schemas.TEAMS, [dict(team_id=5, team_name="Alpha", abbreviation="ABCD", created_at=t0,
                                              updated_at=t0),
                                         dict(team_id=6, team_name="Alpha again", abbreviation="ABCD"),
                                         dict(team_id=7, team_name="No code", abbreviation=None)])
    games = spark.createDataFrame([("ABCD", "abcd", None, None, None, None, None, None, None),
                                   ("", None, None, None, None, None, None, None, None),
                                   ("NEW ", "abcd", None, None, None, None, None, None, None)],
                                  schemas.UNIFIED_GAMES)
    out = warehouse.ensure_teams(teams, games, AS_OF)
    added = {r.abbreviation: r for r in out.where(F.col("team_id") > 7).collect()}
    assert set(added) == {"abcd", "NEW "}
    assert all(r.team_name == r.abbreviation and r.created_at == AS_OF and r.head_coach is None
               for r in added.values())
    assert {r.team_id for r in added.values()} == {8, 9}
    assert_second_run_is_noop(out, warehouse.ensure_teams(out, games, AS_OF), [0])


def test_games_resolve_match_and_upsert(spark):
    teams = table(spark, schemas.TEAMS, [dict(team_id=1, team_name="A", abbreviation="AAA"),
                                         dict(team_id=3, team_name="A2", abbreviation="AAA"),
                                         dict(team_id=2, team_name="B", abbreviation="BBB")])
    day = dt.date(2025, 9, 7)
    games = table(spark, schemas.GAMES, [dict(game_id=40, home_team_id=1, away_team_id=2, game_date=day, week=1,
                                              season=2025, stadium="Old", home_score=1, away_score=2)])
    feed = spark.createDataFrame([
        ("AAA", "BBB", day, 1, 2025, "New", "Rain", 21, None),       # known game: scores update, null included
        ("AAA", "BBB", day, 1, 2025, "New", "Rain", 21, None),       # exact repeat
        ("BBB", "AAA", day, 2, 2025, "S", "Sun", 3, 4),              # new game
        ("BBB", "AAA", None, 3, 2025, "S", "Sun", 3, 4),             # null key part: rejected
        ("aaa", "BBB", day, 1, 2025, "S", "Sun", 3, 4),              # unknown code: dropped
    ], schemas.UNIFIED_GAMES)
    resolved = warehouse.resolve_game_teams(feed, teams)
    assert resolved.count() == 4 and resolved.where(F.col("home_team_id") == 3).count() == 0
    assert warehouse.unresolved_games(feed, teams).count() == 1
    matched = {(r.home_team_id, r.week): (r.matched, r.game_id) for r in
               warehouse.match_incoming_games(resolved, games).collect()}
    assert matched == {(1, 1): (True, 40), (2, 2): (False, None), (2, 3): (False, None)}
    out = warehouse.upsert_games(games, resolved, AS_OF)
    got = {r.game_id: r for r in out.collect()}
    assert set(got) == {40, 41}
    assert (got[40].home_score, got[40].away_score, got[40].stadium) == (21, None, "Old")
    assert got[41].stadium == "S" and got[41].created_at == AS_OF
    assert warehouse.rejected_games(resolved).count() == 1
    assert_second_run_is_noop(out, warehouse.upsert_games(out, resolved, AS_OF), [0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,key", [("upsert_player_stats", "stat_id"), ("upsert_projections", "projection_id"),
                                      ("upsert_players", "player_id"), ("upsert_games", "game_id"),
                                      ("upsert_injuries", "injury_id"), ("ensure_teams", "team_id")])
def test_loads_over_the_tables(spark, folder, name, key):
    import os

    from tests.conftest import data_root

    sf001 = os.path.join(data_root(), folder)
    t = jobs.Tables(spark, sf001)
    target = getattr(t, {"upsert_player_stats": "player_stats", "upsert_projections": "projections",
                         "upsert_players": "players", "upsert_games": "games", "upsert_injuries": "injuries",
                         "ensure_teams": "teams"}[name])
    out = getattr(jobs, name)(spark, sf001).cache()
    assert out.columns == target.columns
    assert out.count() >= target.count()
    # every old row survives with its id; new ids are distinct and above the old ones
    assert target.select(key).exceptAll(out.select(key)).count() == 0
    assert_new_ids(target, out, key)


def test_player_stats_second_load_changes_nothing(spark, sf001):
    t = jobs.Tables(spark, sf001)
    once = warehouse.upsert_player_stats(t.player_stats, t.stat_lines, AS_OF).cache()
    twice = warehouse.upsert_player_stats(once, t.stat_lines, AS_OF)
    assert_second_run_is_noop(once, twice, [0])


def test_projections_second_load_changes_nothing(spark, sf001):
    t = jobs.Tables(spark, sf001)
    built = scoring.build_projections(t.stat_lines, t.players)
    once = warehouse.upsert_projections(t.projections, built, AS_OF).cache()
    assert_second_run_is_noop(once, warehouse.upsert_projections(once, built, AS_OF), [0])


def _reports(spark, rows):
    schema = ("topic string, kafka_partition int, kafka_offset bigint, message_ts timestamp, report_date date, "
              "source_id string, player_id bigint, injury_type string, body_part string, practice_status string, "
              "game_status string, notes string")
    return spark.createDataFrame(rows, schema)


def test_injury_loads_later_reports_update_statuses_and_notes(spark):
    day = dt.date(2025, 10, 1)
    t1, t2 = dt.datetime(2025, 10, 1, 8), dt.datetime(2025, 10, 1, 9)
    reports = _reports(spark, [
        ("player-injuries", 0, 5, t2, day, "1", 7, "Fracture", "Arm", None, "Out", "note b"),
        ("player-injuries", 1, 2, t1, day, "1", 7, "Sprain", "Ankle", "Limited", "Questionable", "note a"),
        ("player-injuries", 1, 3, None, day, "1", 8, "Rest", "Knee", "Full Participation", "Probable", None),
    ])
    target = table(spark, schemas.INJURIES, [dict(injury_id=3, player_id=8, report_date=day, injury_type="Old",
                                                  body_part="Head", practice_status="Limited", game_status="Out",
                                                  notes="keep?", return_date=dt.date(2025, 10, 9))])
    out = {r.player_id: r for r in warehouse.upsert_injuries(target, reports, AS_OF).collect()}
    assert (out[7].injury_type, out[7].practice_status, out[7].game_status, out[7].notes) == \
        ("Sprain", None, "Out", "note b")
    assert out[7].injury_id == 4 and out[7].return_date is None
    assert (out[8].injury_type, out[8].game_status, out[8].notes, out[8].return_date) == \
        ("Old", "Probable", None, dt.date(2025, 10, 9))


def test_injury_entry_defaults(spark):
    # Made-up injury map for the test: explicit null status, missing fields, empty and null entries.
    value = ('{"source": "sleeper", "type": "injuries", "timestamp": "2025-10-01T08:00:00Z", '
             '"data": {"1": {"status": null}, "2": {"notes": "n"}, "3": {}, "4": null}}')
    messages = spark.createDataFrame([("player-injuries", 0, 1, dt.datetime(2025, 10, 1, 8), value)] * 2,
                                     schemas.FEED_MESSAGES)
    players = table(spark, schemas.PLAYERS, [dict(player_id=70, source="sleeper", source_id="1", name="A"),
                                             dict(player_id=60, source="sleeper", source_id="1", name="A dup")])
    rows = {r.source_id: r for r in feeds.sleeper_injury_entries(feeds.decode_envelopes(messages), players).collect()}
    assert set(rows) == {"1", "2"}
    assert rows["1"].game_status is None and rows["1"].injury_type == "Unknown" and rows["1"].player_id == 60
    assert rows["2"].game_status == "Unknown" and rows["2"].notes == "n" and rows["2"].practice_status is None
    assert rows["2"].player_id is None and rows["1"].report_date == dt.date(2025, 10, 1)


def test_constraint_violations_kinds(spark, odd):
    df = jobs.warehouse_constraint_violations(spark, odd)
    kinds = {r.check_kind for r in df.select("check_kind").distinct().collect()}
    assert {"foreign_key", "length"} <= kinds
    assert df.where((F.col("check_kind") == "primary_key") & F.col("bad_value").isNotNull()).count() == 0


def test_daily_load_second_run_changes_no_table(spark, tiny):
    import tempfile

    from fieldhouse.plans import daily
    from fieldhouse.sources.snapshots import read_current

    target = tempfile.mkdtemp(prefix="warehouse-")
    first = {r.table_name: r for r in daily.daily_warehouse_load(spark, tiny, target, AS_OF).collect()}
    assert first["players"].rows > 0 and first["injuries"].inserted > 0
    tables = {n: read_current(spark, target, n, (schemas.PARTITION_COLUMNS.get(n) or [None])[0]).cache()
              for n in ["players", "teams", "games", "player_stats", "projections", "injuries"]}
    for df in tables.values():
        df.count()
    second = {r.table_name: r for r in daily.daily_warehouse_load(spark, tiny, target, AS_OF).collect()}
    assert second["players"].inserted == 0 and second["teams"].inserted == 0
    for name, before in tables.items():
        after = read_current(spark, target, name, (schemas.PARTITION_COLUMNS.get(name) or [None])[0])
        assert_second_run_is_noop(before.select(*after.columns), after, [0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accepted_plus_rejected_messages_equal_all_messages(spark, folder):
    import os

    from tests.conftest import data_root

    root = os.path.join(data_root(), folder)
    messages = jobs.Tables(spark, root).feed_messages
    key = ["topic", "kafka_partition", "kafka_offset"]
    everything = messages.select(*key).distinct()
    stats = feeds.route_player_stats(feeds.decode_envelopes(messages, ["player-stats"])).select(
        F.lit("player-stats").alias("topic"), "kafka_partition", "kafka_offset")
    injury_topic = feeds.decode_envelopes(messages, ["player-injuries"])
    injuries = (injury_topic.where((F.col("source") == "sleeper") & (F.col("type") == "injuries"))
                .where(F.coalesce(F.json_array_length("data"), F.size(F.json_object_keys("data")), F.lit(0)) > 0)
                .select(*key))
    leagues = feeds.decode_envelopes(messages, ["fantasy-transactions"]).select(*key)
    events = feeds.game_events(messages).select(F.lit("game-events").alias("topic"), "kafka_partition",
                                                "kafka_offset")
    accepted = stats.unionByName(injuries).unionByName(leagues).unionByName(events)
    rejected = feeds.message_rejects(messages).select(*key)
    assert accepted.join(rejected, key, "inner").count() == 0
    assert accepted.count() + rejected.count() == everything.count()
    assert accepted.unionByName(rejected).distinct().count() == everything.count()
