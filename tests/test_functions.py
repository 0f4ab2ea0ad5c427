import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldhouse import schemas
from fieldhouse.functions import feeds as feed_fns
from fieldhouse.functions import json as json_fns
from fieldhouse.functions import labels
from fieldhouse.sources.tables import read_processed


@pytest.mark.parametrize("value,text", [(250.0, "250"), (1.5, "1.5"), (1e7, "10000000"), (-2.0, "-2"),
                                         (0.25, "0.25"), (None, None)])
def test_plain_number(spark, value, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(labels.plain_number(F.col("v"))).first()[0] == text


def test_player_label_and_name(spark):
    df = spark.createDataFrame([("Drai Kelwick", "WR", None), (" Pad  ", None, "AB")], "n string, p string, t string")
    got = [r[0] for r in df.select(labels.player_label(F.col("n"), F.col("p"), F.col("t"))).collect()]
    assert got == ["Drai Kelwick (WR - None)", " Pad   (None - AB)"]
    names = [r[0] for r in spark.createDataFrame([(g,) for g in got], "l string")
             .select(labels.label_name(F.col("l"))).collect()]
    assert names == ["Drai Kelwick", " Pad  "]


@pytest.mark.parametrize("text,ok", [("2024-08-28T07:10:42Z", True), ("2024-08-28 07:10:42", True),
                                     ("2024-08-28T07:10:42.123456", True), ("2024-08-28T07:10:42+02:00", False),
                                     ("28/08/2024", False), (None, False)])
def test_iso_timestamp(spark, text, ok):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(json_fns.iso_timestamp(F.col("s"))).first()[0]
    assert (got is not None) == ok
    if ok:
        assert got.replace(microsecond=0) == dt.datetime(2024, 8, 28, 7, 10, 42)


def test_payload_size_kinds(spark):
    # Made-up payload texts for the test, including a malformed one.
    df = spark.createDataFrame([('[1,2,3]',), ('{"a":1,"b":2}',), ('{}',), ('"s"',), ('{oops',), (None,)], "d string")
    assert [r[0] for r in df.select(json_fns.payload_size(F.col("d"))).collect()] == [3, 2, 0, 0, 0, 0]


def test_recent_seasons_and_injury_note(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 1), "Sprain", "Left Ankle")], "d date, t string, b string")
    row = df.select(feed_fns.recent_seasons(F.col("d")).alias("s"),
                    feed_fns.injury_note(F.col("t"), F.col("b")).alias("n")).first()
    assert row.s == [2024, 2025, 2026]
    assert row.n == "Player reported sprain in left ankle during practice."
    assert feed_fns.upcoming_week(16) == 17 and feed_fns.upcoming_week(17) == 17 and feed_fns.upcoming_week(3) == 4


def test_raw_object_keys(spark):
    rows = [("espn", "players", None, 50, 50, None), ("nfl", "player_stats", 2025, 0, None, None),
            ("nfl", "player_stats", 2025, 7, None, None), ("pfr", "gamelog", 2024, None, None, "Ab12"),
            ("sleeper", "league", None, None, None, None), ("yahoo", "players", None, None, None, None)]
    df = spark.createDataFrame(rows, "source string, type string, season int, week int, lim int, pid string")
    args = dict(source=F.col("source"), type_=F.col("type"), year=F.lit(2026), league=F.lit("0"),
                season=F.col("season"), week=F.col("week"), page_offset=F.col("week"), page_limit=F.col("lim"),
                player_id=F.col("pid"), league_id=F.lit(None).cast("string"), league_key=F.lit(None).cast("string"))
    got = df.select(feed_fns.raw_object_key(**args).alias("k"), feed_fns.raw_key_fields_present(**args).alias("ok")).collect()
    assert [r.k for r in got[:4]] == ["players/2026/batch_50_50.json", "stats/2025/full_season.json",
                                      "stats/2025/week_7.json", "players/Ab12/gamelog_2024.json"]
    assert got[4].ok is False and got[5].k is None


def test_read_processed_missing_prefix_is_empty(spark, tmp_path):
    df = read_processed(spark, str(tmp_path / "nothing-here"), schemas.UNIFIED_PLAYERS)
    assert df.count() == 0 and df.schema == schemas.UNIFIED_PLAYERS


def test_feed_times_do_not_depend_on_the_session_zone(spark, sf001):
    from fieldhouse import jobs

    def snapshot():
        entries = jobs.sleeper_injury_entries(spark, sf001).select(
            "kafka_partition", "kafka_offset", "source_id", F.unix_micros("message_ts"),
            F.col("report_date").cast("string"))
        counts = jobs.feed_message_counts(spark, sf001).select("topic", F.col("day").cast("string"), "messages")
        return sorted(map(tuple, entries.collect())), sorted(map(tuple, counts.collect()))

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert snapshot() == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_json_objects_are_strict_and_text_data_keeps_its_quotes(spark):
    from pyspark.sql import functions as F
    from fieldhouse.functions.json import is_object, payload_text
    rows = [('{"data":"[1,2]"}', True, '"[1,2]"'), ("{'data':1}", False, None), ('{"data":1} x', False, None),
            ('{"data":[1]}', True, "[1]"), ("[1]", False, None)]
    df = spark.createDataFrame(rows, "value string, object boolean, data string")
    found = df.select(is_object(F.col("value")).alias("o"), "object", "data",
                      payload_text(F.col("value"), F.get_json_object("value", "$.data")).alias("d")).collect()
    assert all(bool(r.o) == r.object and (not r.object or r.d == r.data) for r in found)


def test_numbers_print_all_their_digits(spark):
    from pyspark.sql import functions as F
    from fieldhouse.functions.labels import plain_number
    df = spark.createDataFrame([(1e-13,), (1e27,), (250.0,), (0.0000123456789012,)], "v double")
    assert [r[0] for r in df.select(plain_number(F.col("v"))).collect()] == [
        "0.0000000000001", "1" + "0" * 27, "250", "0.0000123456789012"]


def test_envelopes_keep_odd_line_breaks_in_text(spark):
    import datetime as dt
    import json

    from fieldhouse import schemas
    from fieldhouse.plans import feeds

    # A timestamp text with a line separator, made up for the test.
    value = json.dumps({"source": "espn", "type": "players", "timestamp": "2026 -01", "data": [{"a": "x y"}]}, ensure_ascii=False)
    messages = spark.createDataFrame([("player-stats", 0, 1, dt.datetime(2026, 1, 1), value)], schemas.FEED_MESSAGES)
    assert json.loads(feeds.encode_envelopes(messages).first().value) == json.loads(value)


def test_kinds_are_filtered_before_copies_are_removed(spark, sf001):
    from fieldhouse import jobs
    from tests.test_plans import plan_text

    lines = plan_text(jobs.espn_player_pages(spark, sf001)).split("== Physical Plan ==")[1].splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("Filter" in line and "espn" in line for line in lines[shuffle:])


def test_text_that_looks_like_an_empty_payload_is_not_empty(spark):
    import datetime as dt

    from fieldhouse import schemas
    from fieldhouse.plans import feeds

    # Payloads made up for the test: an empty array, its text, the same under an escaped name, and nothing.
    payloads = ['"data": []', '"data": "[]"', '"\\u0064ata": "{}"', '"x": 1']
    rows = [("player-stats", 0, i, dt.datetime(2026, 1, 1), f'{{"source": "espn", "type": "players", {p}}}') for i, p in enumerate(payloads)]
    rejects = feeds.message_rejects(spark.createDataFrame(rows, schemas.FEED_MESSAGES)).collect()
    assert {r.kafka_offset: r.reason for r in rejects} == {0: "empty", 3: "empty"}
