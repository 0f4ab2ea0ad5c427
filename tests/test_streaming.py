"""Streaming consumers: results do not depend on micro-batch split, arrival order, redelivery or restarts."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldhouse import jobs, schemas
from fieldhouse.plans import feeds, warehouse
from fieldhouse.streaming import consumers
from fieldhouse.streaming.sinks import read_message_files, read_sink, start_epoch_sink
from tests.compare import same_rows, spark_rows

AS_OF = dt.datetime(2026, 9, 1, 4)


def _split_feed(spark, root, parts, seed, folder=None, only=None):
    """Write the message table as ``parts`` files in a shuffled order, each a random slice; the last adds copies."""
    folder = folder or tempfile.mkdtemp(prefix="feed-split-")
    messages = jobs.Tables(spark, root).feed_messages
    tagged = messages.withColumn("_slice", (F.rand(seed) * parts).cast("int"))
    copies = messages.sample(fraction=0.1, seed=seed).withColumn("_slice", F.lit(parts - 1))
    everything = tagged.unionByName(copies)
    for i in reversed(range(parts)):
        if only is not None and i not in only:
            continue
        rows = everything.where(F.col("_slice") == i).drop("_slice").toPandas()
        rows["kafka_ts"] = rows["kafka_ts"].dt.tz_localize("UTC")
        pq.write_table(pa.Table.from_pandas(rows, preserve_index=False), os.path.join(folder, f"batch{i:03d}.parquet"),
                       coerce_timestamps="us")
    return folder


def _expected_injuries(spark, root):
    t = jobs.Tables(spark, root)
    topic = t.feed_messages.where(F.col("topic") == "player-injuries")
    entries = feeds.resolved_injury_entries(feeds.decode_envelopes(topic, ["player-injuries"]), t.players)
    return warehouse.apply_injury_outcomes(t.injuries, warehouse.injury_outcomes(entries), AS_OF, notes_from="first")


def _same(a, b):
    assert a.columns == b.columns
    same_rows(spark_rows(a), spark_rows(b))


def _one_file_per_trigger(spark, folder):
    return read_message_files(spark, folder, glob="*.parquet", max_files_per_trigger=1)


def test_injury_stream_split_and_restart_equal_batch(spark, sf001):
    folder = tempfile.mkdtemp(prefix="feed-split-")
    work = tempfile.mkdtemp(prefix="injury-stream-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    players = jobs.Tables(spark, sf001).players
    # The first run sees half of the landed files and stops; later runs resume from the same checkpoint.
    _split_feed(spark, sf001, 6, seed=3, folder=folder, only={3, 4, 5})
    consumers.start_injury_stream(_one_file_per_trigger(spark, folder), players, out, ckpt,
                                  compact_every=2).awaitTermination()
    _split_feed(spark, sf001, 6, seed=3, folder=folder, only={0, 1, 2})
    consumers.start_injury_stream(_one_file_per_trigger(spark, folder), players, out, ckpt,
                                  compact_every=2).awaitTermination()
    consumers.start_injury_stream(_one_file_per_trigger(spark, folder), players, out, ckpt,
                                  compact_every=2).awaitTermination()
    assert any(n.endswith(".full") for n in os.listdir(os.path.join(out, consumers.STATE_TABLE)))
    got = consumers.injuries_after_stream(spark, jobs.Tables(spark, sf001).injuries, out, AS_OF)
    _same(got, _expected_injuries(spark, sf001))
    rejects = read_sink(spark, out, "rejects", feeds.message_rejects(jobs.Tables(spark, sf001).feed_messages).schema)
    assert {r.reason for r in rejects.select("reason").distinct().collect()} >= {"malformed", "unknown_player"}


def test_injury_stream_keeps_first_notes(spark):
    day = dt.date(2025, 10, 1)
    schema = ("player_id bigint, report_date date, first struct<injury_type:string,body_part:string,"
              "practice_status:string,game_status:string,notes:string,message_ts:timestamp,kafka_partition:int,"
              "kafka_offset:bigint,topic:string>, last struct<injury_type:string,body_part:string,"
              "practice_status:string,game_status:string,notes:string,message_ts:timestamp,kafka_partition:int,"
              "kafka_offset:bigint,topic:string>")
    a = ("Sprain", "Ankle", "Limited", "Questionable", "note a", dt.datetime(2025, 10, 1, 8), 0, 1, "player-injuries")
    b = ("Fracture", "Arm", None, "Out", "note b", dt.datetime(2025, 10, 1, 9), 0, 2, "player-injuries")
    outcomes = spark.createDataFrame([(7, day, a, b)], schema)
    target = spark.createDataFrame([], schemas.INJURIES)
    row = warehouse.apply_injury_outcomes(target, outcomes, AS_OF, notes_from="first").first()
    assert (row.injury_type, row.practice_status, row.game_status, row.notes) == ("Sprain", None, "Out", "note a")


@pytest.mark.parametrize("name,outputs,table,batch", [
    ("stats", consumers.stats_batch_outputs, "routed",
     lambda m: feeds.route_player_stats(feeds.decode_envelopes(m, ["player-stats"]))),
    ("events", consumers.game_event_batch_outputs, "events", lambda m: feeds.game_events(m)),
    ("transactions", consumers.transaction_batch_outputs, "transactions",
     lambda m: feeds.fantasy_transactions(feeds.decode_envelopes(m, ["fantasy-transactions"]))),
])
def test_append_consumers_count_each_message_once(spark, sf001, name, outputs, table, batch):
    folder = _split_feed(spark, sf001, 4, seed=11)
    work = tempfile.mkdtemp(prefix=f"{name}-stream-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for _ in range(2):
        start_epoch_sink(_one_file_per_trigger(spark, folder), outputs, out, ckpt).awaitTermination()
    expected = batch(jobs.Tables(spark, sf001).feed_messages)
    got = read_sink(spark, out, table, expected.schema).dropDuplicates(["kafka_partition", "kafka_offset"])
    _same(got, expected)


def test_a_message_table_may_be_a_folder_of_part_files(spark, tiny, tmp_path):
    from fieldhouse import jobs
    messages = spark.read.parquet(f"{tiny}/feed_messages.parquet")
    messages.repartition(3).write.parquet(f"{tmp_path}/feed_messages.parquet")
    assert jobs.stream_game_events(spark, str(tmp_path)).count() == jobs.stream_game_events(spark, tiny).count() > 0


def test_all_consumers_run_as_one_application(spark, sf001):
    base, t = tempfile.mkdtemp(prefix="consumers-"), jobs.Tables(spark, sf001)
    folder = _split_feed(spark, sf001, 4, seed=5, only={2, 3})
    start = lambda: consumers.await_consumers(
        consumers.start_consumers(lambda topic: _one_file_per_trigger(spark, folder), t.players, base))
    start()
    _split_feed(spark, sf001, 4, seed=5, folder=folder, only={0, 1})
    start()  # resumes where each topic stopped
    rejected = {tuple(r[:3]): r.reason for r in jobs.feed_message_rejects(spark, sf001).select(*feeds.MESSAGE_KEY, "reason").collect()
                if r.reason != "unknown_player"}
    entries = jobs.sleeper_injury_entries(spark, sf001).groupBy("kafka_partition", "kafka_offset").agg(
        F.count("player_id"), F.count("*") - F.count("player_id")).collect()
    counts = {("player-injuries", *r[:2]): tuple(r[2:]) for r in entries}
    topics = ["player-injuries", *consumers.APPENDING]
    keys = {tuple(r) for r in t.feed_messages.where(F.col("topic").isin(*topics)).select(*feeds.MESSAGE_KEY).distinct().collect()}
    got = {tuple(r[:3]): tuple(r[3:]) for r in consumers.consumed_messages(spark, base).collect()}
    assert got == {key: (rejected.get(key, "accepted"), *counts.get(key, (0, 0))) for key in keys}
    _same(consumers.injuries_after_stream(spark, t.injuries, f"{base}/player-injuries/out", AS_OF), _expected_injuries(spark, sf001))
    events = feeds.game_events(t.feed_messages)
    _same(consumers.appended(spark, f"{base}/game-events/out", "events", events.schema, ["kafka_partition", "kafka_offset"]), events)


def test_every_game_event_is_kept_or_rejected(spark):
    # Values made up for the test: valid, single-quoted, with text after the object, an array, and broken.
    values = ['{"event_type": "score"}', "{'event_type': 'score'}", '{"event_type": "score"} x', "[1]", '{"event', None]
    messages = spark.createDataFrame([("game-events", 0, i, AS_OF, value) for i, value in enumerate(values)], schemas.FEED_MESSAGES)
    outputs = consumers.game_event_batch_outputs(messages)
    assert [r.kafka_offset for r in outputs["events"].collect()] == [0]
    assert sorted(r.kafka_offset for r in outputs["rejects"].collect()) == [1, 2, 3, 4, 5]


def test_one_failing_consumer_does_not_stop_the_others(spark, sf001):
    def fail(batch):
        raise ValueError("made up for the test")
    work = tempfile.mkdtemp(prefix="failing-")
    start = lambda name, outputs: start_epoch_sink(read_message_files(spark, sf001), outputs, f"{work}/{name}", f"{work}/{name}-state")
    with pytest.raises(ExceptionGroup):
        consumers.await_consumers({"bad": start("bad", fail), "good": start("good", consumers.game_event_batch_outputs)})
    assert completed_epochs(f"{work}/good/events")


def completed_epochs(path):
    return [name for name in os.listdir(path) if name.startswith("epoch=")]
