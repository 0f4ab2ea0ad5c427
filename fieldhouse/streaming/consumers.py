"""The topic consumers as Structured Streaming queries.

* injuries: fold the injury topic into the daily injuries table
* player stats: route each stats message by provider and kind and summarise it
* game events and league messages: append with their decoded fields

Every consumer also writes the messages it must not load to a ``rejects``
output with their reason.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldhouse.plans import feeds
from fieldhouse.plans.warehouse import INJURY_ORDER, apply_injury_outcomes
from fieldhouse.sources.snapshots import compact, has_snapshot, read_current, write_snapshot
from fieldhouse.streaming.sinks import BatchOutputs, read_sink, start_epoch_sink, write_epoch

_REPORT = T.StructType([T.StructField(n, t) for n, t in [
    ("injury_type", T.StringType()), ("body_part", T.StringType()), ("practice_status", T.StringType()),
    ("game_status", T.StringType()), ("notes", T.StringType()), ("message_ts", T.TimestampType()),
    ("kafka_partition", T.IntegerType()), ("kafka_offset", T.LongType()), ("topic", T.StringType())]])
OUTCOME_SCHEMA = T.StructType([T.StructField("player_id", T.LongType()), T.StructField("report_date", T.DateType()),
                               T.StructField("first", _REPORT), T.StructField("last", _REPORT)])
# The stored state is partitioned by the month of the report date: a micro-batch
# rewrites only the months it touches, and a month's state stays small.
STATE_PARTITION = "report_month"


def _rejects(batch: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    rejects = feeds.message_rejects(batch)
    if entries is not None:
        rejects = rejects.unionByName(feeds.unknown_player_rejects(batch, entries))
    return rejects


REPORT_FIELDS = ["injury_type", "body_part", "practice_status", "game_status", "notes", *INJURY_ORDER]
STATE_TABLE = "injury_report_state"


def batch_outcomes(messages: DataFrame, players: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """First and last report per (player, day) among ``messages``, and what became of the messages: rejects and outcomes."""
    topic = messages.where(F.col("topic") == "player-injuries")
    decoded = feeds.decode_envelopes(topic, ["player-injuries"])
    entries = feeds.resolved_injury_entries(decoded, players)
    order = F.struct(*INJURY_ORDER)
    outcomes = (entries.where(F.col("player_id").isNotNull()).groupBy("player_id", "report_date")
                .agg(F.min_by(F.struct(*REPORT_FIELDS), order).alias("first"),
                     F.max_by(F.struct(*REPORT_FIELDS), order).alias("last")))
    return outcomes, {"rejects": _rejects(topic, entries), "outcomes": feeds.message_outcomes(topic, entries)}


def fold_outcomes(outcomes: DataFrame) -> DataFrame:
    """Combine outcome rows of the same (player, day): the earliest first report and the latest last report."""
    first_order = F.struct(*[F.col(f"first.{c}") for c in INJURY_ORDER])
    last_order = F.struct(*[F.col(f"last.{c}") for c in INJURY_ORDER])
    return outcomes.groupBy("player_id", "report_date").agg(
        F.min_by("first", first_order).alias("first"), F.max_by("last", last_order).alias("last"))


def upsert_injury_state(batch_outcome: DataFrame, state_root: str, snap: str) -> str:
    """Fold one micro-batch into the stored per-(player, day) report state.

    Only the months the batch touches are read and rewritten, as a new
    snapshot of those partitions; folding is a min/max, so a replayed batch
    writes the same state again.
    """
    spark = batch_outcome.sparkSession
    month = F.trunc(F.col("report_date"), "month")
    months = batch_outcome.select(month.alias(STATE_PARTITION)).distinct()
    if has_snapshot(spark, state_root, STATE_TABLE):
        current = read_current(spark, state_root, STATE_TABLE, STATE_PARTITION)
        touched = current.join(months.withColumnRenamed(STATE_PARTITION, "_m"),
                               current[STATE_PARTITION].eqNullSafe(F.col("_m")), "left_semi")
        merged = fold_outcomes(touched.select(*OUTCOME_SCHEMA.fieldNames()).unionByName(batch_outcome))
    else:
        merged = batch_outcome
    rows = merged.withColumn(STATE_PARTITION, month)
    # A month's rows are dealt out by player, so no task holds a whole month; Spark joins small parts again.
    return write_snapshot(rows.repartition(STATE_PARTITION, "player_id"), state_root, STATE_TABLE, snap, [STATE_PARTITION],
                          months)


def start_injury_stream(messages: DataFrame, players: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True, compact_every: int = 50) -> StreamingQuery:
    """Fold the injury topic into the report state under ``out``; rejects go to ``out/rejects``.

    Every ``compact_every`` micro-batches the state is rewritten as one full
    snapshot, which bounds the listing a later read does.
    """
    spark = messages.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        outcomes, messages_seen = batch_outcomes(batch, players)
        outcomes = outcomes.persist()
        if not outcomes.isEmpty():
            upsert_injury_state(outcomes, out, f"{batch_id:012d}-a-{uuid.uuid4().hex[:8]}")
        outcomes.unpersist()
        if compact_every and batch_id % compact_every == compact_every - 1 and has_snapshot(spark, out, STATE_TABLE):
            compact(spark, out, STATE_TABLE, STATE_PARTITION, f"{batch_id:012d}-c-{uuid.uuid4().hex[:8]}")
        write_epoch(spark, out, batch_id, messages_seen)

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def injury_state(spark: SparkSession, out: str) -> DataFrame:
    """The stored per-(player, day) first and last reports (empty before the first batch)."""
    if not has_snapshot(spark, out, STATE_TABLE):
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return read_current(spark, out, STATE_TABLE, STATE_PARTITION).select(*OUTCOME_SCHEMA.fieldNames())


def injuries_after_stream(spark: SparkSession, target: DataFrame, out: str, as_of: dt.datetime) -> DataFrame:
    """The injuries table: ``target`` with the stream's report state applied.

    Existing rows of a (player, day) take statuses from its last report; a new
    (player, day) gets one row with type, body part and notes from its first
    report and statuses from its last.
    """
    return apply_injury_outcomes(target, injury_state(spark, out), as_of, notes_from="first")


def stats_batch_outputs(batch: DataFrame) -> dict[str, DataFrame]:
    messages = batch.where(F.col("topic") == "player-stats")
    decoded = feeds.decode_envelopes(messages, ["player-stats"])
    return {"routed": feeds.route_player_stats(decoded), "rejects": _rejects(messages)}


def game_event_batch_outputs(batch: DataFrame) -> dict[str, DataFrame]:
    messages = batch.where(F.col("topic") == "game-events")
    return {"events": feeds.game_events(messages), "rejects": _rejects(messages)}


def transaction_batch_outputs(batch: DataFrame) -> dict[str, DataFrame]:
    messages = batch.where(F.col("topic") == "fantasy-transactions")
    decoded = feeds.decode_envelopes(messages, ["fantasy-transactions"])
    return {"transactions": feeds.fantasy_transactions(decoded), "rejects": _rejects(messages)}


def appended(spark: SparkSession, out: str, name: str, schema, key: list[str]) -> DataFrame:
    """An appended consumer table: every committed epoch, a message redelivered across batches counted once."""
    return read_sink(spark, out, name, schema).dropDuplicates(key)


def rejects(spark: SparkSession, out: str) -> DataFrame:
    """Every committed reject of a consumer, one row per message and provider id."""
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("topic", T.StringType()), ("kafka_partition", T.IntegerType()), ("kafka_offset", T.LongType()),
        ("kafka_ts", T.TimestampType()), ("reason", T.StringType()), ("source_id", T.StringType()),
        ("value", T.StringType())]])
    return read_sink(spark, out, "rejects", schema).dropDuplicates(["topic", "kafka_partition", "kafka_offset",
                                                                    "source_id"])


# Consumers that append: by topic, the function that gives their tables, and the table of accepted messages.
APPENDING = {
    "player-stats": (stats_batch_outputs, "routed"),
    "game-events": (game_event_batch_outputs, "events"),
    "fantasy-transactions": (transaction_batch_outputs, "transactions"),
}
OUTCOMES = "topic string, kafka_partition int, kafka_offset long, outcome string, entries_loaded long, entries_rejected long"


def start_consumers(read_topic: Callable[[str], DataFrame], players: DataFrame, base: str,
                    available_now: bool = True) -> dict[str, StreamingQuery]:
    """Start the consumers of all four topics in this application: a query per topic, with output and checkpoint under ``base``.

    ``read_topic`` gives the stream of a topic. Beside its tables, each consumer writes an ``outcomes`` row per message.
    """
    def logged(topic: str) -> BatchOutputs:
        outputs, _ = APPENDING[topic]
        return lambda batch: outputs(batch) | {"outcomes": feeds.message_outcomes(batch.where(F.col("topic") == topic))}

    started = {"player-injuries": start_injury_stream(read_topic("player-injuries"), players, f"{base}/player-injuries/out",
                                                      f"{base}/player-injuries/checkpoint", available_now)}
    for topic in APPENDING:
        started[topic] = start_epoch_sink(read_topic(topic), logged(topic), f"{base}/{topic}/out", f"{base}/{topic}/checkpoint",
                                          available_now)
    return started


def await_consumers(queries: dict[str, StreamingQuery]) -> None:
    """Wait until every consumer has ended. One that fails doesn't stop the others; its error is raised once all have ended."""
    failures = []
    for topic, query in queries.items():
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            error.add_note(f"in the consumer of {topic}")
            failures.append(error)
    if failures:
        raise ExceptionGroup("consumers failed", failures)


def consumed_messages(spark: SparkSession, base: str) -> DataFrame:
    """What became of every message of the four topics, each once, however often it was delivered."""
    topics = ["player-injuries", *APPENDING]
    found = [read_sink(spark, f"{base}/{topic}/out", "outcomes", OUTCOMES) for topic in topics]
    return reduce(DataFrame.unionByName, found).dropDuplicates(feeds.MESSAGE_KEY)
