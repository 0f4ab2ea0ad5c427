"""Topic sources and an exactly-once, epoch-partitioned sink for Structured Streaming.

Each consumer is a ``foreachBatch`` function that turns one micro-batch of
messages into named DataFrames. The sink writes each of them under
``<out>/<name>/epoch=<batch_id>/attempt=<uuid>``. A batch replayed after a
failure finds its completed attempt and writes nothing; an attempt cut short
leaves no ``_SUCCESS`` marker and is ignored. Readers take one completed
attempt per epoch, so restarts neither lose nor double effects, and no
folder is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldhouse import schemas

BatchOutputs = Callable[[DataFrame], dict[str, DataFrame]]


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "earliest", max_offsets_per_trigger: int = 5_000_000) -> DataFrame:
    """A topic as a stream of ``topic, kafka_partition, kafka_offset, kafka_ts, value`` rows.

    Needs the Kafka connector on the classpath; offsets resume from the
    streaming checkpoint, and ``starting_offsets`` applies to the first run.
    Each micro-batch takes at most ``max_offsets_per_trigger`` messages, so a
    long backlog is worked off in bounded batches.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets)
           .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger)).load())
    return raw.selectExpr("topic", "partition AS kafka_partition", "offset AS kafka_offset",
                          "timestamp AS kafka_ts", "CAST(value AS STRING) AS value")


def read_message_files(spark: SparkSession, folder: str, glob: str = "{feed_messages.parquet}",
                       max_files_per_trigger: int = 1000) -> DataFrame:
    """Landed topic messages (Parquet files with the message columns) as a stream.

    Each micro-batch takes at most ``max_files_per_trigger`` new files, so a
    backlog is worked off in bounded batches (``availableNow`` runs them all). ``glob`` names files of ``folder``, or
    tables that are folders of part files themselves.
    """
    return (spark.readStream.schema(schemas.FEED_MESSAGES).option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(f"{folder.rstrip('/')}/{glob}"))


def write_kafka_topic(envelopes: DataFrame, bootstrap_servers: str, checkpoint: str) -> StreamingQuery:
    """Publish ``topic, value`` rows, unkeyed, each to its own topic."""
    return (envelopes.selectExpr("topic", "CAST(value AS STRING) AS value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("checkpointLocation", checkpoint).start())


def publish_envelopes(envelopes: DataFrame, bootstrap_servers: str) -> None:
    """Batch-publish ``topic, value`` rows, unkeyed, each to its own topic (needs the Kafka connector)."""
    (envelopes.selectExpr("topic", "CAST(value AS STRING) AS value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


def write_epoch(spark: SparkSession, out: str, batch_id: int, outputs: dict[str, DataFrame]) -> None:
    """Write a micro-batch's results, each under its epoch folder; those that an earlier attempt completed stay as they are."""
    for name, df in outputs.items():
        epoch = f"{out}/{name}/epoch={batch_id}"
        if not completed_attempts(spark, epoch):
            df.write.mode("errorifexists").parquet(f"{epoch}/attempt={uuid.uuid4().hex}")


def start_epoch_sink(stream: DataFrame, outputs: BatchOutputs, out: str, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None,
                     output_mode: str = "append") -> StreamingQuery:
    """Run ``outputs`` on every micro-batch and write each result under its epoch folder."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_epoch(spark, out, batch_id, outputs(batch))

    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _listing(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def completed_attempts(spark: SparkSession, epoch: str) -> list[str]:
    """Attempt folders of one epoch that finished writing (hold a ``_SUCCESS`` marker)."""
    fs, hpath = _listing(spark, epoch)
    if not fs.exists(hpath):
        return []
    done = []
    for status in fs.listStatus(hpath):
        attempt = status.getPath()
        if status.isDirectory() and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(attempt, "_SUCCESS")):
            done.append(attempt.toString())
    return sorted(done)


def read_sink(spark: SparkSession, out: str, name: str, schema) -> DataFrame:
    """All committed epochs of one sink output (empty with ``schema`` before the first epoch)."""
    fs, hpath = _listing(spark, f"{out}/{name}")
    paths = []
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            if status.isDirectory():
                attempts = completed_attempts(spark, status.getPath().toString())
                if attempts:
                    paths.append(attempts[0])
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
