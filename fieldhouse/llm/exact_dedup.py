"""Exact deduplication of a document stream with disk-backed keyed state.

Two Structured Streaming queries run one after the other. The first turns arriving documents into fingerprints:
the SHA-256 of the normalised text and the document's id, which is also the locator of its content. The second
keeps, per digest and without expiry, how many documents carry it and which one stays; its state lives in RocksDB on
the executors' disks and in the checkpoint. Digests that were hit more than once are then checked on the full bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.llm.common import ascii_lower, written
from fieldhouse.session import fresh_dir
from fieldhouse.streaming.sinks import read_sink, start_epoch_sink

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each partition reserves megabytes of disk
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def normalised(text: Column) -> Column:
    """The text in which equal documents are identical: A-Z lower-cased, null as empty."""
    return ascii_lower(F.coalesce(text, F.lit("")))


def deduplicate_files(spark: SparkSession, path: str, checkpoint: str | None = None,
                      digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Deduplicate the documents (``doc_id``, ``text``) that have landed at ``path``.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every document; the largest ``doc_id`` of equal
    texts stays. A ``checkpoint`` folder given again resumes there: only files that landed since are fingerprinted,
    and they are matched against everything seen before. Null texts count as empty. A null ``doc_id`` belongs to a
    group and is never kept unless the group has no other; rows repeating a ``doc_id`` are each reported and
    counted. An empty table gives no rows; other columns are ignored.
    """
    base = checkpoint or fresh_dir(spark, "llm/exact-dedup")
    schema = spark.read.parquet(path).select("doc_id", "text").schema
    folder, _, name = path.rstrip("/").rpartition("/")
    arriving = spark.readStream.schema(schema).parquet(f"{folder}/{{{name}}}")  # a pattern takes a file or a folder
    prints = arriving.select("doc_id", digest(normalised(F.col("text"))).alias("text_sha256"))
    (prints.writeStream.format("parquet").option("checkpointLocation", f"{base}/landing")
     .trigger(availableNow=True).start(f"{base}/prints").awaitTermination())
    prints = spark.read.schema(prints.schema).parquet(f"{base}/prints")
    groups = written(_groups(spark, prints, base), "exact-dedup")
    members = prints.join(groups, "text_sha256")
    split = _collisions(spark.read.parquet(path), members.where("group_size > 1"), digest)
    if split is not None:
        members = (members.join(split.select("text_sha256").distinct(), "text_sha256", "left_anti")
                   .unionByName(split.select(members.columns)))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return members.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def _groups(spark: SparkSession, prints: DataFrame, base: str) -> DataFrame:
    """Per digest, the stable id and the group's size, from the keyed state."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        state = (spark.readStream.schema(prints.schema).parquet(f"{base}/prints").groupBy("text_sha256")
                 .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
        start_epoch_sink(state, lambda batch: {"groups": batch}, f"{base}/out", f"{base}/state",
                         output_mode="update").awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    # Both values only grow, so the largest of a digest's updates is its state.
    return (read_sink(spark, f"{base}/out", "groups", state.schema).groupBy("text_sha256")
            .agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")))


def _collisions(docs: DataFrame, hits: DataFrame, digest: Callable[[Column], Column]) -> DataFrame | None:
    """Compare the full texts behind every repeated digest; the rows of digests that stand for several texts.

    The smallest and the largest text of a digest are equal only if all are, which needs no comparison by pairs.
    """
    ids = hits.select("doc_id", "text_sha256").distinct()
    texts = (docs.select("doc_id", "text").join(ids, "doc_id")
             .select("doc_id", "text_sha256", normalised(F.col("text")).alias("full"))
             .where(digest(F.col("full")) == F.col("text_sha256")))
    mixed = (texts.groupBy("text_sha256").agg(F.min("full").alias("first"), F.max("full").alias("last"))
             .where("first <> last").select("text_sha256"))
    mixed = written(mixed, "exact-dedup")
    if mixed.isEmpty():
        return None
    found = texts.join(mixed, "text_sha256")
    exact = found.groupBy("text_sha256", "full").agg(F.max("doc_id").alias("keep_id"),
                                                     F.count("*").alias("group_size"))
    return found.join(exact, ["text_sha256", "full"])
