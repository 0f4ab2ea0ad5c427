"""The raw zone: provider payloads archived as JSON objects, one bucket folder per provider.

``raw_lines`` turns landed files into the line layout the unification job
reads: ``bucket, object_key, line_no, body, landed_at``. ``write_objects``
archives the latest payload per object key as a new landing, and
``read_objects`` returns the newest landing of every key. Landings are
append-only, so an object is replaced for readers without deleting the
earlier copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = ["raw-espn-data", "raw-nfl-data", "raw-sleeper-data"]


def raw_lines(spark: SparkSession, root: str, buckets: list[str] | None = None) -> DataFrame:
    """Every line of every file under ``<root>/<bucket>/``, numbered from 0 within its file.

    Files are read whole (``wholetext``) so line numbers are exact; raw-zone
    objects are provider pages and maps of bounded size, one task per file.
    """
    frames = []
    for bucket in buckets or BUCKETS:
        base = f"{root.rstrip('/')}/{bucket}"
        files = (spark.read.option("recursiveFileLookup", "true").text(base, wholetext=True)
                 .select("value", F.col("_metadata.file_path").alias("_path"),
                         F.col("_metadata.file_modification_time").alias("landed_at")))
        key = F.regexp_extract(F.col("_path"), rf"/{bucket}/(.*)$", 1)
        frames.append(files.select(F.lit(bucket).alias("bucket"), key.alias("object_key"), "landed_at",
                                   F.posexplode(F.split(F.col("value"), "\n")).alias("line_no", "body"))
                      .select("bucket", "object_key", F.col("line_no").cast("int"), "body", "landed_at"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_objects(objects: DataFrame, root: str, landing: str) -> str:
    """Archive ``bucket, object_key, payload`` rows as one JSON object per key under a new landing folder."""
    path = f"{root.rstrip('/')}/landing={landing}"
    (objects.select("bucket", "object_key", "payload").repartition("bucket", "object_key")
     .write.mode("errorifexists").partitionBy("bucket", "object_key").text(path))
    return path


def read_objects(spark: SparkSession, root: str) -> DataFrame:
    """The current object of every (bucket, object_key): its payload in the newest landing."""
    landed = spark.read.text(root, wholetext=True)
    return (landed.groupBy("bucket", "object_key").agg(F.max_by("value", "landing").alias("payload"))
            .withColumn("payload", F.rtrim("payload", F.lit("\n"))))
