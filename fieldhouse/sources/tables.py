"""Reading and writing table folders.

A table folder holds one Parquet dataset per table as
``<root>/<name>.parquet`` (a file or a folder of part files); warehouse
snapshot tables are read with ``sources.snapshots.read_current``. Readers
select columns by name so Parquet scans prune everything a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldhouse import schemas
from fieldhouse.session import fresh_dir


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table folder; declared tables come back in declared column order and types."""
    df = spark.read.parquet(table_path(root, name))
    declared = _declared(name)
    if declared is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the shared work folder.

    What follows starts from files that every executor can read. Unlike a checkpoint, this computes ``df`` once.
    """
    path = fresh_dir(df.sparkSession, f"stored/{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _declared(name: str) -> T.StructType | None:
    if name in schemas.WAREHOUSE:
        return schemas.WAREHOUSE[name]
    return {
        "unified_games": schemas.UNIFIED_GAMES,
        "stat_lines": schemas.STAT_LINES,
        "raw_zone_lines": schemas.RAW_ZONE_LINES,
        "feed_messages": schemas.FEED_MESSAGES,
    }.get(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_processed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every ``.parquet`` object under a processed-zone prefix; a typed empty frame if there is none."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true").parquet(path))




