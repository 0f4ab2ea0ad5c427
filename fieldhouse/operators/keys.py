"""Surrogate keys for rows a load inserts.

New ids must be distinct and larger than every existing id. A global
``row_number`` would put every new row in one task, and
``monotonically_increasing_id`` changes when a lost partition is recomputed.
Instead rows are spread over ``buckets`` hash buckets of their natural key,
numbered inside their bucket in key order, and offset by the row counts of
the buckets before them. The offsets table has exactly ``buckets`` rows, so
broadcasting it is bounded, and the ids are a pure function of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest existing id (0 for an empty table); a single scalar reaches the Spark driver."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(rows: DataFrame, key_cols: list[str], id_col: str, start: int,
               buckets: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering ``rows`` from ``start + 1``; ``key_cols`` must be unique among ``rows``."""
    spark = rows.sparkSession
    n = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    bucket: Column = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(n))
    tagged = rows.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in key_cols])
    numbered = tagged.withColumn("_rn", F.row_number().over(inside))
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(id_col, F.lit(start) + F.col("_offset") + F.col("_rn"))
            .drop("_bucket", "_offset", "_rn"))
