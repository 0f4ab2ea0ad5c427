"""Top-k selections.

``top_k`` plans as ``TakeOrderedAndProject`` (a per-partition heap, then a
merge of k rows per partition); ``top_k_per_group`` is a ranking window that
Spark plans with ``WindowGroupLimit`` so each partition keeps only k rows per
group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")
