"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.sources.tables import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, root`` for links ``a, b``.

    Each round takes the smallest root among a node and its neighbours, then that root's own root, so the reach of a
    round grows with every round. Rounds start from stored tables and end when none changes a root.
    """
    both = stored(links.select(F.col("a").alias("node"), F.col("b").alias("next")).union(links.select("b", "a")).distinct(), "groups")
    roots = stored(both.groupBy("node").agg(F.min("next").alias("low")).select("node", F.least("node", "low").alias("root")), "groups")
    while True:
        seen = both.join(roots.select(F.col("node").alias("next"), "root"), "next").select("node", "root").union(roots)
        lowest = seen.groupBy("node").agg(F.min("root").alias("low"))
        beyond = roots.select(F.col("node").alias("low"), F.col("root").alias("beyond"))
        after = stored(lowest.join(beyond, "low").select("node", F.least("low", "beyond").alias("root"))
                       .join(roots.withColumnRenamed("root", "before"), "node"), "groups")
        if after.where("root <> before").isEmpty():
            return roots
        roots = after.drop("before")
