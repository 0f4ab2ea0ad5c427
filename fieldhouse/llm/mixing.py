"""Mixing sources to target word counts by entropy balancing.

Every document gets a rate, the number of copies the mix should take of it. Among all rates that meet the sources'
targets and a limit per document, the ones closest in entropy to "one copy each" are ``min(limit, exp(t * size))``
with one tilt ``t`` per source. The tilts solve a convex dual problem; each Newton step is one aggregation over all
documents, pre-summed by source and size. Rates then become whole copies, carrying the rounding error of long
documents over to shorter ones so that a source's total lands next to its target.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldhouse.llm.common import written

WEIGHTS = (3, 1, 2)
ROUND_ROWS = 100_000  # rows that one task ranks together when it deals a size's copies to its documents


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, limit: int = 2) -> DataFrame:
    """How many copies of each document (``doc_id``, ``text``, ``source``) the mix takes.

    The mix holds ``share`` times all words. Sources in code-point order, null last, weigh ``weights`` in turn; no
    source gets more than ``limit`` times its own words, and what it can't take is shared among the others by weight.
    Returns ``doc_id, size, source_size, target, copies``, one row per input row. Null and blank texts have size 0 and
    no copies. Repeated rows count as further documents; ties fall by a hash of the row, so reruns agree. An empty
    table gives no rows; other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = written(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("draw")),
                    "mixing")
    cells = written(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "mixing")
    targets = written(source_targets(cells, weights, share, limit), "mixing")
    tilts = _tilts(cells, targets, limit)
    rates = (cells.where("size > 0").join(tilts, F.expr("source <=> s")).select(
        "source", "size", "n", "target", _rate(limit).alias("rate")))
    copies = (rates.groupBy("source").applyInPandas(_whole_copies(limit), "source string, size long, n long, copies long"))
    copies = written(copies, "mixing").select(F.col("source").alias("s"), F.col("size").alias("z"), "n", "copies")
    dealt = sized.join(copies, F.expr("source <=> s and size = z"), "left").drop("s", "z")
    part = F.coalesce(F.pmod("draw", F.ceil(F.col("n") / ROUND_ROWS)), F.col("draw"))
    row = F.row_number().over(Window.partitionBy("source", "size", part).orderBy("draw", "doc_id")).cast("long")
    dealt = dealt.withColumn("row", row)
    # Every row gets the whole part; the rest goes to evenly spaced rows, exactly as many as there are copies left.
    taken = F.expr("copies div n + row * (copies % n) div n - (row - 1) * (copies % n) div n")
    return (dealt.join(targets.withColumnRenamed("source", "s"), F.expr("source <=> s"))
            .select("doc_id", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).alias("copies")))


def source_targets(cells: DataFrame, weights: tuple[int, ...], share: float, limit: int) -> DataFrame:
    """Words wanted of each source: ``min(limit * source_size, level * weight)`` with the level that uses up the share.

    Ordered by how soon a source reaches its limit, the level follows from running sums over the sources.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    sources = (cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
               .withColumn("weight", weight))
    fills = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    before, after = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    everything = fills.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - limit * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = left / F.sum("weight").over(after)
    # Levels only fall once they leave a source below its limit, so the right one is the highest of those.
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= limit * F.col("source_size"), F.col("level")))
    target = F.least(limit * F.col("source_size").cast("double"), F.col("open") * F.col("weight"))
    return (sources.withColumn("level", level).withColumn("open", open_level.over(Window.partitionBy()))
            .select("source", "source_size",
                    F.coalesce(target, limit * F.col("source_size").cast("double")).alias("target")))


def _rate(limit: int):
    """Copies wanted of a document, given its source's tilt."""
    return F.least(F.lit(float(limit)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("unit"), F.lit(700.0))))


def _tilts(cells: DataFrame, targets: DataFrame, limit: int, tolerance: float = 1e-6, steps: int = 60) -> DataFrame:
    """Solve every source's dual by Newton steps, kept inside brackets that each step narrows."""
    filled = cells.where("size > 0")
    high = F.log(F.lit(float(limit))) * F.col("unit") / F.col("least")  # here the shortest document is at the limit
    low = F.log(F.col("target") / F.col("source_size")) * F.col("unit") / F.col("least")
    full = F.col("target") >= limit * F.col("source_size") * (1 - 1e-9)
    state = (filled.groupBy("source").agg(F.min("size").alias("least"),
                                          (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("unit"))
             .join(targets.withColumnRenamed("source", "s"), F.expr("source <=> s"))
             .select("s", "unit", "target", "source_size", F.when(full, high).otherwise(0.0).alias("tilt"),
                     F.least(F.lit(0.0), low).alias("low"), high.alias("high")))
    words = F.col("n") * F.col("size") * _rate(limit)
    slope = F.when(_rate(limit) < limit, words * F.col("size") / F.col("unit")).otherwise(0.0)
    for _ in range(steps):
        moments = (filled.join(state, F.expr("source <=> s"))
                   .groupBy("s", "unit", "target", "source_size", "tilt", "low", "high")
                   .agg((F.sum(words) - F.col("target")).alias("gap"), F.sum(slope).alias("slope")))
        state = written(moments, "mixing")
        done = F.abs("gap") <= tolerance * F.col("source_size")
        if state.where(~done).isEmpty():
            break
        low = F.when(F.col("gap") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("gap") > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.expr("tilt - try_divide(gap, slope)")
        tilt = F.when(done, F.col("tilt")).when(newton.between(low, high), newton).otherwise((low + high) / 2)
        state = state.select("s", "unit", "target", "source_size", tilt.alias("tilt"), low.alias("low"), high.alias("high"))
    return state


def _whole_copies(limit: int):
    def whole(cells: pd.DataFrame) -> pd.DataFrame:
        """Whole copies per size of one source, longest first; a source has as many rows as distinct sizes."""
        cells = cells.sort_values("size", ascending=False)
        wanted = taken = 0.0
        copies = []
        for size, n, rate in zip(cells["size"].tolist(), cells["n"].tolist(), cells["rate"].tolist()):
            wanted += size * n * rate
            copies.append(min(max(round((wanted - taken) / size), 0), limit * n))
            taken += size * copies[-1]
        return cells.assign(copies=copies)[["source", "size", "n", "copies"]]
    return whole
