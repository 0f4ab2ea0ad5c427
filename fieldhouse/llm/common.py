"""Helpers shared by the corpus operators: ASCII folding, written intermediate tables and connected components."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse.session import fresh_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` does the same on a pure ASCII text and is several times faster than ``translate``.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))


def written(df: DataFrame, purpose: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs a re-read and not
    a recomputation, and joins on the result get fresh exchanges that Spark can split when a key is hot. With
    ``free_shuffles`` the shuffle files behind the table are freed at once, so that steps don't add up on disk.
    """
    path, conf = fresh_dir(df.sparkSession, f"llm/{purpose}"), df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    if free_shuffles:
        conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph with edges (``a``, ``b``): a row (``node``, ``root``) for every node but the roots.

    ``root`` is the smallest node of the component. Each round first ties every larger neighbour of a node to the
    node's smallest neighbour, then every node to its own smallest neighbour; edges never outnumber the links, and
    the rounds grow with the logarithm of the longest chain.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct(), "components")
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = tuple(found)
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("low", "u"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(lowest))
        edges = written(small.distinct(), "components")


def star_components(buckets: DataFrame, key: list[str], alike: str, confirm: Callable[[DataFrame], DataFrame],
                    most_centres: int = 1, star_rounds: int | None = None,
                    settle: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Components (``node``, ``root``) of the links among nodes that share a bucket, mostly without trying all pairs.

    ``buckets`` has a row per ``node`` and bucket (the columns ``key``), and whatever ``alike`` compares: a condition on a
    row and the centre ``c`` of its bucket that every link meets. ``confirm`` gets candidates (``a``, ``b``) and returns the
    links among them. A star tests its members against the centre only. Buckets of more than two nodes that still hold
    several components therefore get other centres in each further round, drawn at random, until a round finds no link or
    ``star_rounds`` are over. A round has twice as many centres as the one before, up to ``most_centres``.

    That doesn't prove that a bucket has no links left. Buckets that still hold several components are settled last:
    ``settle`` gets their nodes (``node``, ``root``) and returns candidates among which are all their links. Without it, all
    pairs of such a bucket that are ``alike`` and in different components are candidates.
    """
    values = [name for name in buckets.columns if name not in key]
    links, roots, turn = None, None, 0
    while turn != star_rounds:
        members = _rooted(buckets, roots)
        draws = [F.xxhash64("node", *key, F.lit(turn), F.lit(i)) if turn else F.lit(0) for i in range(min(2 ** turn, most_centres))]
        drawn = F.array(*[F.min(F.struct(draw.alias("draw"), *values, "root")) for draw in draws])
        centres = (members.groupBy(*key).agg(drawn.alias("c"), F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
                   .where("low < high" if turn == 0 else "low < high and n > 2").withColumn("c", F.explode("c")))
        pairs = (members.join(centres.select(*key, "c"), key).where("root <> c.root").where(alike)
                 .select(F.least("node", "c.node").alias("a"), F.greatest("node", "c.node").alias("b")).distinct())
        found = written(confirm(written(pairs, "stars")), "stars")
        if turn and found.isEmpty():
            break
        links = found if links is None else _as_links(roots).union(found)
        roots, turn = connected_components(links), turn + 1
    members = _rooted(buckets, roots)
    several = (members.groupBy(*key).agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
               .where("low < high and n > 2").select(*key))
    members = written(members.join(several, key), "stars")
    if settle:
        pairs = settle(members.select("node", "root").distinct())
    else:
        others = members.select(*key, F.struct(*values, "root").alias("c"))
        pairs = (members.join(others, key).where("node < c.node and root <> c.root").where(alike)
                 .select(F.col("node").alias("a"), F.col("c.node").alias("b")).distinct())
    return connected_components(_as_links(roots).union(written(confirm(written(pairs, "stars")), "stars")))


def rare_item_pairs(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of ``nodes`` (``node``, ``root``) with different roots, among them all whose sets are similar enough.

    ``sets`` has the distinct ``items`` of each ``node``. Sets are ordered from their rarest item to the most frequent one.
    What comes before the first item that two sets share is in one of them only, so that item stands near the start of both,
    the nearer in the smaller set. Nodes of the root that most sets with an item have are never tried against each other, so
    a large component costs no more than its size for each node outside it.
    """
    items = written(nodes.join(sets, "node").select("node", "root", F.size("items").alias("size"), F.explode("items").alias("item")), "rare-items")
    # An item of one set only links nothing; it just moves the others back.
    counts = items.groupBy("item").agg(F.count("*").alias("n")).where("n > 1")
    ordered = (items.join(counts, "item").groupBy("node", "root", "size")
               .agg(F.array_sort(F.collect_list(F.struct("n", "item"))).alias("shared")))
    early = written(ordered.select("node", "root", "size", (F.col("size") - F.size("shared")).alias("alone"), F.posexplode("shared"))
                    .select("node", "root", "size", F.col("col.item").alias("item"), (F.col("size") - F.col("alone") - F.col("pos")).alias("left"))
                    .where(f"100 * left >= {percent} * size"), "rare-items")
    main = (early.groupBy("item", "root").agg(F.count("*").alias("n")).groupBy("item")
            .agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("roots")).where("roots > 1").select("item", "main"))
    early = written(early.join(main, "item").withColumn("main", F.col("root") == F.col("main")), "rare-items")
    small = early.where(f"{100 + percent} * left >= {2 * percent} * size")

    def pairs(small: DataFrame, large: DataFrame) -> DataFrame:
        return (small.alias("s").join(large.alias("l"), "item")
                .where("s.root <> l.root and (s.size < l.size or s.size = l.size and s.node < l.node)")
                .where(f"{100 + percent} * least(s.left, l.left) >= {percent} * (s.size + l.size)")
                .select(F.least("s.node", "l.node").alias("a"), F.greatest("s.node", "l.node").alias("b")))
    return pairs(small.where("not main"), early).union(pairs(small.where("main"), early.where("not main"))).distinct()


def _rooted(buckets: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return buckets.withColumn("root", F.col("node"))
    return buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _as_links(roots: DataFrame) -> DataFrame:
    return roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
