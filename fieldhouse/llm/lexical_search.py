"""Ranked search for many items at once, pipelined through the owners of their terms.

Documents are indexed in blocks: a row per block and term lists the block's documents that hold it. The terms of the items
have four owners, from rare terms to common ones. Items travel in bundles, one bundle per block of documents, and carry the
scores that documents have so far. At each owner a bundle meets the block's rows of the owner's terms (a cogroup), adds
their contributions, and drops documents that can no longer reach the best ``k`` of the block, whatever is still to come.
Common terms, which are in most documents, so find short lists of candidates.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldhouse.llm.batches import arrow_schema, record_batches
from fieldhouse.llm.common import written

# Letters, digits and all bytes of characters beyond ASCII make up terms; A-Z become a-z, the rest separates.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
BLOCK_DOCS = 2000
OWNERS = (0.001, 0.01, 0.1)  # shares of the documents that hold a term, below which it belongs to the first, second, third
FULL_IMPACT = 1_000_000  # no occurrences of a term weigh more than this times the term's weight
INDEX = "block long, term string, docs array<int>, counts array<int>, lengths array<int>, doc_ids array<long>"
SCORES = "bundle long, block long, item int, docs array<int>, scores array<long>"


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def index_documents(docs: DataFrame) -> DataFrame:
    """The blocks of an index over ``doc_id`` and ``text``; each also has a row without a term that lists its documents.

    Documents are numbered within their block by ``doc_id``. Those without terms or without an id are left out.
    """
    def rows(block: int, held: list[tuple[int, list[bytes]]]) -> Iterator[tuple]:
        held.sort(key=lambda doc: doc[0])
        lengths, postings = [len(terms) for _, terms in held], defaultdict(lambda: ([], []))
        for number, (_, terms) in enumerate(held):
            for term, count in Counter(terms).items():
                docs_, counts = postings[term]
                docs_.append(number)
                counts.append(count)
        yield block, None, None, None, lengths, [doc_id for doc_id, _ in held]
        for term, (docs_, counts) in postings.items():
            yield block, term.decode("utf-8", "replace"), docs_, counts, [lengths[i] for i in docs_], None

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        block, held, words = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if doc_id is not None and (terms := terms_of(text.as_py())):
                    held.append((doc_id, terms))
                    words += len(terms)
                if len(held) == BLOCK_DOCS or words > 2_000_000:
                    yield from rows(block, held)
                    block, held, words = block + 1, [], 0
        if held:
            yield from rows(block, held)

    return (docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(lambda batches: record_batches(blocks(batches), INDEX), INDEX))


def item_terms(items: DataFrame) -> DataFrame:
    """Distinct terms of each ``item_id``; rows that repeat an id are one item."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((item_id, term.decode("utf-8", "replace")) for batch in batches
                for item_id, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()) for term in set(terms_of(text)))
        return record_batches(rows, "item_id string, term string")

    return (items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(split, "item_id string, term string").distinct())


def _add_scores(k: int, documents: int, words: int, last: bool):
    """What an owner does with a bundle: add its terms' contributions to the scores and keep who can still be among ``k``."""
    def add(key: tuple, carried: pa.Table, owned: pa.Table) -> pa.Table:
        scores, rests = defaultdict(lambda: np.zeros(BLOCK_DOCS, np.int64)), {}
        for item, docs, values in zip(*(carried[name].to_pylist() for name in ("item", "docs", "scores"))):
            scores[item][docs] = values
        for batch in owned.to_batches():
            docs, counts, lengths = (batch[name].flatten().to_numpy().astype(np.int64) for name in ("docs", "counts", "lengths"))
            impacts = 1_000_000_000 * counts // (1000 * counts + 8 * (10 + 90 * lengths * documents // words))
            ends = np.cumsum(batch["docs"].value_lengths().to_numpy())
            for start, end, weight, items, rest in zip([0, *ends], ends, *(batch[name].to_pylist() for name in ("weight", "items", "rests"))):
                added = weight * impacts[start:end]
                for item, left in zip(items, rest):
                    scores[item][docs[start:end]] += added
                    rests[item] = left
        rows = []
        for item, values in scores.items():
            found = np.flatnonzero(values)
            if last:
                found = found[np.argsort(-values[found], kind="stable")[:k]]
            elif item in rests and len(found) > k:
                least = np.partition(values[found], -k)[-k]
                found = found[values[found] + FULL_IMPACT * rests[item] >= least]
            if len(found):
                rows.append((key[0].as_py(), key[1].as_py(), item, found, values[found]))
        return pa.Table.from_batches(record_batches(rows, SCORES), arrow_schema(SCORES))
    return add


def search(docs: DataFrame, items: DataFrame, k: int = 10, bundle_items: int = 200) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each item (``item_id``, ``text``), by a BM25-like integer score.

    Returns ``item_id, rank, doc_id, score``; equal scores rank by ``doc_id``. Each document counts, also one that repeats
    an id; those without an id or terms don't. Null texts have no terms, and items without a match have no rows. Other
    columns are ignored.
    """
    index = written(index_documents(docs), "search")
    blocks, postings = index.where("term is null"), index.where("term is not null")
    documents, words = blocks.agg(F.coalesce(F.sum(F.size("doc_ids")), F.lit(0)), F.coalesce(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)), F.lit(1))).first()
    wanted = written(item_terms(items), "search")
    held = F.sum(F.size("docs"))
    share = F.col("held") / max(documents, 1)
    terms = (postings.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(held.alias("held"))
             .select("term", F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("held") + 1))).alias("weight"),
                     sum((share >= least).cast("int") for least in OWNERS).alias("owner"))
             .where("weight > 0"))
    # Items are dealt into bundles. Each term of a bundle lists its items, with the weights that await them at later owners.
    count = wanted.select("item_id").distinct().count()
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(count // bundle_items + 1)).alias("bundle")
    per_item = wanted.join(terms, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", "weight", "owner")).alias("terms"))
    bundles = written(per_item.select(bundle, F.struct("item_id", "terms").alias("item")).groupBy("bundle")
                      .agg(F.collect_list("item").alias("items")), "search")
    numbered = bundles.select("bundle", F.posexplode("items").alias("item", "about"))
    rest = lambda owner: F.aggregate("about.terms", F.lit(0).cast("long"), lambda a, t: a + F.when(t["owner"] > owner, t["weight"]).otherwise(0))
    rests = F.array(*[rest(owner) for owner in range(len(OWNERS) + 1)])
    owned = (numbered.select("bundle", "item", rests.alias("rests"), F.explode("about.terms").alias("t"))
             .select("bundle", "t.*", F.struct("item", F.col("rests")[F.col("t.owner")].alias("rest")).alias("item"))
             .groupBy("bundle", "term", "weight", "owner").agg(F.collect_list("item").alias("items"))
             .select("bundle", "term", "weight", "owner", F.col("items.item").alias("items"), F.col("items.rest").alias("rests")))
    met = written(postings.drop("doc_ids").join(owned, "term").drop("term"), "search")
    scores = docs.sparkSession.createDataFrame([], SCORES)
    for owner in range(len(OWNERS) + 1):
        add = _add_scores(k, documents, words, owner == len(OWNERS))
        scores = (scores.groupBy("bundle", "block").cogroup(met.where(F.col("owner") == owner).groupBy("bundle", "block"))
                  .applyInArrow(add, SCORES))
    found = (written(scores, "search").select("bundle", "block", "item", F.inline(F.arrays_zip("docs", "scores")))
             .join(blocks.select("block", "doc_ids"), "block")
             .select("bundle", "item", F.col("doc_ids")[F.col("docs")].alias("doc_id"), F.col("scores").alias("score")))
    best = Window.partitionBy("bundle", "item").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(numbered.select("bundle", "item", "about.item_id"), ["bundle", "item"])
            .select("item_id", "rank", "doc_id", "score"))
