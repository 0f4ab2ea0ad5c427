"""Near-duplicate documents by MinHash: one-permutation hashing, banded buckets and star-shaped candidate edges.

A document is the set of its word shingles. One hash per shingle fills all bins of its signature; an empty bin
borrows from another one by a fixed random order, which is the same for every document. Documents that agree on all
rows of a band share a bucket. Each bucket proposes edges from its members to one centre only, so candidates grow
with the number of documents and not with the square of a group. Buckets that this leaves with several groups are
settled by a join on their documents' rarest shingles, which misses no link. Every candidate is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.llm.common import rare_item_pairs, star_components, written

BANDS, ROWS = 32, 4  # a pair of similarity 0.8 misses all bands once in 20 million times
BINS = BANDS * ROWS
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a UTF-8 text's distinct ``words``-word shingles, A-Z folded, split at ASCII whitespace.

    A text of fewer words is one shingle; one without words has none.
    """
    found = (text or b"").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    known = {word: xxhash.xxh3_64_intdigest(word) for word in set(found)}
    hashes = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    joined = np.full(count, size, np.uint64)
    for i in range(size):
        joined = _mix(joined * _ODD + hashes[i:i + count])
    return np.unique(joined)


def _borrowing_order() -> np.ndarray:
    """For each bin, all bins in the random order in which it looks for a filled one."""
    random = np.random.default_rng(7)
    return np.array([random.permutation(BINS) for _ in range(BINS)])


def band_keys(shingles: np.ndarray, order: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a non-empty sorted shingle set."""
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    filled, first = np.unique(bins, return_index=True)  # the first of a bin is its smallest hash
    signature, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    signature[filled], full[filled] = shingles[first], True
    empty = np.flatnonzero(~full)
    signature[empty] = signature[order[empty, full[order[empty]].argmax(axis=1)]]
    keys = np.zeros(BANDS, np.uint64)
    for row in signature.reshape(BANDS, ROWS).T:
        keys = _mix(keys * _ODD + row)
    return keys


def _sketches(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = _borrowing_order()
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch["text"]:
                found = shingle_set(text.as_py(), words)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                bands.append(band_keys(found, order).view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])
    return sketch


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), words).view(np.int64) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int64()))],
                                             ["doc_id", "shingles"])
    return sets


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (``doc_id``, ``text``) linked by a shingle similarity of at least ``percent`` in a hundred.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row; ``component_id`` is the smallest id of the
    group and its document is the one kept. Null and blank texts have no shingles and stay alone. A row without an
    id can't be linked: it is its own group with a null ``component_id`` and is kept. Rows that repeat an id fall in
    one group. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sketches = written(texts.mapInArrow(_sketches(words), "doc_id long, n_shingles long, digest binary, "
                                                          "bands array<long>"), "near-dedup")
    linked = sketches.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are one node, named for their smallest id, so copies never meet in buckets.
    nodes = written(linked.groupBy("digest").agg(F.min("doc_id").alias("node")), "near-dedup")
    buckets = (linked.join(nodes.withColumnRenamed("digest", "d"), F.expr("digest = d and doc_id = node"))
               .dropDuplicates(["node"])
               .select("node", F.col("n_shingles").alias("size"), F.posexplode("bands").alias("band", "key")))
    shared = (buckets.groupBy("band", "key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").select("band", "key"))
    buckets = written(buckets.join(shared, ["band", "key"]), "near-dedup")
    sets = written(texts.join(buckets.select(F.col("node").alias("doc_id")).distinct(), "doc_id")
                   .mapInArrow(_sets(words), "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]),
                   "near-dedup")
    roots = _link(buckets, sets, percent)
    groups = nodes.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("component_id"))
    out = sketches.join(groups, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _link(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of the links confirmed on full shingle sets, as (``node``, ``root``)."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    similar = 100 * both >= percent * (F.size("sa") + F.size("sb") - both)
    return star_components(buckets, ["band", "key"], f"100 * least(size, c.size) >= {percent} * greatest(size, c.size)",
                           lambda pairs: pairs.join(left, "a").join(right, "b").where(similar).select("a", "b"),
                           settle=lambda nodes: rare_item_pairs(nodes, sets.toDF("node", "items"), percent))
