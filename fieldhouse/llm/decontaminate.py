"""Benchmark decontamination by a prefix-filtered join of word windows.

Every run of ``size`` consecutive words of a benchmark item is a window that a document may contain. Containment of a
whole window lets the join key shrink to a single word, its prefix: the one that is rarest in the corpus. A document
is looked at only where such a word stands; the word's place in the window and the document's length bound the only
position the window can take, and there all its words are compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10
BLOCK_WORDS = 1_000_000  # benchmark words that each task holds at a time; more are joined in further blocks
# Bytes that are not part of a word become spaces, A-Z become a-z; bytes of non-ASCII characters stay.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def word_list(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of a-z, 0-9 and non-ASCII characters, A-Z folded."""
    return (text or b"").translate(_WORD_BYTES).split()


def decontaminate(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Find the words of documents (``doc_id``, ``text``) that lie in windows of benchmark items (``item_id``, ``text``).

    Returns one row per document id: ``doc_id, n_words``, ``hits`` (positions of the hit words) and ``items`` (ids, as
    sorted strings, of items with a window in the document). An item of fewer than ``size`` words is one window; null
    texts have no words. Items that repeat an id count once, items without an id mark words but aren't listed. Rows
    that repeat a document's id are taken together; an empty table on either side gives no hits.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // (2 * block_words)  # a word and its separator take two bytes at least
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        windows = _windows(rows, size)
        words = spark.sparkContext.broadcast({word for window in windows for word in window})
        counts = texts.select("text").mapInArrow(_counts(words), "word binary, n long").groupBy("word").agg(F.sum("n"))
        counts = {bytes(word): n for word, n in counts.toLocalIterator()}
        table = spark.sparkContext.broadcast(_by_rarest_word(windows, counts))
        part = texts.mapInArrow(_search(table), "doc_id long, n_words long, hits array<int>, items array<string>")
        found = part if found is None else found.union(part)
    merged = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.collect_list("hits").alias("hits"),
                                         F.collect_list("items").alias("items"))
    return merged.select("doc_id", "n_words", F.array_distinct(F.flatten("hits")).alias("hits"),
                         F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def _windows(items: list, size: int) -> dict[tuple[bytes, ...], set[str]]:
    """Each distinct window and the items that hold it."""
    windows: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item_id, text in items:
        words = word_list(text and bytes(text))
        for start in range(max(1, len(words) - size + 1)) if words else ():
            windows[tuple(words[start:start + size])].update(() if item_id is None else (item_id,))
    return windows


def _by_rarest_word(windows: dict[tuple[bytes, ...], set[str]], counts: dict[bytes, int]) -> dict:
    """word -> (its place in the window, window length) -> window -> items, by each window's rarest word."""
    table: dict = {}
    for window, items in windows.items():
        place = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i], i))
        table.setdefault(window[place], {}).setdefault((place, len(window)), {})[window] = sorted(items)
    return table


def _counts(words: Broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Corpus counts of the benchmark's words; the sum of a task is bounded by their number."""
        wanted, seen = words.value, Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(filter(wanted.__contains__, word_list(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                         ["word", "n"])
    return count


def _search(table: Broadcast):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = table.value
        for batch in batches:
            sizes, hits, items = [], [], []
            for text in batch["text"]:
                words = word_list(text.as_py())
                hit, seen = set(), set()
                for at in [i for i, word in enumerate(words) if word in rare]:
                    for (place, length), windows in rare[words[at]].items():
                        start = at - place
                        if start < 0 or start + length > len(words):
                            continue
                        found = windows.get(tuple(words[start:start + length]))
                        if found is not None:
                            hit.update(range(start, start + length))
                            seen.update(found)
                sizes.append(len(words))
                hits.append(sorted(hit))
                items.append(sorted(seen))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                 pa.array(items, pa.list_(pa.string()))], ["doc_id", "n_words", "hits", "items"])
    return search
