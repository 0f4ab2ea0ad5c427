"""Spelling variants of a corpus's words, found among the sorted rotations of the words.

A word is marked with a terminator and rotated so that each of its letters comes last once. Without that last letter, the
rotation is the same for all words that differ in this letter only, and equals a whole rotation of the word that lacks the
letter. Sorted, such words stand next to each other: one scan finds all neighbours, and no pairs are tried.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.llm.batches import record_batches
from fieldhouse.llm.common import written

WORD = re.compile("[A-Za-zÀ-ÿ]+")
END = "\0"  # marks the end of a word; no word has it
LONG = 64  # longer rotations are replaced by digests, which are made without spelling them out
PRIME, BASE = (1 << 127) - 1, 0x9E3779B97F4A7C15F39CC0605CEDC835


def with_slips(doc_id: int | None, counts: Counter, every: int) -> Iterator[tuple[str, int]]:
    """A document's words and counts; one in ``every`` (word, document) pairs, by checksum, lacks a letter."""
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for word, n in counts.items():
        mark = zlib.crc32(word.encode(), start)
        if mark % every == 0:
            at = mark % len(word)
            word = word[:at] + word[at + 1:]
        yield word, n


def count_words(docs: DataFrame, slips_every: int | None = None, least_letters: int = 5, least_count: int = 3,
                held_words: int = 200_000) -> DataFrame:
    """Words of documents (``doc_id``, ``text``) with their occurrences ``n``; A-Z are lower-cased.

    Shorter and rarer words are left out. With ``slips_every``, that share of words lose a letter first, which measures
    how well variants are found. Null texts have no words; rows that repeat an id count again.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                text = text.lower() if text.isascii() else text.encode().lower().decode()
                counts = Counter(WORD.findall(text))
                for word, n in with_slips(doc_id, counts, slips_every) if slips_every else counts.items():
                    if len(word) >= least_letters:
                        total[word] += n
                if len(total) > held_words:
                    yield from record_batches(total.items(), "word string, n long")
                    total.clear()
        yield from record_batches(total.items(), "word string, n long")

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def rotations(word: str) -> Iterator[tuple[str, int]]:
    """Sort keys of a word, each with the kind of neighbour it finds.

    2 and 1: all but one letter, 1 if the letter before is the same one, so that leaving it out gives the same word
    again. 0: the whole word, as others have it when they leave a letter out.
    """
    marked, size, sums = word + END, len(word), [0]
    if size >= LONG:
        for letter in marked * 2:
            sums.append((sums[-1] * BASE + ord(letter)) % PRIME)

    def turn(start: int, length: int) -> str:
        if length <= LONG:
            return (marked[start:] + marked)[:length]
        return f"{length}:{(sums[start + length] - sums[start] * pow(BASE, length, PRIME)) % PRIME:x}"

    for i in range(size):
        yield turn(i + 1, size), 1 if i and word[i] == word[i - 1] else 2
    for i in range(size + 1):
        yield turn(i, size + 1), 0


def neighbours(words: DataFrame) -> DataFrame:
    """For each word with others one inserted, deleted or replaced letter away: how many, and which is the commonest.

    Takes ``id, word, n`` with ids in the order of the words, and returns ``id, n_near, near, near_n``: of equally common
    neighbours, ``near`` is the first.
    """
    turned, found = "key string, kind int, id long, n long", "id long, n_near long, order long, near long"

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((key, kind, at, n) for batch in batches for at, word, n in zip(*(column.to_pylist() for column in batch.columns))
                for key, kind in rotations(word))
        return record_batches(rows, turned)

    def scan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(0)):
            group = list(group)  # at most a word per letter of the alphabet, and the word without the letter
            if len(group) > 1:
                kinds = Counter(kind for _, kind, _, _ in group)
                best, second = sorted((-n, at) for _, _, at, n in group)[:2]
                for _, kind, at, _ in group:
                    near = kinds[2] if kind == 0 else kinds[1] + kinds[2] - 1 + (kinds[0] if kind == 2 else 0)
                    yield at, near, *(second if best[1] == at else best)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        return record_batches(scan(rows), found)

    keys = written(words.select("id", "word", "n").mapInArrow(rotate, turned), "spelling")
    return (keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(scan_batches, found)
            .groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("order", "near")).alias("best"))
            .select("id", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n")))


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Group words (``word``, ``n``, each word once) under the usual spelling.

    Returns ``word, form, root, n, n_near, form_n``. ``form`` is the commonest neighbour if it occurs at least ``ratio``
    times as often as the word, else null; ``root`` is where following the forms ends, the word itself without one.
    ``n_near`` counts all neighbours. An empty table gives no rows.
    """
    # Ranges of sorted words get rising ids, so ids compare as words do, however long those are.
    words = written(words.select("word", "n").repartitionByRange("word").sortWithinPartitions("word")
                    .withColumn("id", F.monotonically_increasing_id()), "spelling")
    usual = F.col("near_n") >= ratio * F.col("n")
    found = written(words.join(neighbours(words), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near")).alias("form_id"),
        F.when(usual, F.col("near_n")).alias("form_n")), "spelling")
    # A form occurs at least ratio times as often, so chains have at most log(n) steps; each round doubles those taken.
    most = found.agg(F.max("n")).first()[0] or 1
    roots = found.where("form_id is not null").select("id", F.col("form_id").alias("root_id"))
    for _ in range(most.bit_length().bit_length()):
        after = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        roots = written(roots.join(after, "root_id", "left").select("id", F.coalesce("next", "root_id").alias("root_id")), "spelling")
    named = lambda name: words.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))
    return (found.join(roots, "id", "left").join(named("form"), "form_id", "left").join(named("root"), "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
