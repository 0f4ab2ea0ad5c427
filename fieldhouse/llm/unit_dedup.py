"""Repeated passages by hashing text units: whole lines, and the sentences within them.

Units are normalised and hashed, digests are grouped over the whole corpus, and every occurrence but the earliest is
reported with its offsets in the original text. A repeated line is reported whole, however short its sentences are;
sentences also find a passage that was pasted into another line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.llm.batches import record_batches
from fieldhouse.llm.common import written

LINE, SENTENCE = re.compile(r"[^\n]+"), re.compile(r"[^.!?]+[.!?]*")


def unit_hashes(text: str | None, least_words: int) -> Iterator[tuple[int, bool, int, int, bytes]]:
    """Lines of at least ``least_words`` words, and such sentences within lines; case and spacing don't count.

    Gives the start of the line, whether the unit is the whole line, and the unit's start, end and digest.
    """
    for line in LINE.finditer(text or ""):
        sentences = list(SENTENCE.finditer(line[0]))
        for match, whole in [(line, True), *((sentence, False) for sentence in sentences if len(sentences) > 1)]:
            words = match[0].lower().split()
            if len(words) >= least_words:
                start = match.start() + len(match[0]) - len(match[0].lstrip()) + (0 if whole else line.start())
                digest = xxhash.xxh3_128_digest(" ".join(words).encode())
                yield line.start(), whole, start, start + len(match[0].strip()), digest


def repeated_units(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """Lines and sentences of documents (``doc_id``, ``text``) that an earlier document, or the same one, has already.

    Returns ``doc_id, start, end`` (code points, end exclusive) of each unit to remove, and ``first_doc_id``, which keeps
    its occurrence: the one with the smallest id, then offset. The units don't overlap: sentences of a repeated line aren't
    listed. Null texts and shorter units have none, rows without an id are left out, rows that repeat an id are one
    document; other columns are ignored.
    """
    columns = "doc_id long, line int, whole boolean, start int, end int, digest binary"

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(((doc_id, *found) for batch in batches for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                               for found in unit_hashes(text.as_py(), least_words)), columns)

    units = written(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(hashes, columns), "unit-dedup")
    place = F.struct("doc_id", "start")
    shared = written(units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                     .where("first < last").select("digest", "first"), "unit-dedup")
    repeated = written(units.join(shared, "digest").where(place > F.col("first")).drop("digest").distinct(), "unit-dedup")
    lines = repeated.where("whole")
    sentences = repeated.where("not whole").join(lines.select("doc_id", "line"), ["doc_id", "line"], "left_anti")
    return lines.unionByName(sentences).select("doc_id", "start", "end", F.col("first.doc_id").alias("first_doc_id"))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents without the given spans (``doc_id``, ``start``, ``end``) of their texts; all columns stay.

    Null texts stay null, also where another row of the same id has spans.
    """
    cuts = spans.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans_ in zip(batch["text"].to_pylist(), batch["_cuts"].to_pylist()):
                kept, at = [], 0
                for span in spans_ or () if text else ():
                    kept.append(text[at:span["start"]])
                    at = span["end"]
                texts.append(text and "".join([*kept, text[at:]]))
            names = [name for name in batch.schema.names if name != "_cuts"]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if name == "text" else batch[name] for name in names],
                                             names)
    return docs.join(cuts, "doc_id", "left").select(*docs.columns, "_cuts").mapInArrow(cut, docs.schema)
