"""URL filtering against a sorted digest array.

Rules are host-and-path prefixes. Their 64-bit hashes form one sorted array, which every task maps into memory and
probes by vectorised binary search with the host suffixes and path prefixes of its urls; the rule stored beside a hit
is compared in full, so a hash collision can't decide a verdict.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
DEFAULT = "allow"


class RuleIndex:
    """Sorted hashes of the rules, with the rules' texts and verdicts in the same order, as memory-mapped files."""

    PARTS = ("hashes", "rules", "blocked")

    def __init__(self, files: list[str]):
        self.hashes, self.rules, self.blocked = (np.load(name, mmap_mode="r") for name in files)
        self.depths = sorted({len(rule) - rule.index(b"/") for rule in self.rules.tolist()})

    @classmethod
    def ship(cls, spark: SparkSession, rules: dict[str, str]) -> list[str]:
        """Write the index once and hand its files to every executor; returns their names there."""
        texts = np.array([rule.encode() for rule in rules], "S")
        hashes = np.array([xxhash.xxh64_intdigest(rule) for rule in texts.tolist()], np.uint64)
        order = np.argsort(hashes)
        arrays = (hashes[order], texts[order], np.array([verdict == "block" for verdict in rules.values()], bool)[order])
        folder, names = tempfile.mkdtemp(prefix="url-rules-"), []
        for part, array in zip(cls.PARTS, arrays):
            names.append(f"{part}-{uuid.uuid4().hex}.npy")
            np.save(os.path.join(folder, names[-1]), array)
            spark.sparkContext.addFile(os.path.join(folder, names[-1]))
        return names

    def longest(self, hosts: list[bytes], paths: list[bytes]) -> np.ndarray:
        """For each url, the position of the longest rule that fits it, or -1."""
        probes, owners = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            ends = [path[:depth] for depth in self.depths if depth <= len(path)]
            while host and ends:
                probes += [host + end for end in ends]
                owners += [i] * len(ends)
                host = host.partition(b".")[2]
        best, length = np.full(len(hosts), -1), np.zeros(len(hosts), np.int64)
        if not probes or not len(self.hashes):
            return best
        keys = np.fromiter(map(xxhash.xxh64_intdigest, probes), np.uint64, len(probes))
        first, last = np.searchsorted(self.hashes, keys, "left"), np.searchsorted(self.hashes, keys, "right")
        for probe in np.flatnonzero(first < last):
            for at in range(first[probe], last[probe]):
                owner = owners[probe]
                if self.rules[at] == probes[probe] and len(probes[probe]) > length[owner]:
                    best[owner], length[owner] = at, len(probes[probe])
        return best


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, default: str = DEFAULT) -> DataFrame:
    """Allow or block each page (``page_id``, ``url``).

    A rule ``host/path`` fits its host and all subdomains where the url's path starts with the rule's path; the longest
    fitting rule decides, ``default`` where none fits. Returns ``page_id, host, path, rule, verdict`` for every row;
    a null url or one without ``://`` has an empty host and path. Other columns are ignored.
    """
    # Only A-Z of a host are folded; \\z instead of $, which would also match before a final line break.
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)\z", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"),
                         F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"))
    files = RuleIndex.ship(pages.sparkSession, RULES if rules is None else rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex([SparkFiles.get(name) for name in files])
        for batch in batches:
            best = index.longest([host.encode() for host in batch["host"].to_pylist()],
                                 [path.encode() for path in batch["path"].to_pylist()])
            rule = [index.rules[at].decode() if at >= 0 else None for at in best]
            verdict = [default if at < 0 else "block" if index.blocked[at] else "allow" for at in best]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in ("page_id", "host", "path")),
                                              pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                                             ["page_id", "host", "path", "rule", "verdict"])

    return parts.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
