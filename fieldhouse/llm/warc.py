"""Web archives (WARC 1.1) as a table of payload chunks, written and read without holding a whole record.

Writing: each page becomes one record. A payload that an earlier page has already is stored as a ``revisit`` of that
page's record. Payloads are stored in HTTP's chunked transfer coding, so a record is a run of short table rows, and
Spark's text writer puts them into gzip files on any storage it knows, with its own protection against lost tasks.

Reading: the files' lines arrive in order and are parsed as one stream. Every chunk is a row that carries the digest of
the payload up to its end, so the last one has the digest of all of it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.llm.batches import record_batches
from fieldhouse.llm.common import written

CHUNK_BYTES = 1 << 16
CRLF = "\r\n"
PAGE_RECORD = "<urn:page:{}>"  # record identifier of a page
CHUNKS = ("record_id string, record_type string, refers_to string, target_uri string, chunk_no int, data binary, "
          "payload_bytes long, payload_digest string, last boolean")


def find_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Pages whose payload an earlier page has: ``page_id, digest, refers_to``, the smallest page_id with that payload."""
    prints = written(pages.where(F.col("page_id").isNotNull() & (F.octet_length("html") >= least_bytes))
                     .select("page_id", F.sha2("html", 256).alias("digest")), "warc")
    first = (prints.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("other"))
             .where("refers_to < other").drop("other"))
    return prints.join(first, "digest").where("page_id <> refers_to").distinct()


def write_archives(pages: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES, date: dt.datetime | None = None) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as gzip archives to the new folder ``path``, one record a row.

    A null ``html`` is an empty payload and a null ``url`` leaves the target out. Rows without a ``page_id`` are always
    stored in full; rows that repeat one give a record each. An empty table gives archives without records, and other
    columns are ignored. ``date`` is the time of capture, by default now.
    """
    html = F.coalesce("html", F.lit(""))
    rows = (pages.select("page_id", "url", html.cast("binary").alias("payload"), F.octet_length(html).cast("long").alias("bytes"),
                         F.sha2(html, 256).alias("digest"))
            .join(written(find_revisits(pages), "warc"), ["page_id", "digest"], "left"))
    size = F.lit(chunk_bytes)
    whole, rest = F.floor(F.col("bytes") / size), F.col("bytes") % size
    framed = lambda n: F.length(F.hex(n)) + n + 4  # the chunk with its size and two line ends
    body = whole * framed(size.cast("long")) + F.when(rest > 0, framed(rest)).otherwise(0) + 5
    full = F.col("refers_to").isNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
                    F.when(full, F.lit("Transfer-Encoding: chunked"))
                    .otherwise(F.concat(F.lit("Content-Length: "), F.col("bytes").cast("string"))), F.lit(CRLF))
    record = lambda page: F.format_string(PAGE_RECORD.replace("{}", "%s"), F.coalesce(page.cast("string"), F.lit("")))
    when = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = F.concat_ws(
        CRLF, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(full, F.lit("response")).otherwise(F.lit("revisit"))),
        F.concat(F.lit("WARC-Record-ID: "), record(F.col("page_id"))), F.lit(f"WARC-Date: {when}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(~full, F.concat(F.lit("WARC-Refers-To: "), record(F.col("refers_to")))),
        F.when(~full, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.length(http) + 2 + F.when(full, body).otherwise(0)).cast("string")),
        F.lit(""), http)
    # Part 0 is the headers, the last part ends the record, and those between are chunks. The writer ends each with CRLF.
    parts = F.when(full, F.ceil(F.col("bytes") / size).cast("int") + 1).otherwise(1)
    part, start = F.col("part"), (F.col("part") - 1) * size + 1
    chunk = F.substring("payload", start, size)
    text = (F.when(part == 0, F.col("head"))
            .when(part < F.col("parts"), F.concat(F.hex(F.octet_length(chunk).cast("long")), F.lit(CRLF), chunk.cast("string")))
            .when(full, F.lit(f"0{CRLF * 3}")).otherwise(F.lit(CRLF)))
    (rows.select("payload", "refers_to", head.alias("head"), parts.alias("parts"))
     .select("*", F.explode(F.sequence(F.lit(0), "parts")).alias("part")).select(text.alias("value"))
     .write.option("lineSep", CRLF).option("compression", "gzip").text(path))


class _Blocks(io.RawIOBase):
    """A readable file over pieces of bytes that arrive one by one."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.left = pieces, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.left:
            piece = next(self.pieces, None)
            if piece is None:
                return 0
            self.left = memoryview(piece)
        n = min(len(buffer), len(self.left))
        buffer[:n], self.left = self.left[:n], self.left[n:]
        return n


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    """Named fields up to the next empty line, by lower-case name; a field may go on in lines that start with a blank."""
    fields, name = {}, ""
    while (line := stream.readline()).strip():
        if line[:1] in b" \t":
            fields[name] += " " + line.decode("utf-8", "replace").strip()
        else:
            name, _, value = line.decode("utf-8", "replace").partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _pieces(archive: io.BufferedReader, length: int, chunk_bytes: int) -> Iterator[bytes]:
    """The next ``length`` bytes in pieces of ``chunk_bytes`` and a rest; less only where the archive is cut off."""
    while length > 0:
        data = archive.read(min(length, chunk_bytes))
        if not data:
            raise EOFError("an archive ends within a record")
        length -= len(data)
        yield data


def _transfer_chunks(block: io.BufferedReader, chunk_bytes: int) -> Iterator[bytes]:
    """The payload of an HTTP body in chunked transfer coding."""
    while size := int(block.readline().split(b";")[0], 16):
        yield from _pieces(block, size, chunk_bytes)
        block.readline()


def parse_records(archive: io.BufferedReader, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Rows of ``CHUNKS`` for every record of an open archive; holds one chunk at a time."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        head = _fields(archive)
        block = io.BufferedReader(_Blocks(_pieces(archive, int(head["content-length"]), chunk_bytes)))
        data = iter(lambda: block.read(chunk_bytes), b"")
        declared = None
        if "application/http" in (head.get("content-type") or ""):
            block.readline()
            http = _fields(block)
            declared = http.get("content-length")
            if (http.get("transfer-encoding") or "").lower() == "chunked":
                data = _transfer_chunks(block, chunk_bytes)
        about = (head.get("warc-record-id"), head.get("warc-type"), head.get("warc-refers-to"), head.get("warc-target-uri"))
        if head.get("warc-type") == "revisit":
            digest = (head.get("warc-payload-digest") or "").rpartition(":")[2] or None
            yield *about, 0, None, declared and int(declared), digest, True
        else:
            digest, total, number, held = hashlib.sha256(), 0, 0, b""
            for piece in data:  # one chunk behind, to know the last
                if held:
                    yield *about, number, held, total, digest.hexdigest(), False
                    number += 1
                digest.update(piece)
                total, held = total + len(piece), piece
            yield *about, number, held, total, digest.hexdigest(), True
        for _ in iter(lambda: block.read(chunk_bytes), b""):
            pass


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of all gzip archives under ``path`` as rows of payload chunks, in order within a record.

    Returns ``record_id, record_type, refers_to, target_uri, chunk_no, data``, and ``payload_bytes`` and
    ``payload_digest`` (SHA-256, hex) of the payload up to the end of the chunk; ``last`` marks a record's last chunk. An
    empty payload is one empty chunk. A revisit is one row without data that has the size and digest of the full payload,
    as far as the archive states them. One task reads an archive, however long its records are; one that is cut off
    within a record fails the job.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            for file, lines in groupby(zip(batch["file"].to_pylist(), batch["line"].to_pylist()), itemgetter(0)):
                yield file, b"\n".join([line for _, line in lines]) + b"\n"

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, archive in groupby(pieces(batches), itemgetter(0)):
            yield from parse_records(io.BufferedReader(_Blocks(piece for _, piece in archive)), chunk_bytes)

    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.gz").text(path)
    return (lines.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"))
            .mapInArrow(lambda batches: record_batches(chunks(batches), CHUNKS, size=250), CHUNKS))


def page_of(record_id: Column) -> Column:
    """The page_id in a record identifier that ``write_archives`` gave."""
    before, after = PAGE_RECORD.split("{}")
    return F.regexp_extract(record_id, f"^{before}(-?[0-9]+){after}$", 1).try_cast("long")
