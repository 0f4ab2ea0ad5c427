"""Web archives, ranked search and spelling groups on rows made up for these tests, against brute-force versions."""

import datetime as dt
import gzip
import hashlib
import io
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from fieldhouse.llm import lexical_search, spelling, warc

PAGES = "page_id long, url string, html string, payload string, bytes int"  # the last two clash with names in use


def by_id(df, key):
    return {row[key]: row for row in df.collect()}


# --- web archives -----------------------------------------------------------

@pytest.fixture(scope="module")
def pages(spark):
    shared = "<p>é</p>\r\n" * 30
    html = [None, "", "tiny", "tiny", shared, shared, "x" * 99, "x" * 99, "y" * 100, "y" * 100, "\r\n\r\nWARC/1.1\r\n" * 20,
            "漢字\n" * 5000, "z" * 300_000, "z" * 300_000, shared, "0\r\n\r\n" * 40]
    rows = [(50 - i, f"http://a.example/{i}\r\nX: 1" if i % 3 else None, text, "p", 1) for i, text in enumerate(html)]
    return spark.createDataFrame([*rows, (None, "http://a.example/", shared, "p", 1), (7, "u" * 70_000, "long url", "p", 1)], PAGES)


@pytest.mark.parametrize("chunk", [7, 1000, 1 << 16])
def test_archived_pages_read_back_as_they_were(spark, pages, tmp_path, chunk):
    warc.write_archives(pages.repartition(3), f"{tmp_path}/{chunk}", chunk_bytes=chunk)
    first = {}
    for row in pages.collect():
        if row.page_id is not None and len((row.html or "").encode()) >= 100:
            first[row.html] = min(first.get(row.html, row.page_id), row.page_id)
    records = defaultdict(list)
    for row in warc.read_archives(spark, f"{tmp_path}/{chunk}", chunk_bytes=1000).collect():
        records[row.record_id].append(row)
    assert len(records) == pages.count()
    for page in pages.collect():
        payload = (page.html or "").encode()
        chunks = sorted(records[f"<urn:page:{'' if page.page_id is None else page.page_id}>"], key=lambda c: c.chunk_no)
        assert [c.chunk_no for c in chunks] == list(range(len(chunks))) and [c.last for c in chunks[:-1]] == [False] * (len(chunks) - 1)
        assert chunks[-1].last and (chunks[-1].payload_bytes, chunks[-1].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        original = first.get(page.html, page.page_id) if page.page_id is not None else None
        if original == page.page_id:
            assert chunks[0].record_type == "response" and b"".join(c.data for c in chunks) == payload
            assert all(len(c.data) <= 1000 for c in chunks)
            assert chunks[0].payload_digest == hashlib.sha256(chunks[0].data).hexdigest()
        else:
            assert (chunks[0].record_type, chunks[0].refers_to, chunks[0].data) == ("revisit", f"<urn:page:{original}>", None)


def test_archives_of_others_are_read_too(spark, tmp_path):
    info = b"software: made up\r\n"
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nhello"
    archive = b"".join(b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:%s>\r\nContent-Type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
                       % (kind, kind, media, len(block), block)
                       for kind, media, block in [(b"warcinfo", b"application/warc-fields", info), (b"response", b"application/http", http)])
    (tmp_path / "some.warc.gz").write_bytes(gzip.compress(archive[:50]) + gzip.compress(archive[50:]))
    found = by_id(warc.read_archives(spark, str(tmp_path)), "record_type")
    assert (bytes(found["warcinfo"].data), bytes(found["response"].data)) == (info, b"hello")
    with pytest.raises(EOFError):
        list(warc.parse_records(io.BufferedReader(io.BytesIO(archive[:-6]))))


def test_no_pages_give_no_records(spark, pages, tmp_path):
    warc.write_archives(pages.limit(0), f"{tmp_path}/none", date=dt.datetime(2026, 1, 1))
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


# --- ranked search ----------------------------------------------------------

def ranked(docs, items, k=10):
    """The score as defined, for every pair."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    docs = [(doc_id, Counter(split(text))) for doc_id, text in docs if doc_id is not None]
    docs = [(doc_id, counts) for doc_id, counts in docs if counts]
    total, words = len(docs), sum(counts.total() for _, counts in docs)
    held = Counter(term for _, counts in docs for term in counts)
    wanted = defaultdict(set)
    for item_id, text in items:
        wanted[item_id] |= set(split(text))
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, counts in docs:
            m = 10 + 90 * counts.total() * total // words
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                                * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms if t in counts), doc_id))
        for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0])[:k], 1):
            yield item_id, rank, doc_id, -score


def test_search_ranks_as_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 40)
    dice = random.Random(3)
    words = [f"W{i}" if i % 5 else f"é{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    text = lambda n: " ".join(dice.choices(words, weights, k=n)) + dice.choice([".", "\t", "—", "!?"])
    docs = [(i, text(dice.randint(1, 60))) for i in range(500)]
    docs += [(1000 + i, docs[3][1]) for i in range(60)] + [(5, "w1 w2"), (None, "w1"), (2000, None), (2001, " .,"), (2002, "w399 " * 20_000)]
    items = [(f"i{i}", text(12)) for i in range(30)] + [("i0", "w398 w397"), (None, "w1 w300"), ("none", None), ("odd", "nowhere")]
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                  spark.createDataFrame(items, "item_id string, text string"), bundle_items=8)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(ranked(docs, items), key=repr)


def test_search_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id string")
    some = spark.createDataFrame([(1, "a", "x")], none.schema)
    assert [lexical_search.search(a, b).count() for a, b in ((none, some), (some, none), (some, some))] == [0, 0, 1]


# --- spelling groups --------------------------------------------------------

def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[at + (len(a) == len(b)):] == b[at + 1:]


def test_variants_match_comparing_all_words(spark):
    dice = random.Random(9)
    words = {"".join(dice.choices("abß", k=dice.randint(5, 8))): dice.choice([3, 4, 7, 20, 50, 200]) for _ in range(400)}
    stem = "".join(dice.choices("acgt", k=70))
    for size in (62, 63, 64, 65, 66, 70):
        words |= {stem[:size]: size, stem[:20] + "x" + stem[20:size]: 5, stem[:30] + "y" + stem[31:size]: 5}
    found = by_id(spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")), "word")
    assert found.keys() == words.keys()
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 2 * words[word] else None
    for word, row in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (
            forms[word], root, words[word], len(near[word]), words.get(forms[word])), word


def test_words_are_counted_whole_and_slips_follow_the_checksum(spark):
    texts = ["Straße ÉCOLE×x école, don't abcdef1ghijk " * 5, "STRASSE école " * 400, None, "", "12 ,", "école " * 50_000]
    docs = [(i, text) for i, text in enumerate(texts * 20)] + [(None, "école"), (1, texts[1])]
    expected = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            expected[run if mark % 7 else run[:mark % len(run)] + run[mark % len(run) + 1:]] += 1
    found = spelling.count_words(spark.createDataFrame(docs, "doc_id long, text string"), slips_every=7, held_words=3)
    assert {row.word: row.n for row in found.collect()} == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
    assert spelling.spelling_variants(found.limit(0)).count() == 0
