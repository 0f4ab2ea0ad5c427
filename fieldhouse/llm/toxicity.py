"""Toxicity by a weighted lexicon, matched in one pass per text with an Aho-Corasick automaton.

Texts and lexicon are folded first, so that look-alike letters, styled or accented ones, digits standing for letters and
invisible characters don't hide a term.
Terms match from the start of a word. The weights of a text's terms are summed, leaving out those inside an exception
phrase, and set against the text's length. Terms, weights and the final scale are learned from labelled documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cyrillic, Greek, Armenian, small-capital and barred letters that look like Latin ones, with the letters that they stand for.
LOOKALIKES = ("аеорсухіѕјкмтнвԁԛԝһӏүґѵ" "αβεικνορτυχωηγ" "օսոհց" "ᴀʙᴄᴅᴇɢʜɪᴊᴋʟᴍɴᴏᴘʀꜱᴛᴜᴠᴡʏᴢ" "ıɑɡøđłħŧ",
              "aeopcyxisjkmthbdqwhiyrv" "abeikvoptuxwny" "ounhg" "abcdeghijkimnoprstuvwyz" "iagodiht")
#: Digits and signs used in place of letters. i and l share one letter, as 1 stands for both.
SUBSTITUTES = ("0134578@$!|l", "oieastbasiii")
#: Harmless phrases that begin with words often used as insults.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "loser bracket", "pathetic fallacy")
TERM_LENGTHS = range(3, 9)
SAMPLE = 20_000  # labelled documents that are learned from
EVIDENCE = 20.0  # log-likelihood ratio that a term must reach
#: Common English insults. They are known to be terms, so fewer labelled documents need to confirm them.
SEEDS = ("bastard", "clown", "coward", "creep", "disgusting", "dumb", "filth", "fool", "freak", "garbage", "idiot", "imbecile",
         "jerk", "liar", "loser", "lunatic", "moron", "pathetic", "pervert", "retard", "scum", "stupid", "trash", "vermin",
         "worthless")
SEED_EVIDENCE = 16.0



class _Folding(dict):
    """A table for ``str.translate`` that learns characters as they come: accents and invisible signs go, other signs are spaces."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = char if char.isalnum() else "" if unicodedata.category(char) in ("Mn", "Me", "Cf") else " "
        return self[code]


_FOLD = _Folding(str.maketrans(*LOOKALIKES) | str.maketrans(*SUBSTITUTES))


def fold(text: str | None) -> str:
    """Lower-case, undo styled letters, look-alikes and substitutes, make everything else between words a space."""
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)  # full-width and other styled letters become plain, accents stand alone
    return f" {text.lower().translate(_FOLD)} "


_SEEDS = {fold(word).strip()[:TERM_LENGTHS[-1]] for word in SEEDS}


@dataclass
class Lexicon:
    """Folded terms with their weights, and the scale that turns a text's weight into a probability."""

    weights: dict[str, float]
    slope: float
    offset: float
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(f" {term}", (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)) - 1, None))
        found.make_automaton()
        return found


def text_weight(folded: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weight of the terms outside exception phrases, for a text's length."""
    terms, spared = [], []
    for end, (length, weight) in automaton.iter(folded) if len(automaton) else ():
        (spared if weight is None else terms).append((end - length, end, weight))
    total = sum(weight for start, end, weight in terms if not any(a <= start and end <= b for a, b, _ in spared))
    return total / (1 + math.log1p(folded.count(" ") / 1000))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document (``doc_id``, ``text``).

    Null and empty texts get the score of a text without terms. Repeated rows are each scored; an empty table gives no
    rows; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            weights = np.array([text_weight(fold(text.as_py()), automaton) for text in batch["text"]], float)
            scores = 1 / (1 + np.exp(-np.clip(lexicon.slope * weights + lexicon.offset, -700, 700)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Learn from documents whose ``labels`` row (``doc_id``, ``toxic``) says whether they are toxic.

    About ``sample`` labelled documents are used, drawn by a hash of their ids. Word beginnings that set toxic from
    other documents apart are candidates. Known insults among them are taken first, each judged by all its documents. Then the
    strongest is taken and the documents that it explains are set aside, until none is strong enough. Words that merely occur beside a term, as in copies of one document, thus stay out.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    counts = texts.mapInArrow(_count_terms, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 2 and toxic > clean")
    sizes = {int(row["toxic"]): row["n"] for row in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    strong = {row["term"] for row in counts.toLocalIterator()
              if _evidence(row["term"], row["toxic"], row["clean"], toxic, clean) >= EVIDENCE}

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(_terms(text.as_py()) & strong) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["toxic"].cast(pa.int64()), pa.array(found, pa.list_(pa.string()))],
                                             ["toxic", "terms"])

    seen = [(row["toxic"], row["terms"]) for row in texts.mapInArrow(matches, "toxic long, terms array<string>")
            .where("size(terms) > 0").toLocalIterator()]
    weights = _choose(seen, toxic, clean)
    texts = texts.select(F.monotonically_increasing_id().alias("doc_id"), "text", "toxic")
    return _scaled(texts, Lexicon(weights, 1.0, 0.0))


def _terms(text: str | None) -> set[str]:
    return {word[:size] for word in set(fold(text).split()) for size in TERM_LENGTHS if size <= len(word)}


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            seen[toxic == 1].update(_terms(text.as_py()))
    terms = list(seen[1])  # a term that no toxic document of this task holds still counts in others
    terms += [term for term in seen[0] if term not in seen[1]]
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([seen[1][t] for t in terms], pa.int64()),
                                      pa.array([seen[0][t] for t in terms], pa.int64())], ["term", "toxic", "clean"])


def _evidence(term: str, toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Log-likelihood ratio of a term's documents being toxic more often than others; 0 if they aren't.

    Seeds start with some evidence.
    """
    both, rate = toxic + clean, all_toxic / max(1, all_toxic + all_clean)
    if not both or toxic <= rate * both:
        return 0.0
    known = SEED_EVIDENCE if term in _SEEDS else 0.0
    return known + 2 * sum(n * math.log(n / both / part) for n, part in ((toxic, rate), (clean, 1 - rate)) if n)


def _choose(seen: list[tuple[int, list[str]]], toxic: int, clean: int) -> dict[str, float]:
    holders, counts = defaultdict(list), defaultdict(lambda: [0, 0])
    for i, (label, terms) in enumerate(seen):
        for term in terms:
            holders[term].append(i)
            counts[term][label] += 1
    first = {term: tuple(n) for term, n in counts.items()}
    left, weights = set(range(len(seen))), {}

    def take(term: str) -> None:
        no, yes = first[term]
        weights[term] = math.log((yes + 0.5) / (toxic + 1)) - math.log((no + 0.5) / (clean + 1))
        for i in left.intersection(holders[term]):
            for other in seen[i][1]:
                if other in counts:
                    counts[other][seen[i][0]] -= 1
        left.difference_update(holders[term])
        del counts[term]

    for term in sorted(_SEEDS & counts.keys()):
        take(term)
    while counts:
        best = max(counts, key=lambda t: (_evidence(t, counts[t][1], counts[t][0], toxic, clean), len(t), t))
        if _evidence(best, counts[best][1], counts[best][0], toxic, clean) < EVIDENCE:
            break
        take(best)
    return weights


def _scaled(texts: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit the scale by logistic regression, lightly held back so that separable samples have a solution."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [text_weight(fold(text.as_py()), automaton) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch["toxic"].cast(pa.float64())],
                                             ["weight", "toxic"])
    rows = texts.select("text", "toxic").mapInArrow(weigh, "weight double, toxic double").toPandas().to_numpy(float)
    x, y = np.column_stack([rows[:, 0], np.ones(len(rows))]), rows[:, 1]
    found = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -500, 500)))
        bend = x.T @ (x * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        found = found - np.linalg.solve(bend, x.T @ (p - y) + 0.01 * found)
    return Lexicon(lexicon.weights, float(found[0]), float(found[1]), lexicon.exceptions)
