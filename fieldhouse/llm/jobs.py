"""Corpus jobs over a table folder: each takes a session and the folder and returns a DataFrame.

``documents`` holds ``doc_id, text, source``, ``labels`` says which documents are toxic, ``benchmark`` holds the items that
training texts must not contain, and ``pages`` has the urls of web pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.llm import (decontaminate, exact_dedup, fuzzy_lines, lexical_search, mixing, near_dedup, personal_data,
                            spelling, suffix_tree, toxicity, unit_dedup, url_filter, warc)
from fieldhouse.session import fresh_dir
from fieldhouse.sources.tables import read_table, table_path


def fold_of(folds: int) -> Column:
    """A document's fold for hold-out tests, from a checksum of its id; a missing id falls in fold 1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(1))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the patterns' spans, and all spans as text."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in personal_data.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Lines and sentences that an earlier document has already, with their offsets and the document that keeps them."""
    return unit_dedup.repeated_units(read_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stays for its text, the size of its group and the text's digest."""
    return exact_dedup.deduplicate_files(spark, table_path(root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four of five labelled documents; the fifth is held out."""
    docs = read_table(spark, root, "documents")
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, root, "labels").where(fold_of(5) != 0))
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", (fold_of(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes of each document, beside its source's size and target."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in benchmark items, and a digest of the items it holds parts of."""
    found = decontaminate.decontaminate(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hits = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal documents by their pairs of words; the smallest id of each group is kept."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"), words=2)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read_table(spark, root, "pages"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every text under a suffix tree and under single words, one fold of seven held out."""
    return suffix_tree.score_texts(read_table(spark, root, "documents"), fold_of(7) != 2)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that repeat an earlier one exactly or nearly, with the occurrence that stays."""
    return fuzzy_lines.repeated_lines(read_table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, read those back, and report each page's record: size, digest, and what it revisits."""
    path = fresh_dir(spark, "llm/archives")
    warc.write_archives(read_table(spark, root, "pages"), path)
    return warc.read_archives(spark, path).where("last").select(
        warc.page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of(F.col("refers_to")).alias("refers_to"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the weights of the terms they share."""
    return lexical_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def spelling_groups(spark: SparkSession, root: str) -> DataFrame:
    """Words of all documents under their usual spelling, after one word in 97 lost a letter to test the grouping."""
    return spelling.spelling_variants(spelling.count_words(read_table(spark, root, "documents"), slips_every=97))
