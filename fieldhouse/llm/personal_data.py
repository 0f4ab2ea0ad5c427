"""Personal data in texts, and the words that would give it away.

Patterns find emails, IP addresses, card and phone numbers: the protected entities. All words of the texts that hold them
are then judged by what they disclose. Over the whole corpus, the pointwise mutual information of a word and an entity, as a
share of the entity's own information, is 1 for a word that occurs only in texts with that entity and near 0 for one that
occurs anywhere. Words above the first threshold are to be generalised, above the second to be removed, wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse.llm.common import written

GENERALISE, REMOVE = 0.75, 0.95
CONTEXT = 60  # characters on either side of an entity that tell whether two texts use it independently
#: The kinds in the order in which spans that start together are listed, with their patterns. Possessive quantifiers and
#: the tests of what stands before a match only spare the search from trying positions that can't succeed.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "generalise", "remove")
_BLOCK = 256


def running_sum(values: Column) -> Column:
    """Running sums of an array of longs, summed in blocks so that long arrays don't take quadratic time."""
    last = lambda sums: F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0).cast("long"))
    sums = lambda part: F.aggregate(part, F.lit([]).cast("array<bigint>"), lambda done, x: F.array_append(done, last(done) + x))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int")),
                         lambda i: sums(F.slice(values, i * _BLOCK + 1, F.lit(_BLOCK))))
    offsets = lambda parts: F.array_insert(sums(F.transform(parts, last)), 1, F.lit(0).cast("long"))
    joined = F.transform(F.array(blocks), lambda parts: F.flatten(F.zip_with(
        parts, F.slice(offsets(parts), F.lit(1), F.size(parts)), lambda part, at: F.transform(part, lambda x: x + at))))
    return F.when(F.size(values) > 0, joined[0]).otherwise(F.lit([]).cast("array<bigint>"))


def locate(df: DataFrame, text: str, pattern: str | Column, out: str) -> DataFrame:
    """Add array ``out`` of ``start, end, value, before, after`` for every match of ``pattern`` in column ``text``."""
    df = df.withColumn("_found", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    some = F.size("_found") > 0
    df = df.withColumn("_gaps", F.when(some, F.split(text, pattern, -1)))
    df = df.withColumn("_ends", F.when(some, running_sum(F.zip_with(
        "_found", F.slice("_gaps", F.lit(1), F.size("_found")), lambda found, gap: (F.length(found) + F.length(gap)).cast("long")))))
    spans = F.transform("_found", lambda found, i: F.struct(
        (F.col("_ends")[i] - F.length(found)).alias("start"), F.col("_ends")[i].alias("end"), found.alias("value"),
        F.right(F.col("_gaps")[i], F.lit(CONTEXT)).alias("before"), F.left(F.col("_gaps")[i + 1], F.lit(CONTEXT)).alias("after")))
    empty = F.lit([]).cast("array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>")
    return df.withColumn(out, F.when(some, spans).otherwise(empty)).drop("_found", "_gaps", "_ends")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True if the digits, every second one from the right doubled and cast out of nines, sum to a multiple of ten."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3)
                                 & (F.right(part, F.lit(3)).cast("int") <= 255)),
    "card": lambda value: F.when(F.length(_digits(value)).between(14, 19), _luhn(_digits(value))).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(10, 15),
}


def _valid_spans(kind: str) -> Column:
    """The matches in column ``kind`` that pass its test, tagged with the kind."""
    fields = lambda span: [span[name].alias(name) for name in ("value", "before", "after")]
    return F.transform(F.filter(kind, lambda span: VALID[kind](span["value"])), lambda span: F.struct(
        span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), span["end"].alias("end"),
        F.lit(kind).alias("kind"), *fields(span)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data and telling words in every document (``doc_id``, ``text``).

    Returns ``doc_id`` and two arrays of ``start, rank, end, kind`` in that order: ``base`` for the patterns' matches and
    ``spans`` for these and the words to generalise or remove. Offsets count code points, ends are exclusive. Null
    texts count as empty; repeated rows each get their own row, and add nothing to the evidence against a word, which
    needs texts with different surroundings of the entity; other columns are ignored.
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in PATTERNS.items():
        found = locate(found, "text", pattern, kind)
    tagged = [_valid_spans(kind) for kind in PATTERNS]
    found = found.select("doc_id", text_key().alias("key"), F.array_sort(F.concat(*tagged)).alias("entities"), "text")
    found = written(found.select("doc_id", "key", "entities", F.when(F.size("entities") > 0, distinct_words()).alias("words")),
                    "personal-data")
    telling = word_places(docs, telling_words(docs, found))
    base = F.transform("entities", lambda e: F.struct(*[e[name].alias(name) for name in ("start", "rank", "end", "kind")]))
    # Letters within an entity go with it.
    apart = F.filter("places", lambda w: ~F.exists("base", lambda e: (e["start"] < w["end"]) & (w["start"] < e["end"])))
    return (found.join(telling, "key", "left").select("doc_id", base.alias("base"), "places")
            .select("doc_id", "base", F.when(F.col("places").isNull(), F.col("base"))
                    .otherwise(F.array_sort(F.concat("base", apart))).alias("spans")))


def text_key() -> Column:
    """Equal for equal texts only."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def distinct_words() -> Column:
    """The different words of a text in lower case, without those in its emails, the only entities with letters."""
    text = F.when(F.contains("text", F.lit("@")), F.regexp_replace("text", PATTERNS["email"], " ")).otherwise(F.col("text"))
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"\P{L}++")), "")


def telling_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Words that disclose an entity (``word``, ``disclosed``: the largest share over all entities).

    ``found`` has the ``entities`` and ``words`` of each text. A word can't disclose an entity if it stands in more texts
    than the threshold allows for one that is in all texts with the entity. That bound spares most pairs of a word and an
    entity, and loses none that count.
    """
    total = float(max(found.count(), 2))
    held = found.where(F.size("entities") > 0).groupBy("key").agg(F.count("*").alias("copies"), F.first("entities").alias("entities"))
    held = (held.select("key", "copies", F.explode("entities").alias("e"))
            .groupBy("key", "copies", F.concat_ws(":", "e.kind", F.lower("e.value")).alias("entity"))
            .agg(F.min(F.xxhash64("e.before", "e.after")).alias("surroundings")))
    most = F.pow("with_entity", F.lit(GENERALISE)) * total ** (1 - GENERALISE) + 1e-6
    entities = (held.groupBy("entity", "surroundings").agg(F.sum("copies").alias("n")).groupBy("entity")
                .agg(F.sum("n").alias("with_entity"), F.count("*").alias("ways")).where((F.col("ways") > 1) & (F.col("with_entity") < total))
                .select("entity", "with_entity", most.alias("most")))
    held = written(held.join(written(entities, "personal-data"), "entity"), "personal-data")
    bounds = held.groupBy("key").agg(F.max("most").alias("most"))
    everywhere = docs.select(F.explode(distinct_words()).alias("word")).groupBy("word").agg(F.count("*").alias("with_word"))
    everywhere = everywhere.where(F.col("with_word").between(2, held.agg(F.max("most")).first()[0] or 0))
    words = found.where(F.size("entities") > 0).select("key", "words").join(bounds, "key").dropDuplicates(["key"])
    words = (words.select("key", "most", F.explode("words").alias("word")).join(written(everywhere, "personal-data"), "word")
             .where("with_word <= most").select("key", "word", "with_word"))
    together = (written(words, "personal-data").join(held, "key").where("with_word <= most")
                .groupBy("entity", "with_entity", "word", "with_word", "surroundings").agg(F.sum("copies").alias("n"))
                .groupBy("entity", "with_entity", "word", "with_word").agg(F.sum("n").alias("both"), F.count("*").alias("ways"))
                .where("ways > 1"))
    disclosed = 1 - F.log(F.greatest(F.lit(1.0), F.col("with_word") / F.col("both"))) / F.log(total / F.col("with_entity"))
    return together.groupBy("word").agg(F.max(disclosed).alias("disclosed")).where(F.col("disclosed") >= GENERALISE)


def word_places(docs: DataFrame, telling: DataFrame) -> DataFrame:
    """Where the ``telling`` words stand: ``places`` of each text that holds one, by its ``key``."""
    telling = written(telling, "personal-data")
    holders = (docs.select(text_key().alias("key"), F.explode(distinct_words()).alias("word")).join(telling, "word")
               .groupBy("key").agg(F.map_from_entries(F.collect_set(F.struct("word", "disclosed"))).alias("telling")))
    texts = docs.select(text_key().alias("key"), "text").join(written(holders, "personal-data"), "key").dropDuplicates(["key"])
    remove = lambda w: F.col("telling")[F.lower(w["value"])] >= REMOVE
    places = F.transform("found", lambda w: F.struct(
        w["start"].alias("start"), F.when(remove(w), KINDS.index("remove")).otherwise(KINDS.index("generalise")).alias("rank"),
        w["end"].alias("end"), F.when(remove(w), "remove").otherwise("generalise").alias("kind")))
    # Each text is searched for its own telling words only.
    texts = texts.withColumn("wanted", F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.map_keys("telling"), "|"), F.lit(r")(?!\p{L})")))
    return locate(texts, "text", F.col("wanted"), "found").select("key", places.alias("places"))


def sanitise(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace the spans of each text with their kind in brackets, or with nothing where the kind is ``remove``."""
    def cut(done: Column, span: Column) -> Column:
        mark = F.when(span["kind"] == "remove", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        gap = F.substring(F.col("text"), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.when(span["start"] >= done["at"], F.struct(span["end"].alias("at"), F.concat(done["text"], gap, mark).alias("text"))) \
            .otherwise(F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text")))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, cut, rest)).otherwise(F.col("text"))
    once = spans.select("doc_id", "spans").dropDuplicates(["doc_id"])
    return docs.join(once, "doc_id", "left").withColumn("text", clean).select(*docs.columns)
