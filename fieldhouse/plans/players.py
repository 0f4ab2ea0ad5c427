"""Player unification: raw provider records mapped to one layout and unioned.

Input is a DataFrame of raw-zone lines ``(bucket, object_key, line_no, body,
landed_at)``. The same frame comes from landed files
(``sources.raw_zone.raw_lines``) or from a table of lines. ESPN and NFL
lines hold one record each. A Sleeper line holds one object that maps player
ids to records and gives one row per entry. Records are never deduplicated
across providers: each provider record stays one row, and overlap is
reported by ``multi_source_players``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse import schemas
from fieldhouse.functions.json import is_object, json_elements
from fieldhouse.sources.raw_zone import raw_lines

BUCKET_SOURCE = {"raw-espn-data": "espn", "raw-nfl-data": "nfl", "raw-sleeper-data": "sleeper"}
UNIFIED_COLUMNS = ["source_id", "name", "position", "team_id", "source", "processed_at"]


def _records(lines: DataFrame, bucket: str, schema, mapping: dict[str, str]) -> DataFrame:
    rows = lines.where((F.col("bucket") == F.lit(bucket)) & is_object(F.col("body")))
    rec = F.from_json(F.col("body"), schema)
    return rows.select(*[rec[src].alias(dst) for dst, src in mapping.items()],
                       F.lit(BUCKET_SOURCE[bucket]).alias("source"), "landed_at", "object_key", "line_no",
                       F.lit(None).cast("string").alias("entry"))


def _sleeper_records(lines: DataFrame) -> DataFrame:
    rows = lines.where((F.col("bucket") == F.lit("raw-sleeper-data")) & is_object(F.col("body")))
    entries = rows.select("landed_at", "object_key", "line_no",
                          F.explode(F.from_json(F.col("body"), "map<string,string>")).alias("entry", "record"))
    rec = F.from_json(F.col("record"), schemas.SLEEPER_PLAYER)
    return (entries.where(is_object(F.col("record")))
            .select(rec["player_id"].alias("source_id"), rec["full_name"].alias("name"),
                    rec["position"].alias("position"), rec["team"].alias("team_id"),
                    F.lit("sleeper").alias("source"), "landed_at", "object_key", "line_no", "entry"))


def provider_records(lines: DataFrame) -> DataFrame:
    """Every parsed provider record with its raw-zone lineage (landing time, object key, line, map entry)."""
    espn = _records(lines, "raw-espn-data", schemas.ESPN_PLAYER,
                    {"source_id": "id", "name": "fullName", "position": "position", "team_id": "proTeamId"})
    nfl = _records(lines, "raw-nfl-data", schemas.NFL_PLAYER,
                   {"source_id": "id", "name": "name", "position": "position", "team_id": "teamId"})
    return espn.unionByName(nfl).unionByName(_sleeper_records(lines))


def unify_players(lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The unified player snapshot: one row per provider record, stamped ``processed_at = as_of``."""
    return provider_records(lines).withColumn("processed_at", F.lit(as_of).cast("timestamp")).select(*UNIFIED_COLUMNS)


def unreadable_lines(lines: DataFrame) -> Column:
    """Condition for raw lines that are blank or not a JSON object (counted, never loaded)."""
    return ~is_object(F.col("body"))


def position_counts(unified: DataFrame) -> DataFrame:
    """Unified records per exact position value, null being a group of its own; most first."""
    return (unified.groupBy("position").agg(F.count(F.lit(1)).alias("player_count"))
            .orderBy(F.col("player_count").desc()))


def multi_source_players(unified: DataFrame) -> DataFrame:
    """(name, position) pairs reported by more than one provider, with the source of every record.

    Records are first counted per (name, position, source), so a group holding
    a large share of all rows is reduced map-side before it is shuffled; the
    sorted ``sources`` list is then rebuilt from those counts.
    """
    per_source = unified.groupBy("name", "position", "source").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_source.groupBy("name", "position").agg(
        F.count("source").alias("source_count"),
        F.collect_list(F.struct("source", "_n")).alias("_parts"))
    sources = F.flatten(F.transform(F.array_sort(F.col("_parts")), lambda p: F.array_repeat(p["source"], p["_n"].cast("int"))))
    return (grouped.where(F.col("source_count") > 1)
            .select("name", "position", "source_count", sources.alias("sources"))
            .orderBy(F.col("source_count").desc()))


def player_source_crosswalk(unified: DataFrame) -> DataFrame:
    """For each (name, position) reported by several providers, the distinct 'source:source_id' ids sharing it."""
    per_id = unified.groupBy("name", "position", "source", "source_id").agg(F.count(F.lit(1)).alias("_n"))
    ident = F.when(F.col("source_id").isNotNull(), F.concat(F.col("source"), F.lit(":"), F.col("source_id")))
    grouped = per_id.groupBy("name", "position").agg(
        F.sum("_n").alias("records"), F.countDistinct("source").alias("_sources"),
        F.array_sort(F.collect_set(ident)).alias("source_ids"))
    return grouped.where(F.col("_sources") > 1).select("name", "position", "records", "source_ids")


def to_player_rows(winners: DataFrame) -> DataFrame:
    """Unified records as warehouse player rows: team from ``team_id``, biography columns null."""
    bio = ["age", "experience", "birth_date", "college", "height", "weight", "draft_date", "draft_round",
           "draft_position"]
    types = {f.name: f.dataType for f in schemas.PLAYERS.fields}
    return winners.select("source", "source_id", "name", "position", F.col("team_id").alias("team"),
                          *[F.lit(None).cast(types[c]).alias(c) for c in bio])


def archived_lines(objects: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Archived player payloads (``bucket, object_key, payload``) as the lines that ``provider_records`` takes.

    An ESPN page, an array or an object with a ``players`` array, gives a line per record; a Sleeper map is one line.
    """
    found = objects.where(F.col("object_key").startswith("players/"))
    line = lambda number, body: [number.cast("int").alias("line_no"), body.alias("body"),
                                 F.lit(as_of).cast("timestamp").alias("landed_at")]
    espn = (found.where(F.col("bucket") == "raw-espn-data")
            .select("bucket", "object_key", F.posexplode(json_elements(F.col("payload"), "players")).alias("number", "record"))
            .where(F.schema_of_variant("record").startswith("OBJECT"))
            .select("bucket", "object_key", *line(F.col("number"), F.to_json("record"))))
    sleeper = found.where(F.col("bucket") == "raw-sleeper-data").select("bucket", "object_key", *line(F.lit(0), F.col("payload")))
    return espn.unionByName(sleeper)


def _landed(spark: SparkSession, root: str, bucket: str) -> DataFrame:
    return provider_records(raw_lines(spark, root, [bucket])).select("source_id", "name", "position", "team_id",
                                                                    "source")


def read_espn_players(spark: SparkSession, root: str) -> DataFrame:
    """ESPN player records landed under ``<root>/raw-espn-data/``, one row per record line."""
    return _landed(spark, root, "raw-espn-data")


def read_nfl_players(spark: SparkSession, root: str) -> DataFrame:
    """NFL player records landed under ``<root>/raw-nfl-data/``, one row per record line."""
    return _landed(spark, root, "raw-nfl-data")


def read_sleeper_players(spark: SparkSession, root: str) -> DataFrame:
    """Sleeper player records landed under ``<root>/raw-sleeper-data/``, one row per entry of each player map."""
    return _landed(spark, root, "raw-sleeper-data")
