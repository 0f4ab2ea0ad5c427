"""Provider feeds: topic messages decoded into typed rows.

The consumers read topic messages whose ``value`` is a JSON envelope
``{source, type, timestamp, data, ...extras}``; ``data`` changes shape with
the (source, type) kind. Decoding happens in two stages: the envelope with
``data`` kept as JSON text, then one unpacking plan per kind that parses
``data`` as a Variant and explodes its arrays or maps. Every plan works on a
batch or a streaming DataFrame of messages alike.

A message is identified by (topic, kafka_partition, kafka_offset); restarts
redeliver identical copies, which count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldhouse import schemas
from fieldhouse.functions.feeds import STATS_ROUTES, TOPIC_OF_KIND, field_or_unknown, kind_lookup, \
    raw_key_fields_present, raw_object_key
from fieldhouse.functions.json import iso_timestamp, is_array, is_object, json_elements, payload_size, payload_text, \
    utc_date

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]
CONSUMED_TOPICS = ["player-stats", "player-injuries", "fantasy-transactions"]

DECODED_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "source", "type", "message_ts",
                   "season", "week", "page_offset", "page_limit", "page_count", "player_id", "league_id",
                   "league_key", "data"]

NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def distinct_messages(messages: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """One row per message of ``topics``; redelivered copies collapse (one shuffle on the message key)."""
    rows = messages if topics is None else messages.where(F.col("topic").isin(*topics))
    return rows.dropDuplicates(MESSAGE_KEY)


def _envelopes(messages: DataFrame) -> DataFrame:
    """Messages whose value is a JSON object, with the envelope parsed; keeps ``value`` and the raw timestamp."""
    env = F.from_json(F.col("value"), schemas.ENVELOPE)
    return (messages.where(is_object(F.col("value")))
            .withColumn("_env", env)
            .select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "value",
                    F.col("_env.source").alias("source"), F.col("_env.type").alias("type"),
                    iso_timestamp(F.col("_env.timestamp")).alias("message_ts"),
                    F.col("_env.timestamp").alias("timestamp_text"),
                    F.col("_env.season").alias("season"), F.col("_env.week").alias("week"),
                    F.col("_env.offset").alias("page_offset"), F.col("_env.limit").alias("page_limit"),
                    F.col("_env.count").alias("page_count"), F.col("_env.player_id").alias("player_id"),
                    F.col("_env.league_id").alias("league_id"), F.col("_env.league_key").alias("league_key"),
                    payload_text(F.col("value"), F.col("_env.data")).alias("data")))


def decode_envelopes(messages: DataFrame, topics: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Typed envelope columns of every distinct JSON-object message; ``data`` stays JSON text."""
    topics = CONSUMED_TOPICS if topics is None else topics
    rows = distinct_messages(messages, topics) if dedupe else messages.where(F.col("topic").isin(*topics))
    return _envelopes(rows).select(*DECODED_COLUMNS)


def messages_of(messages: DataFrame, source: str, types: list[str]) -> DataFrame:
    """Messages of some kinds, told from two members of their text.

    Filtering before copies are removed keeps all other payloads out of that shuffle.
    """
    kind = F.from_json(F.col("value"), "source string, type string")
    return messages.where((kind["source"] == F.lit(source)) & kind["type"].isin(*types))


def _of_kind(decoded: DataFrame, source: str, types: list[str]) -> DataFrame:
    return decoded.where((F.col("source") == F.lit(source)) & F.col("type").isin(*types))


def _variant(text: Column) -> Column:
    return F.try_parse_json(text)


def _member(v: Column, path: str, type_: str = "string") -> Column:
    return F.try_variant_get(v, path, type_)


def _typed_member(v: Column, path: str, type_: str, variant_pattern: str) -> Column:
    """A member cast to ``type_`` only when its JSON type matches ``variant_pattern``; else null."""
    raw = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(raw).rlike(variant_pattern), F.try_variant_get(v, path, type_))


# --- unpacking per kind -----------------------------------------------------

def espn_player_pages(decoded: DataFrame) -> DataFrame:
    """One row per listed player of each ESPN player page, ``idx`` counting from 0 in page order."""
    pages = _of_kind(decoded, "espn", ["players"])
    rows = pages.select("kafka_partition", "kafka_offset", "page_offset", "page_limit", "page_count",
                        F.posexplode(json_elements(F.col("data"), "players")).alias("idx", "e"))
    e = F.col("e")
    return rows.select("kafka_partition", "kafka_offset", F.col("idx").cast("int").alias("idx"),
                       "page_offset", "page_limit", "page_count",
                       _member(e, "$.id").alias("id"), _member(e, "$.fullName").alias("full_name"),
                       _member(e, "$.proTeamId").alias("pro_team_id"), _member(e, "$.position").alias("position"))


def espn_league_teams(decoded: DataFrame) -> DataFrame:
    """One row per team of each ESPN league team list, the team kept as opaque JSON."""
    lists = _of_kind(decoded, "espn", ["teams"])
    rows = lists.select("kafka_partition", "kafka_offset",
                        F.posexplode(json_elements(F.col("data"), "teams")).alias("idx", "e"))
    return rows.select("kafka_partition", "kafka_offset", F.col("idx").cast("int").alias("idx"),
                       F.to_json(F.col("e")).alias("team"))


def league_documents(decoded: DataFrame) -> DataFrame:
    """One row per ESPN, Sleeper or Yahoo league document with its known fields and the raw document."""
    docs = decoded.where(((F.col("source") == "espn") & (F.col("type") == "league_info"))
                         | ((F.col("source") == "sleeper") & (F.col("type") == "league"))
                         | ((F.col("source") == "yahoo") & (F.col("type") == "league_data")))
    v = _variant(F.col("data"))
    teams = F.try_variant_get(v, "$.teams", "array<variant>")
    return docs.select(
        "kafka_partition", "kafka_offset", "source", "message_ts",
        F.coalesce(F.col("league_id"), F.col("league_key"), _member(v, "$.league_id")).alias("league_id"),
        _typed_member(v, "$.name", "string", "^STRING$").alias("name"),
        _typed_member(v, "$.current_week", "int", "^(TINYINT|SMALLINT|INT|BIGINT)$").alias("current_week"),
        _typed_member(v, "$.start_week", "int", "^(TINYINT|SMALLINT|INT|BIGINT)$").alias("start_week"),
        _typed_member(v, "$.end_week", "int", "^(TINYINT|SMALLINT|INT|BIGINT)$").alias("end_week"),
        F.when(teams.isNotNull(), F.size(teams)).alias("team_count"),
        F.col("data").alias("document"))


def nfl_stat_documents(decoded: DataFrame) -> DataFrame:
    """One row per NFL season or weekly stats document; ``scope`` tells full-season documents from weekly ones."""
    docs = _of_kind(decoded, "nfl", ["player_stats"]).where(is_object(F.col("data")))
    season = F.get_json_object(F.col("data"), "$.season").try_cast("int")
    week = F.get_json_object(F.col("data"), "$.week").try_cast("int")
    return (docs.select("kafka_partition", "kafka_offset", "message_ts", season.alias("season"), week.alias("week"),
                        F.col("data").alias("document"))
            .withColumn("scope", F.when(F.col("week").isNull() | (F.col("week") == 0), F.lit("season"))
                        .otherwise(F.lit("week")))
            .select("kafka_partition", "kafka_offset", "message_ts", "season", "week", "scope", "document"))


def sleeper_player_map(decoded: DataFrame) -> DataFrame:
    """One row per entry of each Sleeper player map, keyed by the provider's player id."""
    maps = _of_kind(decoded, "sleeper", ["players"]).where(is_object(F.col("data")))
    rows = maps.select("kafka_partition", "kafka_offset",
                       F.explode(F.from_json(F.col("data"), "map<string,string>")).alias("source_id", "entry"))
    obj = is_object(F.col("entry"))

    def field(name: str) -> Column:
        return F.when(obj, F.get_json_object(F.col("entry"), f"$.{name}"))

    return rows.select("kafka_partition", "kafka_offset", "source_id", field("player_id").alias("player_id"),
                       field("full_name").alias("full_name"), field("position").alias("position"),
                       field("team").alias("team"))


def sleeper_player_keys(players: DataFrame) -> DataFrame:
    """``source_id -> player_id`` for Sleeper records, the smallest player_id when a provider id repeats."""
    return (players.where((F.col("source") == F.lit("sleeper")) & F.col("source_id").isNotNull())
            .groupBy("source_id").agg(F.min("player_id").alias("player_id")))


def injury_entries(decoded: DataFrame) -> DataFrame:
    """Non-empty entries of Sleeper injury maps with field defaults and report date; players not yet resolved."""
    maps = _of_kind(decoded, "sleeper", ["injuries"]).where(is_object(F.col("data")))
    rows = maps.select("topic", "kafka_partition", "kafka_offset", "message_ts",
                       F.explode(F.from_json(F.col("data"), "map<string,string>")).alias("source_id", "entry_text"))
    rows = rows.where(is_object(F.col("entry_text")) & (F.size(F.json_object_keys(F.col("entry_text"))) > 0))
    entry = F.from_json(F.col("entry_text"), "map<string,string>")
    return rows.withColumn("_e", entry).select(
        "topic", "kafka_partition", "kafka_offset", "message_ts", utc_date(F.col("message_ts")).alias("report_date"),
        "source_id",
        field_or_unknown(F.col("_e"), "injury_type").alias("injury_type"),
        field_or_unknown(F.col("_e"), "body_part").alias("body_part"),
        F.col("_e")["practice_status"].alias("practice_status"),
        field_or_unknown(F.col("_e"), "status").alias("game_status"),
        F.col("_e")["notes"].alias("notes"))


INJURY_ENTRY_COLUMNS = ["kafka_partition", "kafka_offset", "message_ts", "report_date", "source_id", "player_id",
                        "injury_type", "body_part", "practice_status", "game_status", "notes"]


def resolved_injury_entries(decoded: DataFrame, players: DataFrame) -> DataFrame:
    """``injury_entries`` with the warehouse player_id (null when unknown), topic kept."""
    return injury_entries(decoded).join(sleeper_player_keys(players), "source_id", "left")


def sleeper_injury_entries(decoded: DataFrame, players: DataFrame) -> DataFrame:
    """One report per non-empty injury map entry, resolved to the warehouse player (null when unknown)."""
    return resolved_injury_entries(decoded, players).select(*INJURY_ENTRY_COLUMNS)


def _stat_entries(elem: Column) -> Column:
    return F.try_variant_get(elem, "$.stats", "map<string,variant>")


def _stat_value(v: Column) -> Column:
    return F.when(F.schema_of_variant(v).rlike(NUMBER_TYPE), F.try_variant_get(v, "$", "double"))


SEASON_STAT_COLUMNS = ["kafka_partition", "kafka_offset", "idx", "player_name", "team", "season", "stat_type", "stat_name",
                       "stat_value"]


def pfr_season_stats(decoded: DataFrame) -> DataFrame:
    """Season passing, rushing and receiving tables in long form: one row per player record and stat."""
    return timed_season_stats(decoded).select(*SEASON_STAT_COLUMNS)


def timed_season_stats(decoded: DataFrame) -> DataFrame:
    """``pfr_season_stats`` with the time of each row's message."""
    tables = _of_kind(decoded, "pfr", ["passing", "rushing", "receiving"]).where(is_array(F.col("data")))
    elems = tables.select("kafka_partition", "kafka_offset", "message_ts", F.col("type").alias("_type"),
                          F.posexplode(F.try_variant_get(_variant(F.col("data")), "$", "array<variant>"))
                          .alias("idx", "e"))
    rows = elems.select("*", F.explode(_stat_entries(F.col("e"))).alias("stat_name", "_v"))
    return rows.select("kafka_partition", "kafka_offset", "message_ts", F.col("idx").cast("int").alias("idx"),
                       _member(F.col("e"), "$.player_name").alias("player_name"),
                       _member(F.col("e"), "$.team").alias("team"),
                       F.get_json_object(F.to_json(F.col("e")), "$.season").try_cast("int").alias("season"),
                       F.coalesce(_member(F.col("e"), "$.stat_type"), F.col("_type")).alias("stat_type"),
                       "stat_name", _stat_value(F.col("_v")).alias("stat_value"))


def pfr_gamelogs(decoded: DataFrame) -> DataFrame:
    """Player game logs in long form: one row per game week and stat."""
    logs = _of_kind(decoded, "pfr", ["gamelog"]).where(is_array(F.col("data")))
    elems = logs.select("kafka_partition", "kafka_offset", F.col("player_id").alias("_env_player"),
                        F.posexplode(F.try_variant_get(_variant(F.col("data")), "$", "array<variant>"))
                        .alias("idx", "e"))
    rows = elems.select("*", F.explode(_stat_entries(F.col("e"))).alias("stat_name", "_v"))
    e_text = F.to_json(F.col("e"))
    return rows.select("kafka_partition", "kafka_offset", F.col("idx").cast("int").alias("idx"),
                       F.coalesce(_member(F.col("e"), "$.player_id"), F.col("_env_player")).alias("player_id"),
                       F.get_json_object(e_text, "$.season").try_cast("int").alias("season"),
                       F.get_json_object(e_text, "$.week").try_cast("int").alias("week"),
                       _member(F.col("e"), "$.opponent").alias("opponent"),
                       "stat_name", _stat_value(F.col("_v")).alias("stat_value"))


# --- producer side, raw zone and volume -------------------------------------

def _json_value(col: Column) -> Column:
    """JSON text of a scalar column (quoted and escaped strings, bare numbers, ``null``)."""
    return F.regexp_extract(F.to_json(F.struct(col.alias("v")), {"ignoreNullFields": "false"}),
                            r'(?s)^\{"v":(.*)\}$', 1)


def encode_envelopes(messages: DataFrame) -> DataFrame:
    """Wrap decoded payloads of the known kinds into topic envelopes and pick each one's topic.

    The envelope carries source, type, the original timestamp text, data and
    exactly the extras the consumed message carried (a null week stays null).
    """
    env = _envelopes(distinct_messages(messages, CONSUMED_TOPICS))
    topic = kind_lookup(TOPIC_OF_KIND, F.col("source"), F.col("type"))
    keys = F.json_object_keys(F.col("value"))
    parts = [F.concat(F.lit('"source":'), _json_value(F.col("source"))),
             F.concat(F.lit('"type":'), _json_value(F.col("type"))),
             F.concat(F.lit('"timestamp":'), _json_value(F.col("timestamp_text"))),
             F.concat(F.lit('"data":'), F.coalesce(F.col("data"), F.lit("null")))]
    extra_cols = {"season": "season", "week": "week", "offset": "page_offset", "limit": "page_limit",
                  "count": "page_count", "player_id": "player_id", "league_id": "league_id",
                  "league_key": "league_key"}
    for member, column in extra_cols.items():
        parts.append(F.when(F.array_contains(keys, F.lit(member)),
                            F.concat(F.lit(f'"{member}":'), _json_value(F.col(column)))))
    value = F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))
    return (env.withColumn("_topic", topic).where(F.col("_topic").isNotNull())
            .select("kafka_partition", "kafka_offset", F.col("_topic").alias("topic"), value.alias("value")))


def land_raw_payloads(decoded: DataFrame, year: int = 2026, league: str = "0") -> DataFrame:
    """The raw-zone object of each payload: bucket, object key and the latest payload per key."""
    args = dict(source=F.col("source"), type_=F.col("type"), year=F.lit(year), league=F.lit(league),
                season=F.col("season"), week=F.col("week"), page_offset=F.col("page_offset"),
                page_limit=F.col("page_limit"), player_id=F.col("player_id"), league_id=F.col("league_id"),
                league_key=F.col("league_key"))
    rows = (decoded.where(F.col("data").isNotNull())
            .withColumn("bucket", F.concat(F.lit("raw-"), F.col("source"), F.lit("-data")))
            .withColumn("object_key", raw_object_key(**args))
            .where(F.col("object_key").isNotNull() & raw_key_fields_present(**args)))
    order = F.struct("message_ts", "kafka_partition", "kafka_offset", "topic")
    latest = rows.groupBy("bucket", "object_key").agg(F.max_by(F.struct("data", "message_ts"), order).alias("_w"))
    return latest.select("bucket", "object_key", F.col("_w.data").alias("payload"),
                         F.col("_w.message_ts").alias("message_ts"))


def feed_message_counts(messages: DataFrame) -> DataFrame:
    """Per topic and UTC day of broker time: messages, redeliveries, malformed messages and payload records."""
    per_message = (messages.groupBy(*MESSAGE_KEY)
                   .agg(F.count(F.lit(1)).alias("_copies"), F.any_value("value").alias("value"),
                        F.any_value("kafka_ts").alias("kafka_ts")))
    obj = is_object(F.col("value"))
    data = payload_text(F.col("value"), F.get_json_object(F.col("value"), "$.data"))
    records = F.when(obj, payload_size(data)).otherwise(F.lit(0))
    return (per_message.groupBy("topic", utc_date(F.col("kafka_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(F.col("_copies") - 1).alias("redeliveries"),
                 F.sum(F.when(obj, 0).otherwise(1)).cast("bigint").alias("malformed"),
                 F.sum(records).cast("bigint").alias("records")))


def approx_daily_injured_players(entries: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per report date: exact entry rows and an HLL estimate of the distinct known players."""
    known = entries.where(F.col("player_id").isNotNull())
    return known.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", lg_config_k)).alias("players"))


# --- routing, consumers and rejects -----------------------------------------

def route_player_stats(decoded: DataFrame) -> DataFrame:
    """Stats-topic messages with non-empty data, routed by kind and summarised; unknown kinds are dropped."""
    rows = (decoded.where(F.col("topic") == "player-stats")
            .withColumn("route", kind_lookup(STATS_ROUTES, F.col("source"), F.col("type")))
            .where(F.col("route").isNotNull() & (payload_size(F.col("data")) > 0)))
    v = _variant(F.col("data"))
    first = F.when((F.col("route") == "espn_players") & is_array(F.col("data")),
                   F.to_json(F.try_variant_get(v, "$[0]", "variant")))
    nfl = F.col("route") == "nfl_stats"
    return rows.select("kafka_partition", "kafka_offset", "source", "type", "message_ts", "route",
                       payload_size(F.col("data")).alias("record_count"), first.alias("first_player"),
                       F.when(nfl, F.get_json_object("data", "$.season").try_cast("int")).alias("nfl_season"),
                       F.when(nfl, F.get_json_object("data", "$.week").try_cast("int")).alias("nfl_week"))


def game_events(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Game events with their type, game and time; the payload stays JSON text."""
    rows = distinct_messages(messages, ["game-events"]) if dedupe else messages.where(F.col("topic") == "game-events")
    ev = F.from_json(F.col("value"), schemas.GAME_EVENT)
    return (rows.where(is_object(F.col("value"))).withColumn("_ev", ev)
            .select("kafka_partition", "kafka_offset", "kafka_ts", F.col("_ev.event_type").alias("event_type"),
                    F.col("_ev.game_id").alias("game_id"), iso_timestamp(F.col("_ev.timestamp")).alias("event_ts"),
                    F.col("_ev.data").alias("data")))


def fantasy_transactions(decoded: DataFrame) -> DataFrame:
    """League-topic messages with provider, kind, time and league."""
    rows = decoded.where(F.col("topic") == "fantasy-transactions")
    data_league = F.when(is_object(F.col("data")), F.get_json_object(F.col("data"), "$.league_id"))
    return rows.select("kafka_partition", "kafka_offset", "source", "type", "message_ts",
                       F.coalesce(F.col("league_id"), F.col("league_key"), data_league).alias("league_id"),
                       "data")


REJECT_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "reason", "source_id", "value"]


def _judged(messages: DataFrame) -> DataFrame:
    """Distinct messages with the ``reason`` why consumers must not load them, null for the others."""
    rows = distinct_messages(messages)
    env = F.from_json(F.col("value"), "source string, type string, data string")
    source, type_ = F.col("_env.source"), F.col("_env.type")
    data, nothing = F.col("_env.data"), r"^\s*(null|\[\s*\]|\{\s*\})\s*$"
    # Text such as "[]" looks empty without its quotes, so what looks empty is looked at again.
    empty = F.coalesce(data.rlike(nothing) & payload_text(F.col("value"), data).rlike(nothing), F.lit(True))
    payload_topic = F.col("topic").isin("player-stats", "player-injuries")
    known_stats = kind_lookup(STATS_ROUTES, source, type_).isNotNull()
    known_injury = (source == "sleeper") & (type_ == "injuries")
    reason = (F.when(~is_object(F.col("value")), F.lit("malformed"))
              .when(payload_topic & empty, F.lit("empty"))
              .when((F.col("topic") == "player-stats") & ~F.coalesce(known_stats, F.lit(False)), F.lit("unknown_route"))
              .when((F.col("topic") == "player-injuries") & ~F.coalesce(known_injury, F.lit(False)),
                    F.lit("unknown_route")))
    return rows.withColumn("_env", env).withColumn("reason", reason)


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages the consumers must not load: malformed, empty or of an unknown kind (first reason wins)."""
    return (_judged(messages).where(F.col("reason").isNotNull())
            .select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "reason",
                    F.lit(None).cast("string").alias("source_id"), "value"))


OUTCOME_COLUMNS = [*MESSAGE_KEY, "outcome", "entries_loaded", "entries_rejected"]


def message_outcomes(messages: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """What became of each distinct message: ``accepted`` or why not, and how many injury ``entries`` were loaded or not."""
    judged = _judged(messages).select(*MESSAGE_KEY, F.coalesce("reason", F.lit("accepted")).alias("outcome"))
    if entries is None:
        none = F.lit(0).cast("long")
        return judged.withColumns({"entries_loaded": none, "entries_rejected": none})
    counts = entries.groupBy(*MESSAGE_KEY).agg(F.count("player_id").alias("entries_loaded"),
                                               F.count_if(F.col("player_id").isNull()).alias("entries_rejected"))
    return judged.join(counts, MESSAGE_KEY, "left").fillna(0, ["entries_loaded", "entries_rejected"]).select(*OUTCOME_COLUMNS)


def unknown_player_rejects(messages: DataFrame, entries: DataFrame) -> DataFrame:
    """Injury entries whose provider id resolves to no warehouse player, with the raw message."""
    unknown = entries.where(F.col("player_id").isNull()).select("topic", "kafka_partition", "kafka_offset",
                                                                "source_id")
    raw = distinct_messages(messages, ["player-injuries"]).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", "value")
    return (unknown.join(raw, MESSAGE_KEY)
            .select("topic", "kafka_partition", "kafka_offset", "kafka_ts", F.lit("unknown_player").alias("reason"),
                    "source_id", "value"))


def game_event_summary(events: DataFrame) -> DataFrame:
    """Per game of the game-events topic: events by type, total events, and first and last event time.

    Events are counted per (game, type) first, then rolled up per game, so a
    game with a large share of the events is reduced map-side.
    """
    events = events.withColumn("event_type", F.coalesce("event_type", F.lit("unknown")))
    per_type = events.groupBy("game_id", "event_type").agg(
        F.count(F.lit(1)).alias("_n"), F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"))
    entry = F.struct(F.col("event_type").alias("k"), F.col("_n").alias("v"))
    return per_type.groupBy("game_id").agg(
        F.sum("_n").alias("events"),
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("events_by_type"),
        F.min("_first").alias("first_event_ts"), F.max("_last").alias("last_event_ts"))


# Hours between the collections of each feed that runs on a timetable.
TIMETABLE = {("sleeper", "injuries"): 1} | {kind: 24 for kind in [
    ("espn", "players"), ("nfl", "player_stats"), ("sleeper", "players"), ("sleeper", "league"), ("pfr", "passing"),
    ("pfr", "rushing"), ("pfr", "receiving"), ("pfr", "gamelog")]}


def feed_outages(messages: DataFrame) -> DataFrame:
    """Times when a feed stayed silent for two of its intervals or more, with the number of collections ``missed``.

    The last silence of a feed, still open, is measured up to the newest message of any. Times are first reduced to the
    first and last of each interval, so comparing neighbours takes one row per hour or day, not one per message.
    """
    newest = messages.agg(F.max(F.unix_micros("kafka_ts"))).first()[0]
    decoded = decode_envelopes(messages, dedupe=False).select("source", "type", F.unix_micros("message_ts").alias("at"))
    hours = kind_lookup({kind: str(hours) for kind, hours in TIMETABLE.items()}, F.col("source"), F.col("type"))
    slots = (decoded.withColumn("interval", hours.cast("long") * 3_600_000_000).where("interval is not null and at is not null")
             .groupBy("source", "type", "interval", F.floor(F.col("at") / F.col("interval")).alias("slot"))
             .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    following = F.lead("first").over(Window.partitionBy("source", "type").orderBy("slot"))
    gap = F.coalesce("next", F.lit(newest)) - F.col("last")
    return (slots.withColumn("next", following).where(gap >= 2 * F.col("interval"))
            .select("source", "type", F.timestamp_micros("last").alias("silent_from"), F.timestamp_micros("next").alias("silent_until"),
                    (F.floor(gap / F.col("interval")) - 1).alias("missed")))
