"""Warehouse loads: repeatable merges of processed data into the star schema.

Every load returns the whole new table; running it twice with the same
inputs and ``as_of`` changes nothing, because matched rows get the same
values again and no key is left unmatched after the first run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse import schemas
from fieldhouse.functions.scoring import STAT_COLUMNS, stat_points
from fieldhouse.operators.filters import valid_code
from fieldhouse.operators.joins import resolve_codes, unresolved_codes
from fieldhouse.operators.keys import assign_ids, max_id
from fieldhouse.operators.merge import Upsert, one_per_key, upsert
from fieldhouse.plans.players import provider_records, to_player_rows

GAME_KEY = ["home_team_id", "away_team_id", "game_date", "season", "week"]
MAX_NAME = 100


def _stamp(as_of: dt.datetime) -> Column:
    return F.lit(as_of).cast("timestamp")


# --- players ----------------------------------------------------------------

def incoming_players(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Provider records split into loadable rows and rejects (no provider id, no name, name over 100 chars)."""
    records = provider_records(lines)
    bad = (F.col("source_id").isNull() | F.col("name").isNull() | (F.length("name") > MAX_NAME))
    rejects = records.where(bad).withColumn(
        "reason", F.when(F.col("source_id").isNull(), F.lit("no_source_id"))
        .when(F.col("name").isNull(), F.lit("no_name")).otherwise(F.lit("name_too_long")))
    return records.where(~bad), rejects


def upsert_players(target: DataFrame, lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge provider records into players on (source, source_id); the latest landed line wins per key."""
    accepted, _ = incoming_players(lines)
    order = F.struct("landed_at", "object_key", "line_no", "entry")
    winners = one_per_key(accepted, ["source", "source_id"], ["name", "position", "team_id"], order)
    spec = Upsert(keys=["source", "source_id"], id_col="player_id", updates=["name", "position", "team"],
                  schema=schemas.PLAYERS)
    return upsert(target, to_player_rows(winners), spec, as_of)


# --- teams and games --------------------------------------------------------

def ensure_teams(teams: DataFrame, games_feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add a bare team row for every feed team code that no team carries yet."""
    codes = (games_feed.select(F.explode(F.array("home_team_id", "away_team_id")).alias("abbreviation"))
             .where(valid_code("abbreviation")).distinct())
    fresh = codes.join(teams.select("abbreviation").where(F.col("abbreviation").isNotNull()), "abbreviation",
                       "left_anti")
    numbered = assign_ids(fresh, ["abbreviation"], "team_id", max_id(teams, "team_id"))
    stamp = _stamp(as_of)
    added = numbered.select(*[
        (F.col("team_id") if f.name == "team_id"
         else F.col("abbreviation") if f.name in ("team_name", "abbreviation")
         else stamp if f.name in ("created_at", "updated_at")
         else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.TEAMS.fields])
    return teams.unionByName(added)


RESOLVED_GAME_COLUMNS = ["home_team_id", "away_team_id", "game_date", "week", "season", "stadium",
                         "weather_conditions", "home_score", "away_score"]


def resolve_game_teams(games_feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Feed games with both team codes resolved to team keys; games with an unknown code drop."""
    return (resolve_codes(games_feed, teams, ["home_team_id", "away_team_id"])
            .withColumnRenamed("weather", "weather_conditions").select(*RESOLVED_GAME_COLUMNS))


def unresolved_games(games_feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Feed games dropped by ``resolve_game_teams``, for the load report."""
    return unresolved_codes(games_feed, teams, ["home_team_id", "away_team_id"])


def match_incoming_games(resolved: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct natural keys of resolved games, flagged when the warehouse already has the game."""
    keys = resolved.select(*GAME_KEY).dropDuplicates(GAME_KEY)
    known = (games.where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
                         & F.col("game_date").isNotNull() & F.col("season").isNotNull() & F.col("week").isNotNull())
             .groupBy(*GAME_KEY).agg(F.min("game_id").alias("game_id")))
    return (keys.join(known, GAME_KEY, "left")
            .select(*GAME_KEY, F.col("game_id").isNotNull().alias("matched"), "game_id"))


def upsert_games(games: DataFrame, resolved: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge resolved feed games on their natural key; known games take only the two scores."""
    values = ["stadium", "weather_conditions", "home_score", "away_score"]
    incoming = one_per_key(resolved, GAME_KEY, values)
    spec = Upsert(keys=GAME_KEY, id_col="game_id", updates=["home_score", "away_score"], schema=schemas.GAMES)
    return upsert(games, incoming, spec, as_of)


def rejected_games(resolved: DataFrame) -> DataFrame:
    """Resolved feed games with a null key part; they can never match and are not loaded."""
    cond = F.lit(False)
    for c in GAME_KEY:
        cond = cond | F.col(c).isNull()
    return resolved.where(cond)


# --- stats and projections --------------------------------------------------

def long_stat_rows(stat_lines: DataFrame, scoring: str = "Half PPR") -> DataFrame:
    """Wide stat lines as long rows, one per non-null stat, scored with that stat's weight for the position."""
    pairs = F.array(*[F.struct(F.lit(c).alias("stat_type"), F.col(c).alias("value")) for c in STAT_COLUMNS])
    rows = stat_lines.select("player_id", "game_id", "season", "week", "position",
                             F.inline(pairs)).where(F.col("value").isNotNull())
    return rows.withColumn("fantasy_points", stat_points(F.col("position"), F.col("stat_type"), F.col("value"),
                                                         scoring))


def upsert_player_stats(target: DataFrame, stat_lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge wide stat lines into long-form player_stats on (player_id, game_id, stat_type)."""
    keys = ["player_id", "game_id", "stat_type"]
    incoming = one_per_key(long_stat_rows(stat_lines), keys, ["value", "fantasy_points", "week", "season",
                                                              "position"])
    incoming = incoming.withColumnRenamed("position", "position_played")
    # Only stat rows of the games the input touches can match; the rest bypass the merge joins.
    spec = Upsert(keys=keys, id_col="stat_id", updates=["value", "fantasy_points"], schema=schemas.PLAYER_STATS,
                  scope=["game_id"], null_keys=True)
    return upsert(target, incoming, spec, as_of)


def upsert_projections(target: DataFrame, projections: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge built projections on (player_id, season, week, source, stat_category); known rows take the points."""
    keys = ["player_id", "season", "week", "source", "stat_category"]
    incoming = one_per_key(projections, keys, ["projected_points", "projected_value"])
    spec = Upsert(keys=keys, id_col="projection_id", updates=["projected_points"], schema=schemas.PROJECTIONS,
                  scope=["season"])
    return upsert(target, incoming, spec, as_of)


# --- injuries ---------------------------------------------------------------

INJURY_ORDER = ["message_ts", "kafka_partition", "kafka_offset", "topic"]


def injury_outcomes(reports: DataFrame) -> DataFrame:
    """Per (player_id, report_date): the first report's and the last report's fields.

    Reports are ordered by message time (null first), partition, offset, so the
    outcome depends only on the set of reports, not on how they arrive.
    """
    order = F.struct(*INJURY_ORDER)
    fields = F.struct("injury_type", "body_part", "practice_status", "game_status", "notes")
    return (reports.where(F.col("player_id").isNotNull())
            .groupBy("player_id", "report_date")
            .agg(F.min_by(fields, order).alias("first"), F.max_by(fields, order).alias("last")))


def apply_injury_outcomes(target: DataFrame, outcomes: DataFrame, as_of: dt.datetime,
                          notes_from: str = "last") -> DataFrame:
    """Fold per-key outcomes into injuries.

    Existing rows of a key take practice and game status from the last report
    (and notes too when ``notes_from == 'last'``). A key without rows gets one
    new row: type and body part from the first report, statuses from the last,
    notes from ``notes_from``.
    """
    keys = ["player_id", "report_date"]
    update_cols = ["practice_status", "game_status"] + (["notes"] if notes_from == "last" else [])
    incoming = outcomes.select(
        *keys, F.col("first.injury_type").alias("injury_type"), F.col("first.body_part").alias("body_part"),
        F.col("last.practice_status").alias("practice_status"), F.col("last.game_status").alias("game_status"),
        F.col(f"{notes_from}.notes").alias("notes"))
    spec = Upsert(keys=keys, id_col="injury_id", updates=update_cols, schema=schemas.INJURIES, null_keys=True)
    return upsert(target, incoming, spec, as_of)


def upsert_injuries(target: DataFrame, reports: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Batch-load feed reports as successive loads: later reports overwrite statuses and notes."""
    return apply_injury_outcomes(target, injury_outcomes(reports), as_of, notes_from="last")


# --- leagues ----------------------------------------------------------------

def incoming_leagues(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """League documents split into loadable ones and rejects (no league id, no name, name over 100 characters)."""
    good = F.col("league_id").isNotNull() & F.col("name").isNotNull() & (F.length("name") <= MAX_NAME)
    good = F.coalesce(good, F.lit(False))
    return documents.where(good), documents.where(~good)


def upsert_leagues(target: DataFrame, documents: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge league documents into fantasy_leagues on (platform, source_id); the latest document of a league wins.

    The documents' fields for scoring, rosters and the draft aren't known, so those columns stay null.
    """
    accepted, _ = incoming_leagues(documents)
    rows = accepted.withColumns({"platform": F.col("source"), "source_id": F.col("league_id"), "teams_count": F.col("team_count")})
    keys, values = ["platform", "source_id"], ["name", "teams_count"]
    incoming = one_per_key(rows, keys, values, F.struct("message_ts", "kafka_partition", "kafka_offset"))
    return upsert(target, incoming, Upsert(keys=keys, id_col="league_id", updates=values, schema=schemas.FANTASY_LEAGUES), as_of)


# --- constraints ------------------------------------------------------------

FIRST_COLUMN = {"players": "player_id", "teams": "team_id", "games": "game_id", "player_stats": "stat_id",
                "projections": "projection_id", "injuries": "injury_id"}
FOREIGN_KEYS = [("games", "home_team_id", "teams"), ("games", "away_team_id", "teams"),
                ("player_stats", "player_id", "players"), ("projections", "player_id", "players"),
                ("injuries", "player_id", "players"), ("player_stats", "game_id", "games")]
REQUIRED = [("players", "name"), ("teams", "team_name")]
VIOLATION_COLUMNS = ["table_name", "check_kind", "column_name", "row_key", "bad_value"]


def _violation(df: DataFrame, table: str, kind: str, column: str, row_key: Column, bad: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(kind).alias("check_kind"),
                     F.lit(column).alias("column_name"), row_key.cast("bigint").alias("row_key"),
                     bad.cast("string").alias("bad_value"))


def _row_checks(df: DataFrame, table: str) -> DataFrame:
    """Required-name and text-length violations of one table in a single scan."""
    key = FIRST_COLUMN[table]
    checks = []
    for name, column in REQUIRED:
        if name == table:
            checks.append(F.when(F.col(column).isNull(), F.struct(
                F.lit("not_null").alias("check_kind"), F.lit(column).alias("column_name"),
                F.lit(None).cast("string").alias("bad_value"))))
    for column, limit in schemas.TEXT_LIMITS.get(table, {}).items():
        checks.append(F.when(F.length(column) > limit, F.struct(
            F.lit("length").alias("check_kind"), F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("bad_value"))))
    found = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return (df.select(F.col(key).cast("bigint").alias("row_key"), found.alias("_v"))
            .where(F.size("_v") > 0)
            .select(F.lit(table).alias("table_name"), F.inline("_v"), "row_key")
            .select(*VIOLATION_COLUMNS))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking declared primary keys, foreign keys, required names and text lengths; one row per violation.

    Each table is scanned once for its row-level checks (required names and
    text lengths), once for its key counts, and once per foreign key it holds.
    """
    parts = []
    for name, key in FIRST_COLUMN.items():
        df = tables[name]
        dupes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col(key).isNull() | (F.col("_n") > 1))
        parts.append(_violation(dupes, name, "primary_key", key, F.col(key), F.lit(None)))
        parts.append(_row_checks(df, name))
    for name, column, parent in FOREIGN_KEYS:
        child = tables[name].where(F.col(column).isNotNull()).select(FIRST_COLUMN[name], column)
        parent_keys = tables[parent].select(F.col(FIRST_COLUMN[parent]).alias(column)).where(F.col(column).isNotNull())
        orphans = child.join(parent_keys, column, "left_anti")
        parts.append(_violation(orphans, name, "foreign_key", column, F.col(FIRST_COLUMN[name]), F.col(column)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
