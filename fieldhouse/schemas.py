"""Declared schemas of the warehouse, the processed zone and the feeds.

Keys are widened to BIGINT, 8-byte floats are DOUBLE and every warehouse
table ends with ``created_at`` / ``updated_at`` timestamps (UTC).
``VARCHAR(n)`` limits are kept in ``TEXT_LIMITS`` and checked by the
constraint job rather than by the storage format.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
    "date": T.DateType(), "timestamp": T.TimestampType(), "boolean": T.BooleanType(),
}


def _schema(columns: str) -> T.StructType:
    """Build a schema from 'name type, name type, ...' with flat types only (usable before a session exists)."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_STAMPS = "created_at timestamp, updated_at timestamp"

PLAYERS = _schema(
    "player_id bigint, source string, source_id string, name string, position string, team string, "
    "age int, experience int, birth_date date, college string, height double, weight double, "
    "draft_date date, draft_round int, draft_position int, " + _STAMPS)

TEAMS = _schema(
    "team_id bigint, team_name string, abbreviation string, conference string, division string, "
    "head_coach string, offensive_coordinator string, defensive_coordinator string, " + _STAMPS)

GAMES = _schema(
    "game_id bigint, home_team_id bigint, away_team_id bigint, game_date date, week int, season int, "
    "stadium string, weather_conditions string, home_score int, away_score int, " + _STAMPS)

PLAYER_STATS = _schema(
    "stat_id bigint, player_id bigint, game_id bigint, week int, season int, stat_type string, "
    "value double, position_played string, snap_count int, fantasy_points double, " + _STAMPS)

PROJECTIONS = _schema(
    "projection_id bigint, player_id bigint, week int, season int, source string, "
    "projected_points double, stat_category string, projected_value double, " + _STAMPS)

INJURIES = _schema(
    "injury_id bigint, player_id bigint, report_date date, injury_type string, body_part string, "
    "practice_status string, game_status string, notes string, return_date date, " + _STAMPS)

FANTASY_LEAGUES = _schema(
    "league_id bigint, platform string, source_id string, name string, teams_count int, scoring_format string, "
    "roster_settings string, draft_date date, " + _STAMPS)

FANTASY_TEAMS = _schema(
    "fantasy_team_id bigint, league_id bigint, team_name string, owner_name string, current_rank int, "
    "points_for double, points_against double, wins int, losses int, ties int, " + _STAMPS)

FANTASY_ROSTERS = _schema(
    "roster_id bigint, fantasy_team_id bigint, player_id bigint, acquisition_date date, "
    "acquisition_type string, starting boolean, roster_position string, " + _STAMPS)

# The nine warehouse tables, in creation order.
WAREHOUSE = {
    "players": PLAYERS,
    "teams": TEAMS,
    "games": GAMES,
    "player_stats": PLAYER_STATS,
    "fantasy_leagues": FANTASY_LEAGUES,
    "fantasy_teams": FANTASY_TEAMS,
    "fantasy_rosters": FANTASY_ROSTERS,
    "projections": PROJECTIONS,
    "injuries": INJURIES,
}

# Fact tables are laid out by season so loads rewrite and reports read only
# the seasons they touch.
PARTITION_COLUMNS = {"player_stats": ["season"], "projections": ["season"]}

UNIFIED_PLAYERS = _schema(
    "source_id string, name string, position string, team_id string, source string, processed_at timestamp")

UNIFIED_GAMES = _schema(
    "home_team_id string, away_team_id string, game_date date, week int, season int, stadium string, "
    "weather string, home_score int, away_score int")

STAT_LINES = _schema(
    "player_id bigint, game_id bigint, season int, week int, position string, passing_yards double, "
    "passing_tds double, interceptions double, rushing_yards double, rushing_tds double, "
    "receptions double, receiving_yards double, receiving_tds double")

RAW_ZONE_LINES = _schema(
    "bucket string, object_key string, line_no int, body string, landed_at timestamp")

FEED_MESSAGES = _schema(
    "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string")

# Provider record layouts read from the raw zone. ESPN's proTeamId is read as
# text because it arrives both as a number and as quoted digits.
ESPN_PLAYER = _schema("id string, fullName string, proTeamId string, position string")
NFL_PLAYER = _schema("id string, name string, position string, teamId string")
SLEEPER_PLAYER = _schema("player_id string, full_name string, position string, team string")

# Topic envelope; ``data`` stays JSON text until a job routes it.
ENVELOPE = _schema(
    "source string, type string, timestamp string, data string, season int, week int, "
    "offset int, limit int, count int, player_id string, league_id string, league_key string")

GAME_EVENT = _schema("event_type string, game_id string, timestamp string, data string")

# Declared VARCHAR lengths, by table and column.
TEXT_LIMITS = {
    "players": {"name": 100, "position": 10, "team": 50, "college": 100},
    "teams": {"team_name": 100, "abbreviation": 10, "conference": 10, "division": 20,
              "head_coach": 100, "offensive_coordinator": 100, "defensive_coordinator": 100},
    "games": {"stadium": 100, "weather_conditions": 100},
    "player_stats": {"stat_type": 50, "position_played": 10},
    "projections": {"source": 50, "stat_category": 50},
    "injuries": {"injury_type": 100, "body_part": 50, "practice_status": 50, "game_status": 50},
}
