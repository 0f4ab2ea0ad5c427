"""Feed-specific expressions: raw-zone object keys, injury fields, calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topic of each known (source, type) message kind.
TOPIC_OF_KIND = {
    ("espn", "players"): "player-stats",
    ("nfl", "player_stats"): "player-stats",
    ("sleeper", "players"): "player-stats",
    ("pfr", "passing"): "player-stats",
    ("pfr", "rushing"): "player-stats",
    ("pfr", "receiving"): "player-stats",
    ("pfr", "gamelog"): "player-stats",
    ("sleeper", "injuries"): "player-injuries",
    ("espn", "league_info"): "fantasy-transactions",
    ("espn", "teams"): "fantasy-transactions",
    ("sleeper", "league"): "fantasy-transactions",
    ("yahoo", "league_data"): "fantasy-transactions",
}

# Route of each stats-topic kind to its unpacking job.
STATS_ROUTES = {
    ("espn", "players"): "espn_players",
    ("nfl", "player_stats"): "nfl_stats",
    ("sleeper", "players"): "sleeper_players",
    ("pfr", "passing"): "pfr_stats",
    ("pfr", "rushing"): "pfr_stats",
    ("pfr", "receiving"): "pfr_stats",
    ("pfr", "gamelog"): "pfr_stats",
}

# Injury game statuses in order of severity.
SEVERITY = ["Out", "Doubtful", "Questionable", "Probable"]


def kind_lookup(mapping: dict, source: Column, type_: Column) -> Column:
    """Look up (source, type) in ``mapping``; null for other pairs."""
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for (src, typ), value in mapping.items():
        expr = expr.when((source == F.lit(src)) & (type_ == F.lit(typ)), F.lit(value))
    return expr


def raw_object_key(source: Column, type_: Column, year: Column, league: Column, season: Column,
                   week: Column, page_offset: Column, page_limit: Column, player_id: Column,
                   league_id: Column, league_key: Column) -> Column:
    """Raw-zone object key of a message kind; null when the kind is not archived or a needed field is null.

    Keys: espn players ``players/{year}/batch_{offset}_{limit}.json``, espn league
    ``league/{league}/{year}/info.json`` and ``.../teams.json``, nfl
    ``stats/{season}/week_{week}.json`` or ``stats/{season}/full_season.json``,
    sleeper ``players/all_players.json``, ``injuries/latest.json`` and
    ``leagues/{league_id}/info.json``, yahoo ``league/{league_key}/info.json``,
    pfr ``stats/{season}/{type}.json`` and ``players/{player_id}/gamelog_{season}.json``.
    """
    def fmt(pattern: str, *cols: Column) -> Column:
        return F.format_string(pattern, *[c.cast("string") for c in cols])

    def kind(src: str, typ: str) -> Column:
        return (source == F.lit(src)) & (type_ == F.lit(typ))

    full_season = week.isNull() | (week == 0)
    return (
        F.when(kind("espn", "players"), fmt("players/%s/batch_%s_%s.json", year, page_offset, page_limit))
        .when(kind("espn", "league_info"), fmt("league/%s/%s/info.json", league, year))
        .when(kind("espn", "teams"), fmt("league/%s/%s/teams.json", league, year))
        .when(kind("nfl", "player_stats") & full_season, fmt("stats/%s/full_season.json", season))
        .when(kind("nfl", "player_stats"), fmt("stats/%s/week_%s.json", season, week))
        .when(kind("sleeper", "players"), F.lit("players/all_players.json"))
        .when(kind("sleeper", "injuries"), F.lit("injuries/latest.json"))
        .when(kind("sleeper", "league"), fmt("leagues/%s/info.json", league_id))
        .when(kind("yahoo", "league_data"), fmt("league/%s/info.json", league_key))
        .when((source == F.lit("pfr")) & type_.isin("passing", "rushing", "receiving"),
              fmt("stats/%s/%s.json", season, type_))
        .when(kind("pfr", "gamelog"), fmt("players/%s/gamelog_%s.json", player_id, season))
    )


def raw_key_fields_present(source: Column, type_: Column, year: Column, league: Column, season: Column,
                           week: Column, page_offset: Column, page_limit: Column, player_id: Column,
                           league_id: Column, league_key: Column) -> Column:
    """True when every envelope field that the kind's object key needs is non-null."""
    def kind(src: str, typ: str) -> Column:
        return (source == F.lit(src)) & (type_ == F.lit(typ))

    def present(*cols: Column) -> Column:
        cond = F.lit(True)
        for c in cols:
            cond = cond & c.isNotNull()
        return cond

    return (
        F.when(kind("espn", "players"), present(year, page_offset, page_limit))
        .when(kind("espn", "league_info") | kind("espn", "teams"), present(league, year))
        .when(kind("nfl", "player_stats"), present(season))
        .when(kind("sleeper", "league"), present(league_id))
        .when(kind("yahoo", "league_data"), present(league_key))
        .when((source == F.lit("pfr")) & type_.isin("passing", "rushing", "receiving"), present(season))
        .when(kind("pfr", "gamelog"), present(player_id, season))
        .otherwise(F.lit(True))
    )


def field_or_unknown(entry: Column, field: str) -> Column:
    """A field of an injury entry map: 'Unknown' when the key is missing, an explicit null stays null."""
    return F.when(F.map_contains_key(entry, F.lit(field)), entry[field]).otherwise(F.lit("Unknown"))


def injury_note(injury_type: Column, body_part: Column) -> Column:
    """'Player reported <type> in <part> during practice.' with both values lower-cased."""
    return F.concat(F.lit("Player reported "), F.lower(injury_type), F.lit(" in "), F.lower(body_part),
                    F.lit(" during practice."))


def upcoming_week(week: int, last_week: int = 17) -> int:
    """The week after ``week``, capped at the last regular-season week."""
    return min(week + 1, last_week)


def recent_seasons(as_of: Column) -> Column:
    """The year of ``as_of`` and the two before it, as an array of ints."""
    return F.sequence(F.year(as_of) - 2, F.year(as_of))


def severity_rank(status: Column) -> Column:
    """1-based position of a game status in the severity order; 0 for other values."""
    return F.array_position(F.array(*[F.lit(s) for s in SEVERITY]), status)
