"""Job entry points: each takes a session and a table folder, reads what it needs and returns a DataFrame.

Parameters other than the folder have the defaults the dashboards and the
daily batch use; pass them as keyword arguments to change them. Jobs that
write (snapshots, raw-zone objects, stream checkpoints) write under
``spark.checkpoint.dir`` unless given an explicit output folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fieldhouse import schemas
from fieldhouse.plans import (analytics, daily, dashboard, feeds, learned, people, players, ratings, reconcile, repair, reports,
                              scoring, warehouse)
from fieldhouse.plans.loads import WarehouseLoad
from fieldhouse.session import fresh_dir
from fieldhouse.sources import raw_zone
from fieldhouse.sources.snapshots import snapshot_id
from fieldhouse.sources.tables import read_table, stored
from fieldhouse.streaming import consumers
from fieldhouse.streaming.sinks import publish_envelopes, read_kafka_topic, read_message_files, start_epoch_sink


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).players``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        # Provider payloads may repeat a member; the last one counts, instead of the whole page being unreadable.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.root, name)
        setattr(self, name, df)
        return df


# Load time used when a job is not given one: 2026-09-01 04:00 UTC.
DEFAULT_AS_OF = dt.datetime(2026, 9, 1, 4, 0, 0, tzinfo=dt.timezone.utc)

# Session setting with the addresses of the message brokers. With it, stream jobs read live topics and envelopes are published.
BROKERS_CONF = "spark.fieldhouse.brokers"


def _load(spark: SparkSession, root: str, as_of: dt.datetime, warehouse_root: str | None) -> WarehouseLoad:
    """A load into ``warehouse_root``, by default a new folder under the work root, that starts from the tables in ``root``."""
    return WarehouseLoad(spark, warehouse_root or fresh_dir(spark, "warehouse"), root, as_of)


def _merged(load: WarehouseLoad, table: DataFrame) -> DataFrame:
    """``table``, once the load's counts are written beside it."""
    load.summary()
    return table


# --- reports ----------------------------------------------------------------

def top_performers(spark: SparkSession, root: str, season: int = 2025, week: int = 5,
                   position: str = "All") -> DataFrame:
    """Ten best (player name, position, team) groups of one week by summed stored points, with stat labels."""
    t = Tables(spark, root)
    return reports.top_performers(t.player_stats, t.players, t.teams, season, week, position)


def season_top_performers(spark: SparkSession, root: str, season: int = 2025, position: str = "All") -> DataFrame:
    """Ten best (player name, position, team) groups over a whole season, with stat labels."""
    t = Tables(spark, root)
    return reports.season_top_performers(t.player_stats, t.players, t.teams, season, position)


def player_trend(spark: SparkSession, root: str, player_id: int = 7, season: int = 2025) -> DataFrame:
    """One player's summed points and stat labels for each week of a season."""
    return reports.player_trend(Tables(spark, root).player_stats, player_id, season)


def position_weekly_average(spark: SparkSession, root: str, position: str = "WR", season: int = 2025) -> DataFrame:
    """Mean stored points per stat row of one position, week by week."""
    t = Tables(spark, root)
    return reports.position_weekly_average(t.player_stats, t.players, position, season)


def position_weekly_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean stored points per stat row and row count for every position, season and week."""
    t = Tables(spark, root)
    return reports.position_weekly_averages(t.player_stats, t.players)


def player_vs_position_trend(spark: SparkSession, root: str, player_id: int = 7, season: int = 2025) -> DataFrame:
    """A player's weekly points beside the weekly average of the player's position."""
    t = Tables(spark, root)
    return reports.player_vs_position_trend(t.player_stats, t.players, player_id, season)


def team_performance(spark: SparkSession, root: str, season: int = 2025) -> DataFrame:
    """Per team: mean points per skill-position stat row and distinct players in a season."""
    t = Tables(spark, root)
    return reports.team_performance(t.player_stats, t.players, t.teams, season)


def team_position_value(spark: SparkSession, root: str, season: int = 2025) -> DataFrame:
    """Per team and skill position: mean points per stat row and distinct players (heatmap data)."""
    t = Tables(spark, root)
    return reports.team_position_value(t.player_stats, t.players, t.teams, season)


def approx_team_player_counts(spark: SparkSession, root: str, season: int = 2025) -> DataFrame:
    """Team performance with the distinct player count estimated by a mergeable HLL sketch."""
    t = Tables(spark, root)
    return reports.approx_team_player_counts(t.player_stats, t.players, t.teams, season)


def player_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every player with the label used to pick one, by name."""
    return reports.player_directory(Tables(spark, root).players)


def find_player(spark: SparkSession, root: str, label: str | None = None) -> DataFrame:
    """Resolve a directory label; by default the label of the first directory entry."""
    t = Tables(spark, root)
    if label is None:
        first = reports.player_directory(t.players).select("label").first()
        label = first[0] if first else ""
    return reports.find_player(t.players, label)


def projection_listing(spark: SparkSession, root: str, season: int = 2025, week: int = 5,
                       position: str = "All") -> DataFrame:
    """Every projection row of the week after ``week``, best points first."""
    return reports.projection_listing(_next_week_projections(spark, root, season, week, position))


def _next_week_projections(spark: SparkSession, root: str, season: int, week: int, position: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.next_week_projections(t.projections, t.players, t.teams, season, week, position)


def projection_comparison(spark: SparkSession, root: str, season: int = 2025, week: int = 5,
                          position: str = "All", sources: list[str] | None = None) -> DataFrame:
    """Next week's projections pivoted to one mean per source, with their consensus."""
    return reports.projection_comparison(_next_week_projections(spark, root, season, week, position), sources)


def top_projections(spark: SparkSession, root: str, season: int = 2025, week: int = 5,
                    position: str = "All") -> DataFrame:
    """The fifteen best consensus projections, or the whole ranking of one position."""
    return reports.top_projections(projection_comparison(spark, root, season, week, position), position)


def top_projections_by_position(spark: SparkSession, root: str, season: int = 2025, week: int = 5) -> DataFrame:
    """The ten best consensus projections in each skill position."""
    return reports.top_projections_by_position(projection_comparison(spark, root, season, week))


def injury_report(spark: SparkSession, root: str, position: str = "All") -> DataFrame:
    """Open injury reports with player, team, statuses and notes, newest first."""
    t = Tables(spark, root)
    return reports.injury_report(t.injuries, t.players, t.teams, position)


def injuries_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Open injury reports per game status, in severity order."""
    t = Tables(spark, root)
    return reports.injuries_by_status(t.injuries, t.players)


def injuries_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Open injury reports per player position, most first."""
    t = Tables(spark, root)
    return reports.injuries_by_position(t.injuries, t.players)


def injuries_by_team(spark: SparkSession, root: str) -> DataFrame:
    """The ten team labels with the most open injury reports."""
    t = Tables(spark, root)
    return reports.injuries_by_team(t.injuries, t.players, t.teams)


def refresh_dashboard(spark: SparkSession, root: str, season: int = 2026, warehouse_root: str | None = None) -> DataFrame:
    """Store every report's rows for every filter choice as tables ``dashboard_<report>``; returns the rows held per choice.

    Each run writes new snapshots, which replace those of the run before for readers.
    """
    t, load = Tables(spark, root), _load(spark, root, DEFAULT_AS_OF, warehouse_root)
    answers = dashboard.dashboard_reports(t.player_stats, t.players, t.teams, t.projections, t.injuries, season)
    return dashboard.choice_counts({name: load.report("dashboard", f"dashboard_{name}", rows) for name, rows in answers.items()})


def team_weekly_points(spark: SparkSession, root: str) -> DataFrame:
    """Per team, season and week: summed points of its skill players and how many scored."""
    t = Tables(spark, root)
    return reports.team_weekly_points(t.player_stats, t.players, t.teams)


# --- feeds ------------------------------------------------------------------

def decode_feed_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Typed envelope columns of every distinct JSON-object message of the consumed topics."""
    return feeds.decode_envelopes(Tables(spark, root).feed_messages)


def _decoded(spark: SparkSession, root: str, source: str, *types: str) -> DataFrame:
    """Decoded messages of one provider's kinds; all others are left behind before copies are removed."""
    return feeds.decode_envelopes(feeds.messages_of(Tables(spark, root).feed_messages, source, types))


def feed_message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages the consumers must not load and injury entries of unknown players, with reasons."""
    t = Tables(spark, root)
    entries = feeds.resolved_injury_entries(_decoded(spark, root, "sleeper", "injuries"), t.players)
    return (feeds.message_rejects(t.feed_messages)
            .unionByName(feeds.unknown_player_rejects(t.feed_messages, entries)))


def espn_player_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed player of every ESPN player page."""
    return feeds.espn_player_pages(_decoded(spark, root, "espn", "players"))


def espn_league_teams(spark: SparkSession, root: str) -> DataFrame:
    """One row per team of every ESPN league team list, kept as JSON."""
    return feeds.espn_league_teams(_decoded(spark, root, "espn", "teams"))


def league_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per league document with its known fields and the raw document."""
    return feeds.league_documents(decode_feed_envelopes(spark, root))


def nfl_stat_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per NFL season or weekly stats document."""
    return feeds.nfl_stat_documents(_decoded(spark, root, "nfl", "player_stats"))


def sleeper_player_map(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of every Sleeper player map."""
    return feeds.sleeper_player_map(_decoded(spark, root, "sleeper", "players"))


def sleeper_injury_entries(spark: SparkSession, root: str) -> DataFrame:
    """One report per non-empty Sleeper injury entry, with defaults and the resolved player."""
    return feeds.sleeper_injury_entries(_decoded(spark, root, "sleeper", "injuries"), Tables(spark, root).players)


def pfr_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Season stat tables in long form: one row per player record and stat."""
    return feeds.pfr_season_stats(_decoded(spark, root, "pfr", "passing", "rushing", "receiving"))


def pfr_gamelogs(spark: SparkSession, root: str) -> DataFrame:
    """Player game logs in long form: one row per game week and stat."""
    return feeds.pfr_gamelogs(_decoded(spark, root, "pfr", "gamelog"))


def encode_feed_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Topic envelopes rebuilt from decoded payloads, each with its topic; published there if brokers are configured."""
    envelopes = feeds.encode_envelopes(Tables(spark, root).feed_messages)
    if brokers := spark.conf.get(BROKERS_CONF, None):
        publish_envelopes(envelopes, brokers)
    return envelopes


def land_raw_payloads(spark: SparkSession, root: str, year: int = 2026, league: str = "0",
                      raw_root: str | None = None) -> DataFrame:
    """Archive the latest payload of every raw-zone object under its bucket and key, and return what was archived.

    The archive is ``raw_root``, by default a new folder under the work root. An object landed there before is replaced.
    """
    archive = raw_root or fresh_dir(spark, "raw-zone")
    latest = stored(feeds.land_raw_payloads(decode_feed_envelopes(spark, root), year, league), "raw-zone")
    raw_zone.write_objects(latest, archive, snapshot_id())
    return latest


def feed_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages, redeliveries, malformed messages and payload records per topic and day."""
    return feeds.feed_message_counts(Tables(spark, root).feed_messages)


def game_event_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per game: events by type, total events, first and last event time."""
    return feeds.game_event_summary(feeds.game_events(Tables(spark, root).feed_messages))


def feed_outages(spark: SparkSession, root: str) -> DataFrame:
    """Times when a provider feed stayed silent longer than its collection timetable allows."""
    return feeds.feed_outages(Tables(spark, root).feed_messages)


def approx_daily_injured_players(spark: SparkSession, root: str) -> DataFrame:
    """Per report date: injury entries of known players and an HLL estimate of distinct players."""
    return feeds.approx_daily_injured_players(sleeper_injury_entries(spark, root))


# --- players ----------------------------------------------------------------

def _player_lines(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Raw player lines: those of the provider files under ``raw_root`` if it is given, else of the table of lines."""
    return raw_zone.raw_lines(spark, raw_root) if raw_root else Tables(spark, root).raw_zone_lines


def unify_player_feeds(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, raw_root: str | None = None,
                       warehouse_root: str | None = None) -> DataFrame:
    """Write and return the unified provider player records, with the position counts and multi-source players beside them."""
    load = _load(spark, root, as_of, warehouse_root)
    return _merged(load, daily.unify(load, _player_lines(spark, root, raw_root), as_of))


def _unified(spark: SparkSession, root: str) -> DataFrame:
    return players.unify_players(_player_lines(spark, root), DEFAULT_AS_OF)


def position_counts(spark: SparkSession, root: str) -> DataFrame:
    """Unified provider records per exact position value."""
    return players.position_counts(_unified(spark, root))


def multi_source_players(spark: SparkSession, root: str) -> DataFrame:
    """(name, position) groups reported by more than one provider, with every record's source."""
    return players.multi_source_players(_unified(spark, root))


def player_source_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Provider ids sharing each multi-provider (name, position)."""
    return players.player_source_crosswalk(_unified(spark, root))


def link_player_records(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every provider's player record."""
    return people.link_player_records(Tables(spark, root).players)


def ingest_landed_players(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, year: int = 2026, league: str = "0",
                          raw_root: str | None = None, warehouse_root: str | None = None) -> DataFrame:
    """From topic to warehouse: archive the provider payloads, read the player files back, unify them and merge them into players.

    Returns the unified records. Payloads that were archived in ``raw_root`` before and not replaced since count as well.
    """
    archive = raw_root or fresh_dir(spark, "raw-zone")
    land_raw_payloads(spark, root, year, league, archive)
    lines = stored(players.archived_lines(raw_zone.read_objects(spark, archive), as_of), "raw-zone")
    load = _load(spark, root, as_of, warehouse_root)
    unified = daily.unify(load, lines, as_of)
    daily.load_players(load, lines, as_of)
    return _merged(load, unified)


# --- warehouse loads --------------------------------------------------------
#
# Each writes the table as a new snapshot under ``warehouse_root``, rejected rows and counts beside it, and returns the table.

def upsert_players(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, raw_root: str | None = None,
                   warehouse_root: str | None = None) -> DataFrame:
    """The players table after merging the raw zone's provider records on (source, source_id)."""
    load = _load(spark, root, as_of, warehouse_root)
    return _merged(load, daily.load_players(load, _player_lines(spark, root, raw_root), as_of))


def ensure_teams(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, warehouse_root: str | None = None) -> DataFrame:
    """The teams table with a bare row for every unseen feed team code."""
    load, feed = _load(spark, root, as_of, warehouse_root), Tables(spark, root).unified_games
    return _merged(load, load.merge("teams", lambda table: warehouse.ensure_teams(table, feed, as_of)))


def resolve_game_teams(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Feed games with both team codes resolved to team keys; the others are written as ``unresolved_games``."""
    t, load = Tables(spark, root), _load(spark, root, DEFAULT_AS_OF, warehouse_root)
    load.report("games", "unresolved_games", warehouse.unresolved_games(t.unified_games, t.teams))
    return _merged(load, warehouse.resolve_game_teams(t.unified_games, t.teams))


def match_incoming_games(spark: SparkSession, root: str) -> DataFrame:
    """Resolved feed games' natural keys, flagged when the warehouse already holds the game."""
    t = Tables(spark, root)
    return warehouse.match_incoming_games(warehouse.resolve_game_teams(t.unified_games, t.teams), t.games)


def upsert_games(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, warehouse_root: str | None = None) -> DataFrame:
    """The games table after merging resolved feed games; known games take the scores."""
    t, load = Tables(spark, root), _load(spark, root, as_of, warehouse_root)
    return _merged(load, daily.load_games(load, t.unified_games, load.current("teams"), as_of))


def upsert_player_stats(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        warehouse_root: str | None = None) -> DataFrame:
    """The player_stats table after merging wide stat lines as long-form, scored rows."""
    load, lines = _load(spark, root, as_of, warehouse_root), Tables(spark, root).stat_lines
    return _merged(load, load.merge("player_stats", lambda table: warehouse.upsert_player_stats(table, lines, as_of)))


def upsert_projections(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, season: int = 2025,
                       start_week: int = 10, n: int = 3, scoring_format: str = "Half PPR",
                       warehouse_root: str | None = None) -> DataFrame:
    """The projections table after merging freshly built projections."""
    t, load = Tables(spark, root), _load(spark, root, as_of, warehouse_root)
    built = scoring.build_projections(t.stat_lines, t.players, season, start_week, n, scoring_format)
    return _merged(load, load.merge("projections", lambda table: warehouse.upsert_projections(table, built, as_of)))


def upsert_injuries(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, warehouse_root: str | None = None) -> DataFrame:
    """The injuries table after loading the feed's injury reports in message order."""
    t, load = Tables(spark, root), _load(spark, root, as_of, warehouse_root)
    reports = feeds.resolved_injury_entries(_decoded(spark, root, "sleeper", "injuries"), t.players)
    return _merged(load, load.merge("injuries", lambda table: warehouse.upsert_injuries(table, reports, as_of)))


def close_recovered_injuries(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             warehouse_root: str | None = None) -> DataFrame:
    """The injuries table with a return date for every open report whose player has played since."""
    t, load = Tables(spark, root), _load(spark, root, as_of, warehouse_root)
    return _merged(load, load.merge("injuries", lambda table: analytics.close_recovered_injuries(table, t.player_stats, t.games, as_of)))


def load_fantasy_leagues(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, warehouse_root: str | None = None) -> DataFrame:
    """The fantasy_leagues table after merging the league documents of the transactions topic."""
    load, documents = _load(spark, root, as_of, warehouse_root), league_documents(spark, root)
    load.report("fantasy_leagues", "league_rejects", warehouse.incoming_leagues(documents)[1])
    return _merged(load, load.merge("fantasy_leagues", lambda table: warehouse.upsert_leagues(table, documents, as_of)))


def repair_appended_loads(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Merge rows that earlier loads appended again, repoint references to them, and list each merged row with the one kept.

    The six repaired tables are written as new snapshots.
    """
    t = _load(spark, root, DEFAULT_AS_OF, warehouse_root)
    return repair.repair_appended_loads(spark, {name: t.current(name) for name in repair.REPAIRS}, t.warehouse_root, t.snap)


def warehouse_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking primary keys, foreign keys, required names or text lengths."""
    t = Tables(spark, root)
    names = ["players", "teams", "games", "player_stats", "projections", "injuries"]
    return warehouse.constraint_violations({n: getattr(t, n) for n in names})


# --- scoring ----------------------------------------------------------------

def score_stat_lines(spark: SparkSession, root: str, scoring_format: str = "Half PPR") -> DataFrame:
    """Every stat line with its fantasy points under ``scoring_format``."""
    return scoring.score_stat_lines(Tables(spark, root).stat_lines, scoring_format)


def rescore_player_games(spark: SparkSession, root: str, scoring_format: str = "Half PPR") -> DataFrame:
    """Per player-game: stored points beside points recomputed from stored stat values."""
    t = Tables(spark, root)
    return scoring.rescore_player_games(t.player_stats, t.players, scoring_format)


def build_projections(spark: SparkSession, root: str, season: int = 2025, start_week: int = 10, n: int = 3,
                      scoring_format: str = "Half PPR") -> DataFrame:
    """Projections for the weeks from ``start_week`` built from season-to-date stat lines."""
    t = Tables(spark, root)
    return scoring.build_projections(t.stat_lines, t.players, season, start_week, n, scoring_format)


def train_weekly_projections(spark: SparkSession, root: str, season: int = 2025, start_week: int = 10,
                             as_of: dt.datetime = DEFAULT_AS_OF, warehouse_root: str | None = None) -> DataFrame:
    """Learn from past weeks to project the next three; merge the result into projections as a source of its own.

    The errors over weeks already played are written as ``projection_errors``.
    """
    t, load = Tables(spark, root), _load(spark, root, as_of, warehouse_root)
    projected = load.report("learn", "learned_projections",
                            learned.train_weekly_projections(t.player_stats, t.players, season, start_week))
    load.report("learn", "projection_errors", learned.projection_errors(projected, t.player_stats))
    load.merge("projections", lambda table: warehouse.upsert_projections(table, learned.as_projections(projected), as_of))
    return _merged(load, projected)


# --- analytics --------------------------------------------------------------

def weekly_player_points(spark: SparkSession, root: str) -> DataFrame:
    """Per player, season and week: summed stored points, stat rows and games."""
    return analytics.weekly_player_points(Tables(spark, root).player_stats)


def weekly_position_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Each skill player's rank within position, season and week by weekly points."""
    t = Tables(spark, root)
    return analytics.weekly_position_ranks(t.player_stats, t.players)


def weekly_consensus_projections(spark: SparkSession, root: str) -> DataFrame:
    """Per player, season and week: each source's mean projection and the consensus."""
    return analytics.weekly_consensus_projections(Tables(spark, root).projections)


def projection_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Each source's weekly projection beside the points actually scored."""
    t = Tables(spark, root)
    return analytics.projection_vs_actual(t.projections, t.player_stats)


def projection_source_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per projection source: compared weeks, mean absolute error and bias."""
    return analytics.projection_source_accuracy(projection_vs_actual(spark, root))


def player_injury_history(spark: SparkSession, root: str) -> DataFrame:
    """Per injured player: reports, days, first and last dates, open reports, latest status."""
    t = Tables(spark, root)
    return analytics.player_injury_history(t.injuries, t.players)


def injured_player_projections(spark: SparkSession, root: str, season: int = 2025, week: int = 5) -> DataFrame:
    """Open-injury players' latest status beside next week's consensus projection."""
    t = Tables(spark, root)
    return analytics.injured_player_projections(t.injuries, t.projections, t.players, season, week)


def player_week_availability(spark: SparkSession, root: str) -> DataFrame:
    """Every player-week's consensus projection with the last injury status before kickoff."""
    t = Tables(spark, root)
    return analytics.player_week_availability(t.projections, t.players, t.teams, t.games, t.injuries)


def points_allowed_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Per season, team and skill position: the points that opposing players scored, in all and per game."""
    t = Tables(spark, root)
    return analytics.points_allowed_by_position(t.player_stats, t.players, t.games, t.teams)


def team_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per season and team: the mean scoring margin, and a rating that also counts how strong the opponents were."""
    t = Tables(spark, root)
    return ratings.team_ratings(t.games, t.teams)


def person_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per person and season, over all providers' records: games, points, projected points and injury days."""
    t = Tables(spark, root)
    linked = stored(people.link_player_records(t.players), "people")
    return analytics.person_season_summary(linked, t.players, t.player_stats, t.projections, t.injuries, t.games)


def reconcile_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """An independent provider's season totals beside the stored stats, with every difference named."""
    t = Tables(spark, root)
    provided = feeds.timed_season_stats(_decoded(spark, root, "pfr", "passing", "rushing", "receiving"))
    return reconcile.reconcile_season_stats(provided, stored(people.link_player_records(t.players), "people"), t.players, t.player_stats)


# --- daily batch ------------------------------------------------------------

def daily_warehouse_load(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         warehouse_root: str | None = None, raw_root: str | None = None) -> DataFrame:
    """Run the daily batch over the inputs in ``root``; the warehouse defaults to a new folder under the work root.

    With ``raw_root``, player records are read from the provider files landed there.
    """
    target = warehouse_root or fresh_dir(spark, "warehouse")
    return daily.daily_warehouse_load(spark, root, target, as_of, raw_root=raw_root)


# --- streams ----------------------------------------------------------------

def _topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """A topic as a stream: live if brokers are configured, else the messages landed in ``root``."""
    brokers = spark.conf.get(BROKERS_CONF, None)
    return read_kafka_topic(spark, brokers, topic) if brokers else read_message_files(spark, root)


def _stream_dirs(spark: SparkSession, name: str, state: str | None) -> tuple[str, str]:
    """Output and checkpoint folders of one consumer: those under ``state`` to resume there, else new ones."""
    base = f"{state.rstrip('/')}/{name}" if state else fresh_dir(spark, f"streams/{name}")
    return f"{base}/out", f"{base}/checkpoint"


def _appended(spark: SparkSession, root: str, name: str, topic: str, state: str | None) -> DataFrame:
    """Run an appending consumer to the end of the landed messages; its table, each message once."""
    out, checkpoint = _stream_dirs(spark, name, state)
    outputs, table = consumers.APPENDING[topic]
    query = start_epoch_sink(_topic(spark, root, topic), outputs, out, checkpoint, available_now=True)
    query.awaitTermination()
    schema = outputs(spark.createDataFrame([], schemas.FEED_MESSAGES))[table].schema
    return consumers.appended(spark, out, table, schema, ["kafka_partition", "kafka_offset"])


def stream_injury_upsert(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         state: str | None = None) -> DataFrame:
    """Consume the injury topic to the end of what has landed, then return the injuries table."""
    t = Tables(spark, root)
    out, checkpoint = _stream_dirs(spark, "injury_upsert", state)
    consumers.start_injury_stream(_topic(spark, root, "player-injuries"), t.players, out, checkpoint).awaitTermination()
    return consumers.injuries_after_stream(spark, t.injuries, out, as_of)


def stream_player_stat_messages(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Consume the stats topic; every routed message with its payload summary."""
    return _appended(spark, root, "player_stat_messages", "player-stats", state)


def stream_game_events(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Consume the game-events topic; every event with type, game and time."""
    return _appended(spark, root, "game_events", "game-events", state)


def stream_fantasy_transactions(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Consume the league topic; every league or team-list message with its league."""
    return _appended(spark, root, "fantasy_transactions", "fantasy-transactions", state)


def consume_feed_topics(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Run the four topic consumers as one application to the end of what has landed; what became of every message.

    ``state`` names a folder to resume in; the consumers' tables lie there, by topic.
    """
    base = state.rstrip("/") if state else fresh_dir(spark, "streams/consumers")
    consumers.await_consumers(consumers.start_consumers(lambda topic: _topic(spark, root, topic), Tables(spark, root).players, base))
    return consumers.consumed_messages(spark, base)
