"""The daily batch: unify provider records, then load the warehouse in dependency order.

Steps, each a Spark job over whole tables:

1. create every missing warehouse table as an empty snapshot
2. unify the providers' raw player records; write the unified snapshot and the
   position-count and multi-source result sets; count unreadable raw lines
3. players, 4. teams, 5. games, 6. player stats, 7. projections, 8. injuries:
   merge and write a new snapshot (facts: only the seasons that changed);
   rejected player records, games with unknown team codes and games with a
   null key part are written beside them

Each step reads the snapshot the previous step wrote, which cuts the lineage
between steps and lets a failed run restart from the last written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fieldhouse import schemas
from fieldhouse.plans import feeds, players, scoring, warehouse
from fieldhouse.plans.loads import WarehouseLoad
from fieldhouse.sources.raw_zone import raw_lines
from fieldhouse.sources.snapshots import has_snapshot, snapshot_id, write_snapshot
from fieldhouse.sources.tables import path_exists, read_processed, read_table, table_path


def create_missing_tables(spark: SparkSession, warehouse_root: str, snap: str, seed_root: str | None = None) -> list[str]:
    """Create each warehouse table that has no snapshot (and no copy in ``seed_root``) as an empty snapshot."""
    created = []
    for name, schema in schemas.WAREHOUSE.items():
        if has_snapshot(spark, warehouse_root, name):
            continue
        if seed_root is not None and path_exists(spark, table_path(seed_root, name)):
            continue
        write_snapshot(spark.createDataFrame([], schema), warehouse_root, name, snap,
                       schemas.PARTITION_COLUMNS.get(name))
        created.append(name)
    return created


def unify(load: WarehouseLoad, lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Write the unified player snapshot with its two result sets, and count the lines that hold no record."""
    unified = load.report("unify", "unified_players", players.unify_players(lines, as_of))
    load.report("results", "position_counts", players.position_counts(unified))
    load.report("results", "multi_source_players", players.multi_source_players(unified))
    load.steps.append(("unreadable_raw_lines", "raw_zone_lines", lines.where(players.unreadable_lines(lines)).count(), 0, 0, None))
    return unified


def load_players(load: WarehouseLoad, lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    load.report("players", "player_rejects", warehouse.incoming_players(lines)[1])
    return load.merge("players", lambda table: warehouse.upsert_players(table, lines, as_of))


def load_games(load: WarehouseLoad, feed: DataFrame, teams: DataFrame, as_of: dt.datetime) -> DataFrame:
    resolved = warehouse.resolve_game_teams(feed, teams)
    load.report("games", "unresolved_games", warehouse.unresolved_games(feed, teams))
    load.report("games", "game_rejects", warehouse.rejected_games(resolved))
    return load.merge("games", lambda table: warehouse.upsert_games(table, resolved, as_of))


def daily_warehouse_load(spark: SparkSession, inputs_root: str, warehouse_root: str, as_of: dt.datetime,
                         start_week: int = 10, season: int = 2025, raw_root: str | None = None) -> DataFrame:
    """Run the daily batch; returns one summary row per step with the rows written, inserted and updated.

    Player records come from the provider files under ``raw_root`` if it is given, else from the table of raw lines. The
    processed game feed may be missing.
    """
    created = snapshot_id()
    missing = create_missing_tables(spark, warehouse_root, created, inputs_root)
    load = WarehouseLoad(spark, warehouse_root, inputs_root, as_of)  # its snapshots replace the empty tables
    load.steps += [("create", name, 0, 0, 0, f"{warehouse_root}/{name}/snapshot={created}") for name in missing]
    lines = raw_lines(spark, raw_root) if raw_root else read_table(spark, inputs_root, "raw_zone_lines")
    games = read_processed(spark, table_path(inputs_root, "unified_games"), schemas.UNIFIED_GAMES)
    stat_lines, messages = (read_table(spark, inputs_root, name) for name in ("stat_lines", "feed_messages"))

    unify(load, lines, as_of)
    known_players = load_players(load, lines, as_of)
    teams = load.merge("teams", lambda table: warehouse.ensure_teams(table, games, as_of))
    load_games(load, games, teams, as_of)
    load.merge("player_stats", lambda table: warehouse.upsert_player_stats(table, stat_lines, as_of))
    built = scoring.build_projections(stat_lines, known_players, season, start_week)
    load.merge("projections", lambda table: warehouse.upsert_projections(table, built, as_of))
    reports = feeds.resolved_injury_entries(feeds.decode_envelopes(messages, ["player-injuries"]), known_players)
    load.merge("injuries", lambda table: warehouse.upsert_injuries(table, reports, as_of))
    return load.summary()
