"""Every job that has a DuckDB statement returns the same rows as DuckDB over the same tables."""

import pytest

from fieldhouse import jobs
from fieldhouse.plans import duckdb_sql, duckdb_sql_names
from tests.compare import assert_same, duck

# Jobs whose row order is part of the result; for the others only the rows count.
ORDERED = {"player_trend", "position_weekly_average", "player_vs_position_trend", "player_directory",
           "injuries_by_status", "injuries_by_team", "top_projections", "top_performers",
           "season_top_performers"}

# Columns holding JSON text, compared as parsed JSON.
JSON_COLUMNS = {"decode_feed_envelopes": ("data",), "espn_league_teams": ("team",),
                "league_documents": ("document",), "nfl_stat_documents": ("document",),
                "land_raw_payloads": ("payload",), "encode_feed_envelopes": ("value",),
                "stream_player_stat_messages": ("first_player",), "stream_game_events": ("data",),
                "stream_fantasy_transactions": ("data",)}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", duckdb_sql_names())
def test_job_matches_its_duckdb_statement(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, con, duckdb_sql(name), ordered=name in ORDERED, json_cols=JSON_COLUMNS.get(name, ()))


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", duckdb_sql_names())
def test_job_matches_its_duckdb_statement_on_dirty_tables(spark, odd, odd_con, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, odd_con, duckdb_sql(name), ordered=name in ORDERED, json_cols=JSON_COLUMNS.get(name, ()))
