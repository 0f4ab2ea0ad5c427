"""Plan properties: no Python UDFs, filters reach the Parquet scan, no window without a partition key."""

import contextlib
import io

import pytest

from fieldhouse import jobs

CHEAP = ["top_performers", "season_top_performers", "player_trend", "position_weekly_average",
         "position_weekly_averages", "player_vs_position_trend", "team_performance", "team_position_value",
         "approx_team_player_counts", "player_directory", "projection_listing", "projection_comparison",
         "top_projections", "top_projections_by_position", "injury_report", "injuries_by_status",
         "injuries_by_position", "injuries_by_team", "weekly_player_points", "weekly_position_ranks",
         "weekly_consensus_projections", "projection_vs_actual", "player_injury_history",
         "injured_player_projections", "score_stat_lines", "rescore_player_games", "build_projections",
         "unify_player_feeds", "multi_source_players", "decode_feed_envelopes", "feed_message_rejects",
         "espn_player_pages", "sleeper_injury_entries", "pfr_season_stats", "encode_feed_envelopes",
         "land_raw_payloads", "feed_message_counts", "team_weekly_points", "game_event_summary",
         "warehouse_constraint_violations", "resolve_game_teams", "match_incoming_games"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue()


@pytest.mark.parametrize("name", CHEAP)
def test_no_python_and_no_global_window(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    physical = text[text.index("== Physical Plan =="):]
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert marker not in physical, marker
    for line in physical.splitlines():
        if line.strip().startswith(("Window ", "+- Window ", ":- Window ")) or " Window [" in line:
            assert "], [" in line and not line.rstrip().endswith("[], [")
            assert ", [], [" not in line, line


@pytest.mark.parametrize("name,pushed", [("top_performers", "EqualTo(season,2025), EqualTo(week,5)"),
                                         ("team_performance", "EqualTo(season,2025)"),
                                         ("projection_listing", "EqualTo(week,6)")])
def test_period_filters_reach_the_scan(spark, sf001, name, pushed):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert any(pushed in line and "PushedFilters" in line for line in text.splitlines())


def test_report_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.team_performance(spark, sf001))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "player_stats" in line]
    assert scans and all("stat_type" not in line and "created_at" not in line for line in scans)


def test_projection_pivot_has_no_sorted_input(spark, sf001):
    text = plan_text(jobs.projection_comparison(spark, sf001))
    assert "projected_points DESC" not in text and "Sort [" not in text.split("== Physical Plan ==")[0]
