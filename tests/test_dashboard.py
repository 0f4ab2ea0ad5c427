"""The stored dashboard answers equal the reports run with the same filters."""

import math

import pytest

from fieldhouse import jobs
from fieldhouse.plans.dashboard import CHOICES
from fieldhouse.sources.snapshots import read_current


def comparable(rows):
    """Rows as sorted tuples; sums may differ in their last bits."""
    plain = [tuple(round(v, 6) if isinstance(v, float) and math.isfinite(v) else v for v in row) for row in rows]
    return sorted(plain, key=repr)


@pytest.fixture(scope="module", params=["tiny", "odd"])
def refreshed(request, spark, tmp_path_factory):
    root, warehouse = request.getfixturevalue(request.param), str(tmp_path_factory.mktemp("dashboard"))
    return root, warehouse, jobs.refresh_dashboard(spark, root, warehouse_root=warehouse).collect()


@pytest.mark.parametrize("report, choices", [
    ("top_performers", [dict(season=2025, week=5, position="All"), dict(season=2024, week=17, position="QB")]),
    ("top_projections", [dict(season=2025, week=5, position="All"), dict(season=2025, week=17, position="WR"), dict(season=2026, week=16, position="K")]),
    ("top_projections_by_position", [dict(season=2025, week=1)]),
    ("position_weekly_average", [dict(season=2025, position="WR")]),
    ("team_performance", [dict(season=2025)]),
    ("team_position_value", [dict(season=2026)]),
    ("player_trend", [dict(season=2025, player_id=7), dict(season=2025, player_id=-1)]),
    ("injury_report", [dict(position="All"), dict(position="TE")]),
    ("player_directory", [{}]), ("injuries_by_status", [{}]), ("injuries_by_position", [{}]), ("injuries_by_team", [{}]),
])
def test_stored_answers_equal_the_report(spark, refreshed, report, choices):
    root, warehouse, counts = refreshed
    held = {tuple(row)[:-1]: row.row_count for row in counts}
    assert len(held) == len(counts)
    answers = read_current(spark, warehouse, f"dashboard_{report}")
    for choice in choices:
        wanted = getattr(jobs, report)(spark, root, **choice)
        rows = answers
        for name, value in choice.items():
            rows = rows.where(rows[f"for_{name}"] == value)
        found = rows.select(wanted.columns).collect()
        assert comparable(found) == comparable(wanted.collect()), choice
        assert held.get((report, *[choice.get(c) for c in CHOICES]), 0) == len(found)


def test_a_second_run_replaces_the_first(spark, refreshed):
    root, warehouse, counts = refreshed
    again = jobs.refresh_dashboard(spark, root, warehouse_root=warehouse).collect()
    assert sorted(again, key=repr) == sorted(counts, key=repr)
    assert read_current(spark, warehouse, "dashboard_player_directory").count() == jobs.player_directory(spark, root).count()
