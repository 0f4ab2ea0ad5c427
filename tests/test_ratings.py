"""Team ratings against a dense least-squares solution, and their laws."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldhouse import jobs
from fieldhouse.plans.ratings import team_ratings

GAMES = "game_id long, season int, week int, game_date date, home_team_id long, away_team_id long, home_score int, away_score int"
TEAMS = "team_id long, abbreviation string"


def solve(games, teams):
    """Ratings by season and team from collected rows."""
    first = {}
    for team in teams:
        if team.team_id is not None and team.abbreviation is not None:
            first[team.abbreviation] = min(team.team_id, first.get(team.abbreviation, team.team_id))
    name = {}
    for team in teams:
        if team.team_id is not None and team.abbreviation is not None:
            name[team.team_id] = min(first[team.abbreviation], name.get(team.team_id, team.team_id))
    once = {}
    for g in sorted(games, key=lambda g: g.game_id or 0):
        if None in (g.season, g.home_team_id, g.away_team_id, g.home_score, g.away_score):
            continue
        home, away, margin = name.get(g.home_team_id, g.home_team_id), name.get(g.away_team_id, g.away_team_id), g.home_score - g.away_score
        if home != away:
            once[g.season, g.week, g.game_date, min(home, away), max(home, away)] = margin if home < away else -margin
    seasons = defaultdict(list)
    for (season, _, _, low, high), margin in once.items():
        seasons[season].append((low, high, margin))
    found = {}
    for season, rows in seasons.items():
        ids = sorted({team for row in rows for team in row[:2]})
        at = {team: i for i, team in enumerate(ids)}
        system, margins = np.zeros((len(ids), len(ids))), np.zeros(len(ids))
        for low, high, margin in rows:
            for own, other, sign in ((at[low], at[high], 1), (at[high], at[low], -1)):
                system[own, own] += 1
                system[own, other] -= 1
                margins[own] += sign * margin
        # The least solution has no share in the system's null space: it adds up to 0 in every linked group.
        ratings = np.linalg.lstsq(system, margins, rcond=1e-9)[0]
        found |= {(season, team): (system[i, i], margins[i] / system[i, i], ratings[i]) for team, i in at.items()}
    return found


def by_team(df):
    return {(r.season, r.team_id): (r.games, r.avg_margin, r.rating) for r in df.collect()}


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_ratings_equal_a_dense_solution(spark, folder, request):
    t = jobs.Tables(spark, request.getfixturevalue(folder))
    found, expected = by_team(jobs.team_ratings(spark, t.root)), solve(t.games.collect(), t.teams.collect())
    assert found.keys() == expected.keys() and found
    for key, row in expected.items():
        assert found[key] == pytest.approx(row, abs=1e-3)


def test_one_game_swapped_sides_and_copies(spark):
    teams = spark.createDataFrame([(1, "A"), (5, "A"), (2, "B"), (3, None)], TEAMS)
    rows = [(1, 2025, 1, None, 5, 2, 20, 14), (2, 2025, 1, None, 2, 1, 14, 20), (3, 2025, 2, None, 1, 5, 9, 0),
            (4, None, 1, None, 1, 2, 9, 0), (5, 2025, 1, None, 3, 4, 7, 7), (6, 2025, 1, None, 3, 2, None, 7)]
    games = spark.createDataFrame(rows, GAMES)
    expected = {(2025, 1): (1, 6, 3), (2025, 2): (1, -6, -3), (2025, 3): (1, 0, 0), (2025, 4): (1, 0, 0)}
    swapped = games.select("game_id", "season", "week", "game_date", F.col("away_team_id").alias("home_team_id"), F.col("home_team_id").alias("away_team_id"),
                           F.col("away_score").alias("home_score"), F.col("home_score").alias("away_score"))
    found = by_team(team_ratings(games, teams))
    assert found == by_team(team_ratings(swapped, teams)) and found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(row) for key, row in expected.items())
    assert team_ratings(games.where(F.lit(False)), teams).count() == 0
