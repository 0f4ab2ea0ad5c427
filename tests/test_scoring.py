import pytest

from fieldhouse import schemas
from fieldhouse.plans import scoring, warehouse

LINE = schemas.STAT_LINES


def lines(spark, rows):
    return spark.createDataFrame(rows, LINE)


def test_quarterback_worked_example(spark):
    # 250 passing yards, 1.5 passing TDs, 0.5 interceptions, 10 rushing yards; a rushing TD does not count.
    df = lines(spark, [(1, 1, 2025, 1, "QB", 250.0, 1.5, 0.5, 10.0, None, None, None, None),
                       (1, 2, 2025, 2, "QB", 250.0, 1.5, 0.5, 10.0, 1.0, None, None, None)])
    got = [r.fantasy_points for r in scoring.score_stat_lines(df).orderBy("game_id").collect()]
    assert got == pytest.approx([16.0, 16.0])


@pytest.mark.parametrize("fmt,expected", [("Standard", 10.5), ("Half PPR", 11.5), ("PPR", 12.5)])
def test_running_back_reception_weight(spark, fmt, expected):
    df = lines(spark, [(2, 1, 2025, 1, "RB", None, None, None, 60.0, 0.5, 2.0, 15.0, None)])
    assert scoring.score_stat_lines(df, fmt).first().fantasy_points == pytest.approx(expected)


def test_unscored_positions_give_null(spark):
    df = lines(spark, [(3, 1, 2025, 1, p, 100.0, 1.0, 0.0, 10.0, 0.0, 3.0, 30.0, 1.0) for p in ["K", "DEF", "qb"]]
               + [(4, 1, 2025, 1, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)])
    assert [r.fantasy_points for r in scoring.score_stat_lines(df).collect()] == [None] * 4


def test_unknown_scoring_format_is_rejected(spark):
    df = lines(spark, [(2, 1, 2025, 1, "RB", None, None, None, 60.0, 0.5, 2.0, 15.0, None)])
    with pytest.raises(ValueError):
        scoring.score_stat_lines(df, "Double PPR")


def _players(spark, rows):
    base = {f.name: None for f in schemas.PLAYERS.fields}
    return spark.createDataFrame([{**base, **r} for r in rows], schemas.PLAYERS)


def test_build_projections_rows_and_factors(spark):
    players = _players(spark, [dict(player_id=3, name="A", position="QB"), dict(player_id=4, name="B", position="WR"),
                               dict(player_id=5, name="C", position="K"), dict(player_id=6, name="D", position="wr")])
    df = lines(spark, [
        (3, 1, 2025, 1, "QB", 200.0, 2.0, 1.0, 10.0, None, None, None, None),
        (3, 1, 2025, 1, "QB", 200.0, 2.0, 1.0, 10.0, None, None, None, None),  # exact repeat counts once
        (3, 2, 2025, 2, "QB", 300.0, None, 1.0, 20.0, None, None, None, None),
        (3, 3, 2025, 10, "QB", 999.0, 9.0, 0.0, 0.0, None, None, None, None),  # not before the start week
        (4, 1, 2025, 1, "WR", None, None, None, None, None, 4.0, 50.0, 1.0),
        (5, 1, 2025, 1, "K", None, None, None, None, None, None, None, None),
        (6, 1, 2025, 1, "WR", None, None, None, None, None, 4.0, 50.0, 1.0),
    ])
    out = scoring.build_projections(df, players, 2025, 10, 3).collect()
    qb = [r for r in out if r.player_id == 3]
    assert len(qb) == 12 and len([r for r in out if r.player_id == 4]) == 9
    assert not [r for r in out if r.player_id in (5, 6)]
    # QB base: 250 passing yards, 1 TD, 1 interception, 15 rushing yards -> 10 + 4 - 2 + 1.5 = 13.5
    espn = {r.stat_category: r for r in qb if r.source == "espn" and r.week == 10}
    assert espn["passing_yards"].projected_value == pytest.approx(250.0)
    assert espn["passing_tds"].projected_points == pytest.approx(13.5)
    yahoo = [r for r in qb if r.source == "yahoo" and r.week == 12][0]
    assert yahoo.stat_category == "total" and yahoo.projected_value is None
    assert yahoo.projected_points == pytest.approx(13.5 * (0.9 + 0.1 * ((3 + 121) % 3)))
    assert {r.week for r in qb} == {10, 11, 12}


def test_long_stat_rows_weights(spark):
    df = lines(spark, [(1, 1, 2025, 1, "RB", 5.0, None, None, 60.0, 1.0, 2.0, 15.0, 1.0),
                       (2, 1, 2025, 1, None, None, None, None, 10.0, None, None, None, None)])
    got = {(r.player_id, r.stat_type): r.fantasy_points for r in warehouse.long_stat_rows(df).collect()}
    assert got[(1, "passing_yards")] == 0.0  # not scored for RB
    assert got[(1, "rushing_tds")] == pytest.approx(6.0)
    assert got[(1, "receptions")] == pytest.approx(1.0)
    assert got[(1, "receiving_tds")] == 0.0
    assert got[(2, "rushing_yards")] == 0.0  # null position scores 0
    assert len(got) == 7


def test_rescore_keeps_newest_repeat(spark):
    stats = spark.createDataFrame([
        (1, 9, 100, 3, 2025, "rushing_yards", 50.0, "RB", None, 5.0, None, None),
        (2, 9, 100, 3, 2025, "rushing_yards", 80.0, "RB", None, 8.0, None, None),  # newer repeat wins
        (3, 9, 100, 3, 2025, "receptions", 2.0, "RB", None, None, None, None),
        (4, 9, 100, 4, 2026, "fumbles", 1.0, "RB", None, -2.0, None, None),  # unknown stat, newest row
    ], schemas.PLAYER_STATS)
    players = _players(spark, [dict(player_id=9, name="R", position="RB")])
    row = scoring.rescore_player_games(stats, players).first()
    assert (row.season, row.week) == (2026, 4)
    assert row.stored_points == pytest.approx(6.0)
    assert row.rescored_points == pytest.approx(8.0 + 1.0)
