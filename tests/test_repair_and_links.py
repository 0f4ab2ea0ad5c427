"""Merging repeated warehouse rows, and linking the records of one person."""

import datetime as dt
import unicodedata
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fieldhouse import jobs, schemas
from fieldhouse.functions.names import plain_name
from fieldhouse.operators.groups import linked_groups
from fieldhouse.plans import people, repair
from tests.test_warehouse import table


def repaired(spark, root):
    return {name: repair.repaired_table(spark, root, name) for name in repair.REPAIRS}


def test_repairing_twice_merges_nothing_more(spark, odd, tmp_path):
    first = jobs.repair_appended_loads(spark, odd, f"{tmp_path}/w")
    assert first.count() > 0
    tables = repaired(spark, f"{tmp_path}/w")
    assert repair.repair_appended_loads(spark, tables, f"{tmp_path}/again", "t1").count() == 0
    original = jobs.Tables(spark, odd)
    for name, how in repair.REPAIRS.items():
        gone = first.where(F.col("table_name") == name)
        id_col = tables[name].columns[0]
        assert tables[name].count() == getattr(original, name).count() - gone.count()
        assert tables[name].join(gone, F.col(id_col) == F.col("dropped_id")).count() == 0
        for column, parent in how.refers_to.items():
            merged = first.where(F.col("table_name") == parent)
            assert tables[name].join(merged, F.col(column) == F.col("dropped_id")).count() == 0, (name, column)


def test_the_oldest_row_stays_with_the_newest_values(spark, tmp_path):
    day, base = dt.date(2025, 9, 7), {name: [] for name in repair.REPAIRS}
    base["teams"] = [dict(team_id=2, team_name="A", abbreviation="AA"), dict(team_id=9, team_name="A again", abbreviation="AA"),
                     dict(team_id=3, team_name="none", abbreviation=""), dict(team_id=4, team_name="none", abbreviation="")]
    game = dict(away_team_id=3, game_date=day, season=2025, week=1)
    base["games"] = [dict(game_id=5, home_team_id=9, home_score=1, away_score=2, stadium="S", **game),
                     dict(game_id=6, home_team_id=2, home_score=3, away_score=None, stadium="T", **game)]
    base["players"] = [dict(player_id=i, source="espn", source_id="1", name=f"N{i}", age=i) for i in (10, 11, 12)]
    base["player_stats"] = [dict(stat_id=i, player_id=9 + i, game_id=4 + i, stat_type="sacks", season=2025, value=float(i), snap_count=i)
                            for i in (1, 2)]
    tables = {name: table(spark, schemas.WAREHOUSE[name], rows) if rows else spark.createDataFrame([], schemas.WAREHOUSE[name])
              for name, rows in base.items()}
    merged = {tuple(r) for r in repair.repair_appended_loads(spark, tables, str(tmp_path), "t1").collect()}
    assert merged == {("teams", 9, 2), ("games", 6, 5), ("players", 11, 10), ("players", 12, 10), ("player_stats", 2, 1)}
    game, player, stat = (repair.repaired_table(spark, str(tmp_path), name).collect() for name in ("games", "players", "player_stats"))
    assert [(g.game_id, g.home_team_id, g.home_score, g.away_score, g.stadium) for g in game] == [(5, 2, 3, None, "S")]
    assert [(p.player_id, p.name, p.age) for p in player] == [(10, "N12", 10)]
    assert [(s.stat_id, s.player_id, s.game_id, s.value, s.snap_count) for s in stat] == [(1, 10, 5, 2.0, 1)]


# --- people -----------------------------------------------------------------

def groups_of(nodes, links):
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {node: find(node) for node in nodes}


def test_long_chains_reach_their_smallest_node(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, 300), (300, 5), (9, 9)]
    found = {r.node: r.root for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups_of({n for link in links for n in link}, links)
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("name,form", [(" José  Vale Jr.", "jose vale"), ("JOSE VALE", "jose vale"), ("José Vale III", "jose vale"),
                                       ("Vale sr", "vale"), ("Jr.", "jr."), ("Ann II Jr", "ann ii"), ("Ivø", "ivø"), (" ", ""), (None, None)])
def test_names_compare_without_case_accents_padding_and_suffix(name, form):
    assert plain_name(name) == form


def people_by_hand(rows):
    """Every pair of records compared."""
    usable = [r for r in rows if r.source is not None and r.source_id is not None]
    links, named = [], defaultdict(list)
    for r in usable:
        key = (plain_name(r.name), (r.position or "").strip().upper())
        if all(key):
            named[key].append(r)
    for a, b in combinations(usable, 2):
        if (a.source, a.source_id) == (b.source, b.source_id):
            links.append((a.player_id, b.player_id))
    for group in named.values():
        if len({r.source for r in group}) == len({(r.source, r.source_id) for r in group}):
            links += [(group[0].player_id, r.player_id) for r in group]
    return groups_of([r.player_id for r in rows], links)


def test_people_match_comparing_all_records(spark, odd):
    players = jobs.Tables(spark, odd).players
    expected = people_by_hand(players.collect())
    assert {r.player_id: r.person_id for r in people.link_player_records(players).collect()} == expected
    assert len(set(expected.values())) < len(expected)


def test_case_accents_and_padding_of_names_do_not_matter(spark, odd):
    players = jobs.Tables(spark, odd).players
    rows = [r.asDict() | {"name": "  " + unicodedata.normalize("NFD", r.name).upper().replace(" ", "  ") + " "}
            for r in players.where("name not like '%ß%'").collect()]
    before, after = (people.link_player_records(df) for df in (players.where("name not like '%ß%'"), spark.createDataFrame(rows, players.schema)))
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0
