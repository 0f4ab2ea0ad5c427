"""Reports on persons against plain loops over the dirty tables."""

from collections import defaultdict

import pytest

from fieldhouse import jobs
from fieldhouse.functions.names import plain_name
from fieldhouse.plans import feeds, people, reconcile


def test_summary_matches_plain_loops(spark, odd):
    t = jobs.Tables(spark, odd)
    person = {r.player_id: r.person_id for r in people.link_player_records(t.players).collect()}
    who = {r.player_id: r for r in t.players.collect()}
    stats, means, days, seasons = defaultdict(dict), defaultdict(lambda: defaultdict(lambda: defaultdict(list))), defaultdict(set), defaultdict(list)
    for r in t.player_stats.orderBy("stat_id").collect():
        if r.player_id in person and r.season is not None:
            stats[person[r.player_id], r.season][r.game_id, r.stat_type] = r.fantasy_points
    for r in t.projections.collect():
        if r.player_id in person and r.season is not None:
            weeks = means[person[r.player_id], r.season]
            if None not in (r.week, r.source, r.projected_points):
                weeks[r.week][r.source].append(r.projected_points)
    for r in t.injuries.collect():
        if r.player_id in person and r.report_date:
            days[person[r.player_id]].add(r.report_date)
    for r in t.games.collect():
        if r.game_date:
            seasons[r.season].append(r.game_date)
    mean = lambda values: sum(values) / len(values)
    found = {(r.person_id, r.season): r for r in jobs.person_season_summary(spark, odd).collect()}
    assert found.keys() == stats.keys() | means.keys()
    for (who_id, season), row in found.items():
        rows = stats.get((who_id, season), {})
        points = [p for p in rows.values() if p is not None]
        weekly = [mean([mean(v) for v in sources.values()]) for sources in means.get((who_id, season), {}).values()]
        span = seasons.get(season)
        assert (row.name, row.position) == (who[who_id].name, who[who_id].position)
        assert row.games == len({game for game, _ in rows if game is not None})
        assert row.fantasy_points == (pytest.approx(sum(points), abs=1e-6) if points else None)
        assert row.projected_points == (pytest.approx(sum(weekly)) if weekly else None)
        assert row.injury_days == (sum(min(span) <= day <= max(span) for day in days[who_id]) if span else 0)


def test_reconciliation_matches_plain_loops(spark, odd):
    t = jobs.Tables(spark, odd)
    person = {r.player_id: r.person_id for r in people.link_player_records(t.players).collect()}
    named, rows, latest = defaultdict(set), defaultdict(dict), {}
    for r in t.players.collect():
        named[plain_name(r.name), r.team].add(person[r.player_id])
    for r in t.player_stats.orderBy("stat_id").collect():
        if r.player_id in person:
            rows[person[r.player_id], r.season, r.stat_type][r.game_id or f"row {r.stat_id}"] = r.value
    provided = feeds.timed_season_stats(feeds.decode_envelopes(t.feed_messages)).collect()
    for r in sorted(provided, key=lambda r: (r.message_ts is not None, r.message_ts and r.message_ts.timestamp(), r.kafka_partition, r.kafka_offset, r.idx)):
        stat = reconcile.STAT_TYPES.get((r.stat_type, r.stat_name))
        if stat and None not in (r.season, r.player_name, r.team, r.stat_value):
            latest[r.season, plain_name(r.player_name), r.team, stat] = r.stat_value
    found = {tuple(r[:4]): tuple(r[4:]) for r in jobs.reconcile_season_stats(spark, odd).collect()}
    assert found.keys() == latest.keys() and len({status for *_, status in found.values()}) > 2
    for (season, name, team, stat), (who, provider, stored, status) in found.items():
        persons = named.get((name, team), set())
        only = next(iter(persons)) if len(persons) == 1 else None
        values = [v for v in rows.get((only, season, stat), {}).values() if v is not None] if only else []
        total = sum(values) if values else None
        assert (who, provider, stored) == (only, latest[season, name, team, stat], pytest.approx(total) if values else None)
        assert status == ("unknown_player" if not persons else "ambiguous_player" if not only else "missing" if total is None
                          else "equal" if abs(total - provider) < 0.001 else "different")
