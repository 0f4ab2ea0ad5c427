"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = ["players", "teams", "games", "unified_games", "player_stats", "projections", "injuries",
          "stat_lines", "raw_zone_lines", "feed_messages"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, json_columns: bool = False):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def spark_rows(df, json_cols=()):
    out = []
    for row in df.collect():
        vals = []
        for name, v in zip(df.columns, row):
            if name in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def duck_rows(con, sql: str, json_cols=()):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    out = []
    for row in rel.fetchall():
        vals = []
        for name, v in zip(cols, row):
            if name in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return cols, out


def _sort_key(row):
    return repr(tuple(round(v, 4) if isinstance(v, float) else v for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, expected, ordered: bool = False):
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert _close(g, e), (g, e)


def assert_same(df, con, sql: str, ordered: bool = False, json_cols=()):
    cols, expected = duck_rows(con, sql, json_cols)
    assert list(df.columns) == cols, (df.columns, cols)
    same_rows(spark_rows(df, json_cols), expected, ordered)
