"""Joins between facts and dimensions.

No join here forces a broadcast of a table whose size grows with the data:
``teams`` and ``players`` grow with the league, so their joins are plain
equi-joins and AQE turns them into broadcast joins at run time when the
measured side is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
Only results whose row count is fixed by a parameter (a top-k list) are
broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.functions.labels import team_label


def team_names(teams: DataFrame) -> DataFrame:
    """One row per abbreviation: ``abbreviation, team_key, team_name`` of its smallest team_id."""
    return (teams.where(F.col("abbreviation").isNotNull())
            .groupBy("abbreviation")
            .agg(F.min("team_id").alias("team_key"),
                 F.min_by("team_name", "team_id").alias("team_name")))


def with_team_label(df: DataFrame, teams: DataFrame, code_col: str = "team", out_col: str = "team") -> DataFrame:
    """Replace the raw team code with its team's name, keeping the code when it resolves to no team."""
    names = team_names(teams).select(F.col("abbreviation").alias("_abbr"), F.col("team_name").alias("_team_name"))
    joined = df.join(names, df[code_col] == names["_abbr"], "left")
    return (joined.withColumn(out_col, team_label(F.col("_team_name"), F.col(code_col)))
            .drop("_abbr", "_team_name"))


def player_dimension(players: DataFrame, teams: DataFrame | None = None) -> DataFrame:
    """``player_id, player_name, position, team`` with the team label when ``teams`` is given."""
    dim = players.select("player_id", F.col("name").alias("player_name"), "position", "team")
    return dim if teams is None else with_team_label(dim, teams)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null; the result keeps the left key columns."""
    r = right.select([F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in keys]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in keys])


def resolve_codes(df: DataFrame, teams: DataFrame, code_cols: list[str]) -> DataFrame:
    """Replace each code column by the smallest team_id carrying that abbreviation; rows with an unknown code drop."""
    keys = team_names(teams).select("abbreviation", "team_key")
    out = df
    for col in code_cols:
        k = keys.select(F.col("abbreviation").alias(f"_abbr_{col}"), F.col("team_key").alias(f"_key_{col}"))
        out = (out.join(k, out[col] == k[f"_abbr_{col}"], "inner")
               .withColumn(col, F.col(f"_key_{col}")).drop(f"_abbr_{col}", f"_key_{col}"))
    return out


def unresolved_codes(df: DataFrame, teams: DataFrame, code_cols: list[str]) -> DataFrame:
    """Rows of ``df`` with at least one code that no team carries (null and empty codes included)."""
    known = team_names(teams).select("abbreviation")
    flagged = df
    for col in code_cols:
        k = known.select(F.col("abbreviation").alias(f"_hit_{col}"))
        flagged = flagged.join(k, flagged[col] == k[f"_hit_{col}"], "left")
    cond = F.lit(False)
    for col in code_cols:
        cond = cond | F.col(f"_hit_{col}").isNull()
    return flagged.where(cond).drop(*[f"_hit_{c}" for c in code_cols])
