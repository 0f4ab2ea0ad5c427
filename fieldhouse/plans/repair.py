"""Repair of a warehouse whose earlier loads appended known rows again."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldhouse import schemas
from fieldhouse.sources.snapshots import read_current, write_snapshot


@dataclass
class Repeats:
    """How a table's repeated rows merge: equal ``keys``, ``latest`` columns from the newest row, the rest from the oldest."""

    keys: list[str]
    latest: list[str]
    refers_to: dict[str, str] = field(default_factory=dict)  # column -> table whose ids it holds


# In this order, references are repointed before the rows that hold them are compared.
REPAIRS = {
    "players": Repeats(["source", "source_id"], ["name", "position", "team"]),
    "teams": Repeats(["abbreviation"], []),
    "games": Repeats(["home_team_id", "away_team_id", "game_date", "season", "week"], ["home_score", "away_score"],
                     {"home_team_id": "teams", "away_team_id": "teams"}),
    "player_stats": Repeats(["player_id", "game_id", "stat_type"], ["value", "fantasy_points"],
                            {"player_id": "players", "game_id": "games"}),
    "projections": Repeats(["player_id", "season", "week", "source", "stat_category"], ["projected_points"],
                           {"player_id": "players"}),
    "injuries": Repeats(["player_id", "report_date"], ["practice_status", "game_status", "notes"], {"player_id": "players"}),
}


def repoint(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``rows`` with ids that were merged away (``dropped_id``) in ``column`` replaced by those that stay (``kept_id``)."""
    moves = merged.select(F.col("dropped_id").alias("_from"), F.col("kept_id").alias("_to"))
    return (rows.join(moves, F.col(column) == F.col("_from"), "left")
            .withColumn(column, F.coalesce("_to", column)).select(*rows.columns))


def _complete(rows: DataFrame, keys: list[str]) -> Column:
    """Whether a row has every part of its key; only such rows can be repeats."""
    texts = {f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)}
    present = F.lit(True)
    for key in keys:
        present = present & (F.col(key) != "" if key in texts else F.col(key).isNotNull())
    return F.coalesce(present, F.lit(False))


def merge_repeats(rows: DataFrame, id_col: str, how: Repeats) -> tuple[DataFrame, DataFrame]:
    """The table with repeated rows merged, and ``dropped_id, kept_id`` for each row that goes.

    The row with the smallest id stays and takes the ``latest`` columns from the one with the largest, nulls included.
    Only the keys that repeat are joined back, each as one row.
    """
    newest = F.max_by(F.struct(F.lit(True).alias("_"), *how.latest), id_col).alias("_newest")
    repeated = (rows.where(_complete(rows, how.keys)).groupBy(*how.keys)
                .agg(F.min(id_col).alias("_kept"), newest, F.count("*").alias("_rows")).where("_rows > 1").drop("_rows"))
    joined = rows.join(repeated, how.keys, "left")
    stays = F.col("_kept").isNull() | (F.col("_kept") == F.col(id_col))
    table = joined.where(stays).select(*[
        F.when(F.col("_kept").isNotNull(), F.col("_newest")[c]).otherwise(F.col(c)).alias(c) if c in how.latest else F.col(c)
        for c in rows.columns])
    dropped = joined.where(~stays).select(F.col(id_col).alias("dropped_id"), F.col("_kept").alias("kept_id"))
    return table, dropped


def repair_appended_loads(spark: SparkSession, tables: dict[str, DataFrame], warehouse_root: str, snap: str) -> DataFrame:
    """Write the six repaired tables as new snapshots; returns ``table_name, dropped_id, kept_id`` for each merged row.

    The tables read stay as they are. Running it on the repaired tables merges nothing.
    """
    merges: dict[str, DataFrame] = {}
    for name, how in REPAIRS.items():
        rows, id_col = tables[name], schemas.WAREHOUSE[name].fieldNames()[0]
        for column, parent in how.refers_to.items():
            rows = repoint(rows, column, merges[parent])
        table, dropped = merge_repeats(rows, id_col, how)
        report = dropped.select(F.lit(name).alias("table_name"), "dropped_id", "kept_id")
        merges[name] = spark.read.schema(report.schema).parquet(write_snapshot(report, warehouse_root, f"merged_{name}", snap))
        write_snapshot(table, warehouse_root, name, snap, schemas.PARTITION_COLUMNS.get(name))
    out, *others = merges.values()
    for other in others:
        out = out.unionByName(other)
    return out


def repaired_table(spark: SparkSession, warehouse_root: str, name: str) -> DataFrame:
    """The newest snapshot of a warehouse table in declared column order."""
    part = schemas.PARTITION_COLUMNS.get(name, [None])[0]
    return read_current(spark, warehouse_root, name, part).select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.WAREHOUSE[name].fields])
