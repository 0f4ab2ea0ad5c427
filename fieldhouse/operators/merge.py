"""Upsert onto Parquet tables without MERGE INTO.

A load reduces its input to one row per natural key and then runs two joins
on that key. A left join updates every matching target row (all of them when
the target repeats a key), picking values by a match flag rather than
``coalesce`` so that an incoming null overwrites. A left anti join finds the
keys the target lacks, and those get new surrogate ids. The result is the
whole new table, which the caller writes as a new snapshot.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldhouse.operators.keys import assign_ids, max_id
from fieldhouse.sources.tables import stored


@dataclass
class Upsert:
    """How incoming rows change a target table.

    ``scope`` names key columns by which the target is laid out (a season, a
    date). Target rows whose scope value no incoming row has cannot match, so
    they bypass the merge joins; scoping is exact because the scope columns are
    part of the key.
    """

    keys: list[str]
    id_col: str
    updates: list[str]
    schema: T.StructType
    scope: list[str] | None = None
    null_keys: bool = False  # keep incoming rows whose key has a null part; null then matches null

    def __post_init__(self) -> None:
        if self.scope and not set(self.scope) <= set(self.keys):
            raise ValueError("scope columns must be key columns")


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys``, with null equal to null: fields of structs compare that way."""
    renamed = right.select(F.struct(*keys).alias("_right"), *[c for c in right.columns if c not in keys])
    return left.join(renamed, F.struct(*[left[c] for c in keys]) == F.col("_right"), how).drop("_right")


def upsert(target: DataFrame, incoming: DataFrame, spec: Upsert, as_of: dt.datetime) -> DataFrame:
    """Apply ``incoming`` (one row per key, target column names) to ``target``; returns the new table.

    Matched target rows take ``spec.updates`` from the incoming row and
    ``updated_at = as_of``; other columns stay. Each unmatched key adds one
    row with a new id above all existing ids, the incoming values, and
    ``created_at = updated_at = as_of``. Unmatched target rows are unchanged.
    """
    stamp = F.lit(as_of).cast("timestamp")
    names = [f.name for f in spec.schema.fields]
    # The input feeds several joins; stored, it is computed once, and a lost executor re-reads it.
    incoming = stored(incoming if spec.null_keys else incoming.where(_all_present(spec.keys)), "merge")
    start = max_id(target, spec.id_col)
    untouched = None
    if spec.scope:
        touched = incoming.select(*spec.scope).distinct()
        untouched = _join(target, touched, spec.scope, "left_anti")
        target = _join(target, touched, spec.scope, "left_semi")
    hits = incoming.select(*spec.keys, *[F.col(c).alias(f"_in_{c}") for c in spec.updates],
                           F.lit(True).alias("_hit"))
    joined = _join(target, hits, spec.keys, "left")
    updated = []
    for f in spec.schema.fields:
        if f.name in spec.updates:
            updated.append(F.when(F.col("_hit"), F.col(f"_in_{f.name}")).otherwise(F.col(f.name)).alias(f.name))
        elif f.name == "updated_at":
            updated.append(F.when(F.col("_hit"), stamp).otherwise(F.col(f.name)).alias(f.name))
        else:
            updated.append(F.col(f.name))
    kept = joined.select(*updated)

    # Finding the new keys reads the target's key columns only; they are numbered from a stored table, so the
    # result reads the target once, or twice with a scope, which spares the untouched rows a shuffle.
    fresh = stored(_join(incoming, target.select(*spec.keys), spec.keys, "left_anti"), "merge")
    numbered = assign_ids(fresh, spec.keys, spec.id_col, start)
    inserted = numbered.select(*[
        (stamp if f.name in ("created_at", "updated_at")
         else F.col(f.name) if f.name in numbered.columns
         else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in spec.schema.fields])
    result = kept.unionByName(inserted).select(*names)
    return result if untouched is None else untouched.select(*names).unionByName(result)


def one_per_key(rows: DataFrame, keys: list[str], values: list[str], order: Column | None = None) -> DataFrame:
    """Collapse ``rows`` to one row per key: the values of the greatest ``order`` (all values by default)."""
    order = order if order is not None else F.struct(*values)
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values]))
