"""What every warehouse load does around its merge: read the current table, write a snapshot, report and count."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse import schemas
from fieldhouse.operators.keys import max_id
from fieldhouse.sources.snapshots import has_snapshot, read_current, snapshot_id, write_snapshot
from fieldhouse.sources.tables import path_exists, read_table, table_path

SUMMARY_SCHEMA = "step string, table_name string, rows bigint, inserted bigint, updated bigint, path string"


class WarehouseLoad:
    """One run of loads into the warehouse at ``warehouse_root``.

    Tables without a snapshot there start from the copy in ``seed_root``, else empty. Counts are taken from the files
    written, so they hold for whatever an execution plan skipped or repeated.
    """

    def __init__(self, spark: SparkSession, warehouse_root: str, seed_root: str, as_of: dt.datetime):
        self.spark, self.warehouse_root, self.seed_root = spark, warehouse_root, seed_root
        self.stamp = F.lit(as_of).cast("timestamp")
        self.snap = snapshot_id()
        self.steps: list[tuple] = []

    def current(self, name: str) -> DataFrame:
        """The table's newest state, in declared column order and types."""
        if has_snapshot(self.spark, self.warehouse_root, name):
            part = schemas.PARTITION_COLUMNS.get(name, [None])[0]
            df = read_current(self.spark, self.warehouse_root, name, part)
            return df.select([F.col(f.name).cast(f.dataType) for f in schemas.WAREHOUSE[name].fields])
        if path_exists(self.spark, table_path(self.seed_root, name)):
            return read_table(self.spark, self.seed_root, name)
        return self.spark.createDataFrame([], schemas.WAREHOUSE[name])

    def merge(self, name: str, merged: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Write ``merged(current table)`` as a new snapshot and return the table.

        Of a partitioned table, only the partitions holding rows that the merge stamped are written, whatever the input
        named. A merge that stamped none writes nothing.
        """
        before = self.current(name)
        id_col, start = before.columns[0], max_id(before, before.columns[0])
        after, part = merged(before), schemas.PARTITION_COLUMNS.get(name)
        changed = None
        if has_snapshot(self.spark, self.warehouse_root, name):
            touched = after.where(F.col("updated_at") == self.stamp)
            if part:  # a table has few partitions, one per season
                values = touched.select(*part).distinct()
                changed = self.spark.createDataFrame(values.collect(), values.schema)
            if (changed if part else touched).isEmpty():
                self.steps.append((name, name, 0, 0, 0, None))
                return before
        path = write_snapshot(after, self.warehouse_root, name, self.snap, part, changed)
        new = F.col(id_col) > start
        count = lambda rows: F.coalesce(F.sum(rows.cast("long")), F.lit(0))
        counts = self.spark.read.schema(after.schema).parquet(path).agg(
            F.count("*"), count(new), count(~new & (F.col("updated_at") == self.stamp))).first()
        self.steps.append((name, name, *counts, path))
        return self.current(name)

    def report(self, step: str, name: str, rows: DataFrame) -> DataFrame:
        """Write a result or the rejected rows of a step; returns them as written."""
        path = write_snapshot(rows, self.warehouse_root, name, self.snap)
        written = self.spark.read.schema(rows.schema).parquet(path)
        self.steps.append((step, name, written.count(), 0, 0, path))
        return written

    def summary(self) -> DataFrame:
        """A row per step with the rows written, inserted and updated; also kept in the warehouse as ``load_summary``."""
        steps = self.spark.createDataFrame(self.steps, SUMMARY_SCHEMA)
        write_snapshot(steps, self.warehouse_root, "load_summary", self.snap)
        return steps
