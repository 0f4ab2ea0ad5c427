"""Warehouse tables as append-only snapshot folders.

Plain Parquet has no MERGE, and a load must never overwrite a table it is
reading, so every load writes a new folder and nothing is deleted:

* dimension tables: ``<warehouse>/<table>/snapshot=<id>/``; the newest id is current
* fact tables: ``<warehouse>/<table>/snapshot=<id>/season=<s>/`` holding only the
  seasons that load changed; each season's newest snapshot is current. A
  snapshot holding every partition ends in ``.full``; readers start from the
  newest full snapshot, so ``compact`` bounds what a read has to list

Snapshot ids sort by the time they were written, so "newest" is the largest name. Old
snapshots stay readable for audit and rollback; removing them is an
operator's retention decision.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.sources.tables import path_exists


FULL = ".full"


def snapshot_id() -> str:
    """A new id that sorts after all earlier ones, by the time of writing and not by the date a load is for."""
    return f"t{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix``, in order (a metadata listing, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return sorted(name for name in found if name.startswith(prefix))


def _current_snapshots(spark: SparkSession, base: str) -> list[str]:
    """The newest full snapshot and those after it, oldest first.

    Snapshots without a ``_SUCCESS`` marker were cut short and don't count. Older ones aren't looked at, so a read costs
    the same however many there are.
    """
    current = []
    for name in reversed(_children(spark, base, "snapshot=")):
        if path_exists(spark, f"{base}/{name}/_SUCCESS"):
            current.insert(0, name)
            if name.endswith(FULL):
                break
    return current


def write_snapshot(df: DataFrame, warehouse: str, name: str, snap: str,
                   partition_by: list[str] | None = None, changed: DataFrame | None = None) -> str:
    """Write a new snapshot of table ``name``; with ``changed`` only those partitions are written."""
    full = not partition_by or changed is None
    path = f"{warehouse.rstrip('/')}/{name}/snapshot={snap}{FULL if full else ''}"
    rows = df
    if partition_by and changed is not None:
        values = changed.select(*[F.col(c).alias(f"_changed_{c}") for c in partition_by]).distinct()
        cond = [df[c].eqNullSafe(values[f"_changed_{c}"]) for c in partition_by]
        rows = df.join(values, cond, "left_semi")
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def has_snapshot(spark: SparkSession, warehouse: str, name: str) -> bool:
    return bool(_current_snapshots(spark, f"{warehouse.rstrip('/')}/{name}"))


def read_current(spark: SparkSession, warehouse: str, name: str, partition_col: str | None = None) -> DataFrame:
    """The current state of a snapshot table."""
    base = f"{warehouse.rstrip('/')}/{name}"
    snaps = _current_snapshots(spark, base)
    if not snaps:
        raise FileNotFoundError(f"no snapshot of {name} under {warehouse}")
    if partition_col is None:
        return spark.read.parquet(f"{base}/{snaps[-1]}")
    newest: dict[str, str] = {}
    held: dict[str, int] = {}
    for snap in snaps:
        parts = _children(spark, f"{base}/{snap}", f"{partition_col}=")
        held[snap] = len(parts)
        for part in parts:
            newest[part] = snap
    by_snap: dict[str, list[str]] = {}
    for part, snap in newest.items():
        by_snap.setdefault(snap, []).append(f"{base}/{snap}/{part}")
    # A snapshot whose partitions are all current is read from its root in one listing.
    frames = [spark.read.parquet(f"{base}/{snap}") if len(paths) == held[snap]
              else spark.read.option("basePath", f"{base}/{snap}").parquet(*paths)
              for snap, paths in sorted(by_snap.items())]
    if not frames:
        raise FileNotFoundError(f"no partition of {name} under {warehouse}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def compact(spark: SparkSession, warehouse: str, name: str, partition_col: str, snap: str) -> str:
    """Write the current state of a partitioned snapshot table as one full snapshot.

    Later reads list only this snapshot and the ones after it; earlier
    snapshots stay on storage until an operator's retention job removes them.
    """
    current = read_current(spark, warehouse, name, partition_col)
    spread = next(c for c in current.columns if c != partition_col)  # so that no task holds a whole partition
    return write_snapshot(current.repartition(partition_col, spread), warehouse, name, snap, [partition_col])
