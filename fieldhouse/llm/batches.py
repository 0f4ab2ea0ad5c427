"""Rows from Python generators as Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa

TYPES = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(),
         "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow schema of columns given as Spark takes them: ``name type, name type``."""
    return pa.schema([(name, TYPES[kind]) for name, kind in (column.split() for column in columns.split(","))])


def record_batches(rows: Iterable[tuple], columns: str, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of up to ``size``, with the types of ``columns`` even where all values are null."""
    rows, schema = iter(rows), arrow_schema(columns)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*part), schema.types)], schema=schema)
