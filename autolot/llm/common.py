"""Helpers shared by the corpus operators: staged tables and text as byte arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from autolot.session import job_dir

SLICE_BYTES = 1 << 20


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it from there.

    Later steps start from the files: they neither repeat the work before them
    nor lose it with an executor.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column as (bytes, offsets): text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``.
    Null reads as empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, "u1"), np.zeros(1, "i8")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, "i8")[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, "u1") if data is not None else np.empty(0, "u1")
    return raw[ends[0]:ends[-1]], ends - ends[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each, so that work arrays stay small
    whatever the batch holds; a longer text gets a range of its own."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), rows)
        yield start, stop
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
