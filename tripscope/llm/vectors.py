"""Shared parts of exact joins on vectors: usable rows, pivots, and cells that tasks stream through."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.links import sorted_slices

MOST_PIVOTS = 1024
_CHUNK = 2048


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has components, none of them null, NaN or infinite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def lengths(rows: DataFrame, vector: str) -> list[int]:
    """The lengths that vectors have; only vectors of one length can be compared."""
    return sorted(row[0] for row in rows.select(F.size(vector)).distinct().collect())


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors as the rows of a double matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def pivots(rows: DataFrame, vector: str) -> np.ndarray:
    """Different vectors drawn by their hash; their number grows with the root of the rows', up to a bound."""
    total = rows.count()
    number = min(MOST_PIVOTS, math.ceil(math.sqrt(total) / 16))
    drawn = rows.select(F.xxhash64(F.lit(3), vector).alias("draw"), vector)
    some = drawn.where(F.pmod(F.xxhash64("draw"), F.lit(1 << 30)) < math.ceil(16 * number / max(total, 1) * (1 << 30)))
    found = some.union(drawn.orderBy("draw").limit(1)).dropDuplicates(["draw"]).orderBy("draw").limit(number).collect()
    return np.array([row[vector] for row in found], np.float64)


def cell_visits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.RecordBatch | None]]:
    """Each cell's own rows, and with them, slice by slice, the rows that visit it.

    Batches are sorted by ``cell`` and ``visits``, so the own rows come first and stay
    in memory while any number of visitors passes. The first slice of each cell is None.
    """
    cell, own, held = None, [], None
    for key, part in sorted_slices(batches, "cell"):
        if key != cell:
            if own:
                yield pa.Table.from_batches(own), None
            cell, own, held = key, [], None
        local = int(np.searchsorted(part.column("visits").to_numpy(zero_copy_only=False).astype(np.int8), 1))
        if local:
            own.append(part.slice(0, local))
        if local < part.num_rows and (own or held is not None):
            if own:
                held, own = pa.Table.from_batches(own), []
                yield held, None
            for start in range(local, part.num_rows, _CHUNK):
                yield held, part.slice(start, _CHUNK)
    if own:
        yield pa.Table.from_batches(own), None
