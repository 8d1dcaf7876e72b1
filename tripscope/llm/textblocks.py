"""Texts of an Arrow batch as flat numpy arrays: bytes, words and hashes.

Spark hands each task its documents in Arrow batches. These helpers view the
texts of a batch as one byte array with document offsets, so a task works on
all of them with a few array operations instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
TO_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240131).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           target: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``target`` bytes of text, or one longer document."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // target
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offset at which each begins (and the last ends); null is empty."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, at - at[0]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true bytes that don't cross documents: starts, ends, and how many begin before each offset."""
    n = len(inside)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:] = ~inside[:-1]
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes wherever they stand.

    Spans are in order and don't overlap, so those of a very long text are hashed in parts.
    """
    global _powers
    n = len(data)
    if n > 4 * BLOCK_BYTES and len(starts) > 1:
        middle = int(np.clip(np.searchsorted(starts, (starts[0] + ends[-1]) // 2), 1, len(starts) - 1))
        return np.concatenate([span_hashes(data[s[0]:e[-1]], s - s[0], e - s[0])
                               for s, e in ((starts[:middle], ends[:middle]), (starts[middle:], ends[middle:]))])
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES * 2)
        _powers = tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, b, np.uint64))])
                        for b in (_BASE, pow(_BASE, -1, 2**64)))
    up, down = _powers
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased (A-Z) words of all documents in order, and the first word of each document."""
    starts, ends, first = spans(~IS_SPACE[data], offsets)
    return span_hashes(TO_LOWER[data], starts, ends), first


def owners(first: np.ndarray) -> np.ndarray:
    """The document of each item, given the first item of each document."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
