"""Vectorised splitting and hashing of texts held in Arrow columns.

Texts are handled as UTF-8 bytes in numpy, a few megabytes at a time, so a
Python worker never builds a string per word.  A *run* is a stretch of bytes
``data[start:end]``; runs never cross the end of their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
SLICE_ROWS = 1 << 16
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1

#: The blank bytes that separate words: space and the control characters tab to carriage return.
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of splitmix64)."""
    v = values.astype(np.uint64)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, _BLOCK)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into (first row, row offsets, bytes).

    A slice holds at most ``SLICE_ROWS`` whole texts, of at most ``max_bytes``
    together, or one longer text.  Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, "right")) - 1)
        stop = min(stop, row + SLICE_ROWS)
        yield row, ends[row:stop + 1] - ends[row], data[ends[row]:ends[stop]]
        row = stop


def with_text(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``docs`` as a struct ``row`` of the columns to keep, and the text unless it is
    one of them: no text travels to a Python worker twice."""
    return docs.select(F.struct(*keep).alias("row"), *([] if "text" in keep else ["text"]))


def text_column(batch: pa.RecordBatch) -> pa.Array:
    """The texts of a batch made by ``with_text``."""
    return batch.column(1) if batch.num_columns > 1 else batch.column(0).field("text")


def word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every maximal run of non-blank bytes: starts, ends, and for each text
    (and one past the last) the index of its first run."""
    inside = ~BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
              fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each run; ``fold_case`` ignores the case of A-Z.

    Runs must be in order and disjoint.  Prefix sums of a polynomial hash give
    all runs of a block at once.
    """
    out = np.empty(len(starts), np.uint64)
    values, i = _VALUES[fold_case], 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        size = int(ends[j - 1] - base)
        up, down = _powers(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[base:base + size]] * up[:size], out=sums[1:])
        at = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[at]) * down[at]
        i = j
    return mix(out)


def hash_sequences(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive word hashes (``len(words) - n + 1`` of them)."""
    count = max(0, len(words) - n + 1)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(_BASE) + words[k:k + count])
    return out
