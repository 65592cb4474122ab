"""Words of whole Arrow batches in numpy: where they lie, 64-bit hashes, distinct spellings.

A word is a longest run of bytes other than space and \\t \\n \\v \\f \\r. All functions work on
the concatenated UTF-8 bytes of a batch, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BATCH_BYTES = 3 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257)) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that `column` holds about `most` bytes in each, and one row at least."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, done + most, side="right")))
            yield batch.slice(at, end - at)
            at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (one more entry for the end)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a batch: `start` and `size` in `data`, `hash`, and `row[i]:row[i + 1]` for text i."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray
    hash: np.ndarray
    row: np.ndarray

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """The distinct words, and for each word the place of its own in that list."""
        _, first, code = np.unique(self.hash, return_index=True, return_inverse=True)
        raw = self.data.tobytes()
        return [raw[s:s + n] for s, n in zip(self.start[first].tolist(), self.size[first].tolist())], code


def marked(data: np.ndarray, offsets: np.ndarray, begins: np.ndarray, inside: np.ndarray) -> Words:
    """Words that begin where `begins` is set and consist of the bytes where `inside` is set."""
    start = np.flatnonzero(begins)
    row = np.searchsorted(start, offsets)
    if not len(start):
        return Words(data, start, start, start.astype(np.uint64), row)
    place = np.arange(len(data), dtype=np.int64)
    first = np.zeros(len(data), np.int64)
    first[start] = start
    place -= np.maximum.accumulate(first)
    place[~inside] = 0
    power = np.ones(int(place.max()) + 1, np.uint64)
    power[1:] = STEP
    power = np.multiply.accumulate(power)
    value = BYTE_CODES[data] * power[place]
    value[~inside] = 0
    size = np.add.reduceat(inside.astype(np.int64), start)
    return Words(data, start, size, mix(np.add.reduceat(value, start)), row)


def split(column: pa.Array, lower: bool = True) -> Words:
    """The words of every text; `lower` folds A-Z."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = ~SPACE[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    return marked(data, offsets, inside & ~before, inside)


def by_row(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Sums of `values` over each text's words."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[row[1:]] - total[row[:-1]]


def shingles(words: Words, size: int = 5) -> list[np.ndarray]:
    """Each text's sorted set of shingle hashes; fewer than `size` words form one shingle."""
    h, counts = words.hash, np.diff(words.row)
    if len(h) >= size:
        runs = h[:len(h) - size + 1].copy()
        for k in range(1, size):
            runs *= STEP
            runs += h[k:len(h) - size + 1 + k]
        runs = mix(runs)
    out = []
    for at, n in zip(words.row[:-1].tolist(), counts.tolist()):
        if n >= size:
            one = np.sort(runs[at:at + n - size + 1])
            out.append(one[np.concatenate(([True], one[1:] != one[:-1]))])
        elif n:
            whole = np.full(1, n, np.uint64)
            for k in range(n):
                whole = mix(whole * STEP + h[at + k])
            out.append(whole)
        else:
            out.append(h[:0])
    return out
