"""Arrow text columns as NumPy arrays: bounded slices, words and word shingles as 64-bit hashes.

A word is a run of bytes other than space and the controls 9 to 13; A-Z count
as a-z.  Hashes depend on nothing but the words, so every executor, run and
machine agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import SparkSession

#: Rows that Spark hands to a Python worker at a time, and its own default.
BATCH_ROWS, SPARK_BATCH_ROWS = "1000", "10000"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_values() -> np.ndarray:
    """A fixed random 64-bit value for each byte, the same for both cases of A-Z."""
    values = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()


@lru_cache(maxsize=4)
def _powers(length: int, inverse: bool) -> np.ndarray:
    steps = np.full(length, _BASE_INVERSE if inverse else _BASE)
    steps[0] = 1
    return np.cumprod(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def small_batches(spark: SparkSession) -> None:
    """Let the session pass texts to Python in batches of ``BATCH_ROWS`` rows, unless it has a size of its own.

    Both the JVM and the worker hold a whole batch beside the heap, and ten
    thousand long texts are more than they have room for.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == SPARK_BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        lengths = np.asarray(compute.fill_null(compute.binary_length(batch.column(column)), 0), np.int64)
        part = (np.cumsum(lengths) - lengths) // max_bytes
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
        for start, end in zip(edges[:-1], edges[1:]):
            yield batch.slice(start, end - start)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offset of each row in it (null is empty)."""
    column = column.fill_null("").cast(pa.binary()).cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, piece: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and each row's number of words.

    A word's hash is a polynomial in its bytes, taken as a difference of
    running sums, so no word is touched one by one.
    """
    letter = ~IS_SPACE[data]
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    full = offsets[:-1] < offsets[1:]
    starts, ends = offsets[:-1][full], offsets[1:][full] - 1
    first[starts] = letter[starts]
    last[ends] = letter[ends]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(begin), np.uint64)
    i = 0
    while i < len(begin):
        a = begin[i]
        j = max(i + 1, int(np.searchsorted(end, a + piece, "right")))
        b = end[j - 1]
        room = piece if b - a <= piece else int(b - a)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data[a:b]] * _powers(room, False)[: b - a])])
        at = begin[i:j] - a
        hashes[i:j] = (sums[end[i:j] - a] - sums[at]) * _powers(room, True)[at] + (end[i:j] - begin[i:j]).astype(np.uint64)
        i = j
    return mix(hashes), np.diff(np.searchsorted(begin, offsets))


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words, and each row's number of them.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    rows = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(rows)) + np.repeat((np.cumsum(counts) - counts) - (np.cumsum(n) - n), n)
    used = np.minimum(counts, width)[rows]
    short = bool((used < width).any())
    out = used.astype(np.uint64)
    for j in range(width):
        word = words[np.minimum(at + j, len(words) - 1)] if len(words) else words
        step = mix(out * np.uint64(0xD6E8FEB86659FD93) + word)
        out = np.where(used > j, step, out) if short else step
    return out, n
