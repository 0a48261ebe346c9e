"""Bloom filters over the 64-bit keys of a distributed table: seen at least once, seen at least twice.

Every task marks its own keys, tasks meet segment by segment, and only the
finished filters, whose size is fixed beforehand, reach the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from solwind.llm.text_arrays import mix

SEGMENT_BYTES = 1 << 16
PROBES = 3


def positions(keys: np.ndarray, bits: int) -> np.ndarray:
    """The bits of each key: ``PROBES`` of them, all within one segment."""
    spread = mix(keys.astype(np.uint64))
    width = np.uint64(SEGMENT_BYTES * 8)
    segment = (spread >> np.uint64(45)) % np.uint64(max(1, bits // int(width)))
    inside = [(spread >> np.uint64(17 * i)) % width for i in range(2)]
    inside.append(mix(spread) % width)
    return np.stack([segment * width + p for p in inside])


def contains(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the filter may hold; a key that was added is always found."""
    at = positions(keys, len(bitmap) * 8)
    return ((bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def _add(once: np.ndarray, twice: np.ndarray, keys: np.ndarray) -> None:
    keys, counts = np.unique(keys, return_counts=True)
    again = (counts > 1) | contains(once, keys)
    for bitmap, chosen in ((twice, keys[again]), (once, keys)):
        at = positions(chosen, len(bitmap) * 8).ravel()
        np.bitwise_or.at(bitmap, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))


def _first_column(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).drop_null().to_numpy(zero_copy_only=False)


def seen_filter(rows: DataFrame, bits: int, times: int = 1,
                keys: Callable[[pa.RecordBatch], np.ndarray] = _first_column) -> np.ndarray:
    """The filter, as bytes, of the 64-bit keys seen at least ``times`` (1 or 2) times in ``rows``.

    ``keys`` takes them from a batch of rows, by default from the first column.

    ``bits`` is rounded up to whole segments.  No key is missed: one that
    occurs twice is in the second filter, whichever tasks it occurred in.  An
    empty table gives an empty filter.
    """
    segments = max(1, -(-bits // (SEGMENT_BYTES * 8)))
    schema = "segment long, once binary, twice binary"

    def mark(batches):
        once, twice = np.zeros(segments * SEGMENT_BYTES, np.uint8), np.zeros(segments * SEGMENT_BYTES, np.uint8)
        for batch in batches:
            _add(once, twice, keys(batch))
        used = np.flatnonzero(once.reshape(segments, -1).any(axis=1))
        cut = lambda bitmap, s: zlib.compress(bitmap[s * SEGMENT_BYTES : (s + 1) * SEGMENT_BYTES].tobytes(), 1)
        for part in np.array_split(used, -(-len(used) // 64) or 1):
            yield pa.RecordBatch.from_pydict(
                {"segment": part.astype(np.int64), "once": [cut(once, s) for s in part], "twice": [cut(twice, s) for s in part]},
                schema=pa.schema([("segment", pa.int64()), ("once", pa.binary()), ("twice", pa.binary())]))

    def meet(pdf: pd.DataFrame) -> pd.DataFrame:
        once, twice = np.zeros(SEGMENT_BYTES, np.uint8), np.zeros(SEGMENT_BYTES, np.uint8)
        for a, b in zip(pdf["once"], pdf["twice"]):
            a = np.frombuffer(zlib.decompress(a), np.uint8)
            twice |= np.frombuffer(zlib.decompress(b), np.uint8) | (once & a)
            once |= a
        return pd.DataFrame({"segment": pdf["segment"].iloc[:1], "bitmap": [(once if times == 1 else twice).tobytes()]})

    out = np.zeros(segments * SEGMENT_BYTES, np.uint8)
    for row in rows.mapInArrow(mark, schema).groupBy("segment").applyInPandas(meet, "segment long, bitmap binary").collect():
        out[row["segment"] * SEGMENT_BYTES :][:SEGMENT_BYTES] = np.frombuffer(row["bitmap"], np.uint8)
    return out
