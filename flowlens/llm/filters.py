"""Bloom filters of a fixed size, built in parts on executors and shared with all tasks.

A filter only spares work: what it lets through by chance is checked exactly later.
Its size does not grow with the input, so a very large input fills it and more rows
are shuffled, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 27  # 16 MB
SEGMENTS = 256  # parts of a filter, built side by side
PROBES = 4


def segments_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SEGMENTS)).astype(np.int64)


def probe_bits(hashes: np.ndarray, bits: int = FILTER_BITS) -> np.ndarray:
    """The bits of each hash within its segment (double hashing)."""
    step = (hashes >> np.uint64(20)) | np.uint64(1)
    probes = (hashes >> np.uint64(8))[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)
    return (probes % np.uint64(bits // SEGMENTS)).astype(np.int64)


def packed_segments(parts: dict[int, np.ndarray]) -> Iterator[pd.DataFrame]:
    for segment, flags in parts.items():
        yield pd.DataFrame({"segment": [segment], "bits": [np.packbits(flags).tobytes()]})


def share_filter(segments: DataFrame, bits: int = FILTER_BITS) -> Broadcast:
    """Broadcast a filter given as (segment, bits) rows."""
    flags = np.zeros((SEGMENTS, bits // SEGMENTS // 8), np.uint8)
    for row in segments.toLocalIterator():
        flags[row["segment"]] |= np.frombuffer(row["bits"], np.uint8)
    return segments.sparkSession.sparkContext.broadcast(flags)


def filter_of(hashes: DataFrame, bits: int = FILTER_BITS) -> Broadcast:
    """A filter that holds all values of the frame's one column of longs."""
    (column,) = hashes.columns

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            values = batch[column].to_numpy(np.int64).view(np.uint64)
            where, at = segments_of(values), probe_bits(values, bits)
            for segment in np.unique(where):
                parts.setdefault(int(segment), np.zeros(bits // SEGMENTS, bool))[at[where == segment].ravel()] = True
        yield from packed_segments(parts)

    spread = hashes.where(F.col(column).isNotNull()).repartition(F.col(column).bitwiseAND(SEGMENTS - 1))
    return share_filter(spread.mapInPandas(build, "segment long, bits binary"), bits)


def maybe_in(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter; never false for one that is."""
    at = probe_bits(hashes, flags.size * 8)
    found = flags[segments_of(hashes)[:, None], at >> 3] >> (7 - (at & 7)).astype(np.uint8)
    return (found & 1).all(axis=1)
