"""Find benchmark passages in documents, even with some words replaced.

Spaced seeds: a fixed mask of a few word positions slides over both sides and skips
the positions between, so a replaced word there does not hide a match.  Equal
hashes place a benchmark item beside the document; the words around are then
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.words import mix, plain_word_hashes
from flowlens.sources.tables import read_table

# Together they hit every run of 13 or more words in which four of five match, wherever the others are.
MASKS = ("1010001111", "111001101", "101110101", "1011111", "1001100111")
SHORT_MASKS = ("1111", "10111", "11011", "11101")  # the same for items of 5 to 12 words
EXACT_MASKS = ("1", "11", "111", "1111")  # items of 1 to 4 words, too short for a replaced one
SHORT_ITEM = 13
MIN_OVERLAP = 13
MIN_IDENTITY = 0.8
BLOCK_WORDS = 400_000  # benchmark words compared in one pass over the documents
FILTER_BITS = 22
ROUNDING = 1e-9

_OFFSETS = [np.flatnonzero([c == "1" for c in m]) for m in (*MASKS, *SHORT_MASKS, *EXACT_MASKS)]
_FACTORS = [mix(np.arange(1, len(o) + 1, dtype=np.uint64) * np.uint64(k + 3)) | np.uint64(1) for k, o in enumerate(_OFFSETS)]


def seed_hashes(words: np.ndarray, mask: int) -> np.ndarray:
    """Hash of the words under the mask, for each position where it fits."""
    offsets, factors = _OFFSETS[mask], _FACTORS[mask]
    n = len(words) - int(offsets[-1])
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, mask, np.uint64)
    for offset, factor in zip(offsets, factors, strict=True):
        total += words[offset:offset + n] * factor
    return mix(total)


def masks_for(words: int) -> range:
    """The masks that find an item of so many words."""
    short, exact = len(MASKS), len(MASKS) + len(SHORT_MASKS)
    if words <= len(EXACT_MASKS):
        return range(exact + words - 1, exact + words) if words else range(0)
    return range(short) if words >= SHORT_ITEM else range(short, exact)


class _Items:
    """Seeds of a block of benchmark items, ordered for lookup."""

    def __init__(self, rows: list[tuple[int | None, str]]):
        self.ids = [r[0] for r in rows]
        self.words = [plain_word_hashes(r[1]) for r in rows]
        self.masks: set[int] = set()
        keys, items, places = [np.empty(0, np.uint64)], [np.empty(0, int)], [np.empty(0, int)]
        for k, words in enumerate(self.words):
            for mask in masks_for(len(words)):
                self.masks.add(mask)
                found = seed_hashes(words, mask)
                keys.append(found)
                items.append(np.full(len(found), k))
                places.append(np.arange(len(found)))
        keys, items, places = map(np.concatenate, (keys, items, places))
        order = np.argsort(keys, kind="stable")
        self.keys, self.items, self.places = keys[order], items[order], places[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, words: np.ndarray) -> set[tuple[int, int]]:
        """(item, position in the document at which it would begin)."""
        found = set()
        for mask in self.masks:
            seeds = seed_hashes(words, mask)
            at = np.flatnonzero(self.maybe[seeds >> np.uint64(64 - FILTER_BITS)])
            left, right = np.searchsorted(self.keys, seeds[at], "left"), np.searchsorted(self.keys, seeds[at], "right")
            for place, low, high in zip(at[right > left], left[right > left], right[right > left], strict=True):
                found.update(zip(self.items[low:high].tolist(), (place - self.places[low:high]).tolist(), strict=True))
        return found


def best_overlap(document: np.ndarray, item: np.ndarray, begin: int, min_identity: float = MIN_IDENTITY) -> tuple[int, int, int]:
    """(first word, words, matching words) of the run with the most matching words, with the item at ``begin``.

    At least ``min_identity`` of the run's words match, its first and last among them.
    """
    low, high = max(0, begin), min(len(document), begin + len(item))
    same = document[low:high] == item[low - begin:high - begin]
    matched = np.concatenate([[0], np.cumsum(same)])
    surplus = matched - min_identity * np.arange(len(matched))
    # From each start, the last end at which the surplus is no lower.
    highest_after = np.maximum.accumulate(surplus[::-1])[::-1]
    ends = np.searchsorted(-highest_after, ROUNDING - surplus, "right") - 1
    start = int(np.argmax(matched[ends] - matched[:len(ends)]))
    inside = start + np.flatnonzero(same[start:ends[start]])
    if not len(inside):
        return low, 0, 0
    return low + int(inside[0]), int(inside[-1] - inside[0]) + 1, len(inside)


def _overlaps(items: _Items, text: str | None, min_overlap: int, min_identity: float) -> list[tuple]:
    words = plain_word_hashes(text)
    best: dict[int, tuple] = {}
    for item, begin in sorted(items.hits(words)):
        if best.get(item, (0, 0, 0))[2] == len(items.words[item]):
            continue  # found whole already, as short items are in many places
        first, length, matched = best_overlap(words, items.words[item], begin, min_identity)
        enough = min(min_overlap, int(np.ceil(min_identity * len(items.words[item]) - ROUNDING)))
        if matched >= enough and matched > best.get(item, (0, 0, 0))[2]:
            best[item] = (first, length, matched)
    return [(items.ids[k], *v) for k, v in best.items()]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_overlap: int = MIN_OVERLAP,
                            min_identity: float = MIN_IDENTITY, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, item_id, first_word, words, matched``: the best overlap of each document with each item found in it.

    An overlap counts from ``min_overlap`` matching words, or from
    ``min_identity`` of an item shorter than that; ``min_identity`` of its words
    must match.  All overlaps are found from a ``min_identity`` of 0.8; below it,
    those without a seed in common are missed.  Case and punctuation do not matter.  Items under five words
    count where all their words stand in a row.  Null or empty texts are never found.  Repeated
    rows are compared one by one, null ids are kept, other columns are not read.

    The benchmark is the query side: it goes to every task in blocks of about
    ``block_words`` words, with one pass over the documents for each block.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("length(text) > 0")
    total = items.agg(F.sum(F.size(F.split("text", r"\W+")))).first()[0] or 0
    blocks = int(total // block_words + 1)
    schema = "doc_id long, item_id long, first_word long, words long, matched long"
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(_Items([tuple(r) for r in part.collect()]))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc_id, *found) for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True)
                        for found in _overlaps(shared.value, text, min_overlap, min_identity)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "first_word", "words", "matched"]).astype("Int64")

        passages = docs.select("doc_id", "text").mapInPandas(search, schema)
        found = passages if found is None else found.union(passages)
    return found


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
