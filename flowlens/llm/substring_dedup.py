"""Remove long word runs that an earlier document already holds.

Anchors: only windows at the positions of a difference cover are hashed.  The cover
is chosen so that two equal runs of WINDOW words, wherever they begin, have an anchor
at the same place in both.  Anchors found in several documents are then extended to
all windows around them, which are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.filters import filter_of, maybe_in
from flowlens.llm.words import WindowHashes, raw_words, word_hashes
from flowlens.sources.tables import read_table

WINDOW = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)  # every difference modulo PERIOD occurs between two of these
EMIT_ROWS = 200_000


def anchor_starts(n_words: int, anchor: int) -> np.ndarray:
    """Positions of the cover at which an anchor of that many words fits."""
    starts = (np.arange(0, max(0, n_words - anchor + 1), PERIOD)[:, None] + np.array(COVER)).ravel()
    return starts[starts <= n_words - anchor]


def _in_chunks(rows: Iterator[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Join column parts into frames of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(next(iter(row.values())))
        if size >= EMIT_ROWS:
            yield pd.DataFrame({c: np.concatenate([h[c] for h in held]) for c in row})
            held, size = [], 0
    if held:
        yield pd.DataFrame({c: np.concatenate([h[c] for h in held]) for c in held[0]})


def _texts(batches: Iterator[pd.DataFrame], window: int) -> Iterator[tuple[int, int, WindowHashes]]:
    for batch in batches:
        for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"], strict=True):
            words = raw_words(text)
            if len(words) >= window:
                yield doc_id, text_hash, WindowHashes(word_hashes(words))


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text_hash, start) of each window of words that also starts in a document with a smaller id.

    The hash tells the texts of rows with equal ids apart.
    """
    anchor = window - PERIOD + 1
    if anchor < 1:
        raise ValueError(f"a window needs at least {PERIOD} words")
    docs = docs.select("doc_id", "text", F.hash("text").alias("text_hash")).where(F.col("doc_id").isNotNull())

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _in_chunks({"anchor": np.unique(runs.at(anchor_starts(runs.n, anchor), anchor)).view(np.int64)}
                          for _, _, runs in _texts(batches, window))

    counted = docs.mapInPandas(anchors, "anchor long").groupBy("anchor").count()
    shared = filter_of(counted.where("count > 1").select("anchor"))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def around() -> Iterator[dict[str, np.ndarray]]:
            for doc_id, text_hash, runs in _texts(batches, window):
                starts = anchor_starts(runs.n, anchor)
                hits = starts[maybe_in(shared.value, runs.at(starts, anchor))]
                # A window that starts up to PERIOD - 1 words before an anchor holds all of it.
                edges = np.zeros(runs.n + 1, np.int64)
                np.add.at(edges, np.maximum(hits - (PERIOD - 1), 0), 1)
                np.add.at(edges, hits + 1, -1)
                inside = np.flatnonzero(np.cumsum(edges)[:runs.n - window + 1])
                if len(inside):
                    yield {"run": runs.at(inside, window).view(np.int64), "doc_id": np.full(len(inside), doc_id, np.int64),
                           "text_hash": np.full(len(inside), text_hash, np.int32), "start": inside.astype(np.int32)}

        return _in_chunks(around())

    # Computed once to find the first documents and once to compare with them: cheaper on disk than keeping all windows.
    found = docs.mapInPandas(windows, "run long, doc_id long, text_hash int, start int")
    first = found.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    return found.join(first, "run").where("doc_id > first").select("doc_id", "text_hash", "start")


def drop_repeated_runs(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document's words without those that a repeated window covers.

    Words are runs of characters other than ASCII white space.  Returns ``doc_id,
    text`` (the kept words, joined by one space), ``n_words`` and ``n_removed``, one
    row for each input row.  The document with the smallest id keeps a run, however
    often it repeats it.  A null or empty text has no words.  Rows with a null id are
    returned whole and take no part.  Rows with equal ids take no words from each
    other, but each loses what smaller ids hold.  Other columns are not read.
    """
    starts = repeated_windows(docs, window).groupBy(
        F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text")).agg(F.collect_set("start").alias("starts"))

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, hits in zip(batch["text"], batch["starts"], strict=True):
                words = raw_words(text)
                totals.append(len(words))
                if hits is not None:
                    edges = np.zeros(len(words) + window + 1, np.int64)
                    hits = np.asarray(hits, np.int64)
                    hits = hits[hits <= len(words) - window]
                    np.add.at(edges, hits, 1)
                    np.add.at(edges, hits + window, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges)[:len(words)] == 0)]
                removed.append(totals[-1] - len(words))
                texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text": texts, "n_words": totals, "n_removed": removed})

    rows = docs.select("doc_id", "text").join(
        starts, (F.col("doc_id") == F.col("of")) & (F.hash("text") == F.col("of_text")), "left").select("doc_id", "text", "starts")
    return rows.mapInPandas(clean, "doc_id long, text string, n_words long, n_removed long")


def repeated_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Words before and after removing repeated runs, and the digest of what is kept, per document."""
    cleaned = drop_repeated_runs(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
