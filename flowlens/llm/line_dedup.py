"""Remove lines that many documents repeat, such as menus, notices and signatures.

Two Bloom filters over line hashes, one for lines seen once and one for lines
seen twice, tell which lines may repeat.  Only those are shuffled, to count
their documents exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.filters import FILTER_BITS, SEGMENTS, maybe_in, packed_segments, probe_bits, segments_of, share_filter
from flowlens.session import materialize
from flowlens.sources.tables import read_table

MIN_DOCUMENTS = 10


def line_keys(text: str | None) -> list[bytes]:
    """Each line without ASCII white space at its ends, A-Z lower-cased; a null text is one empty line."""
    return [line.strip().lower() for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n")]


def _hashes(keys) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _packed_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct line hashes of each batch, by segment; lines that already repeat within the batch come twice."""
    for batch in batches:
        per_doc = [_hashes({k for k in line_keys(t) if k}) for t in batch["text"]]
        values, counts = np.unique(np.concatenate([*per_doc, np.empty(0, np.uint64)]), return_counts=True)
        values = np.concatenate([values, values[counts > 1]])
        order = np.argsort(segments_of(values), kind="stable")
        values, where = values[order], segments_of(values)[order]
        cuts = np.flatnonzero(np.diff(where)) + 1
        rows = [(int(segments_of(part[:1])[0]), part.tobytes()) for part in np.split(values, cuts) if len(part)]
        yield pd.DataFrame(rows, columns=["segment", "hashes"])


def _twice_seen(bits: int):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, packed in zip(batch["segment"], batch["hashes"], strict=True):
                if segment not in once:
                    once[segment] = np.zeros(bits // SEGMENTS, bool)
                    twice[segment] = np.zeros(bits // SEGMENTS, bool)
                values = np.frombuffer(packed, np.uint64)
                repeats = np.zeros(len(values), bool)
                repeats[np.setdiff1d(np.arange(len(values)), np.unique(values, return_index=True)[1])] = True
                at = probe_bits(values, bits)
                seen = once[segment][at].all(axis=1) | repeats
                twice[segment][at[seen].ravel()] = True
                once[segment][at.ravel()] = True
        yield from packed_segments(twice)

    return build


def repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1,
                   filter_bits: int = FILTER_BITS) -> DataFrame:
    """(doc_id, key) of each line key of ``min_chars`` or more that ``min_documents`` or more documents hold."""
    docs = docs.select("doc_id", "text")
    parts = (docs.select("text").mapInPandas(_packed_hashes, "segment long, hashes binary")
             .repartition("segment").mapInPandas(_twice_seen(filter_bits), "segment long, bits binary"))
    shared = share_filter(parts, filter_bits)

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                keys = [k for k in dict.fromkeys(line_keys(text)) if k and len(k.decode("utf-8", "surrogatepass")) >= min_chars]
                if not keys:
                    continue
                for k in np.flatnonzero(maybe_in(shared.value, _hashes(keys))):
                    ids.append(doc_id)
                    found.append(keys[k])
            yield pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "key": found})

    held = materialize(docs.mapInPandas(suspects, "doc_id long, key binary").distinct(), "repeated-lines")
    # Written, so that the join below can split the rows of a very common line.
    common = materialize(held.groupBy("key").count().where(F.col("count") >= min_documents).select("key"), "common-lines")
    return held.join(common, "key", "left_semi")


@F.pandas_udf(T.StructType().add("text", T.StringType()).add("n_lines", T.LongType()).add("n_dropped", T.LongType()))
def _without_lines(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
    rows = []
    for text, keys in zip(texts, repeated, strict=True):
        text = text or ""
        lines = text.split("\n")
        if keys is None:
            rows.append((text, len(lines), 0))
            continue
        gone = {bytes(k) for k in keys}
        kept = [x for x, k in zip(lines, line_keys(text), strict=True) if k not in gone]
        rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1,
                        filter_bits: int = FILTER_BITS) -> DataFrame:
    """The documents with ``text`` freed of the lines that ``min_documents`` or more documents hold.

    Reads ``doc_id`` (a number) and ``text``.  Keeps every row and the other columns,
    and adds ``line_counts``, a struct of ``n_lines`` and ``n_dropped`` (in place of a
    column of that name).  A null or empty text is one empty line, which is kept.  Rows
    with equal ids, null included, count as one document.
    """
    repeated = repeated_lines(docs, min_documents, min_chars, filter_bits)
    drops = repeated.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    names = [c for c in docs.columns if c != "line_counts"]
    joined = docs.alias("d").join(drops.alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")), "left")
    cleaned = joined.select(*[F.col(f"d.`{c}`") for c in names if c != "text"], _without_lines("d.text", "r.keys").alias("line_counts"))
    return cleaned.select(*[F.col("line_counts.text") if c == "text" else F.col(f"`{c}`") for c in names],
                          F.col("line_counts").dropFields("text").alias("line_counts"))


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and after removing repeated ones, and the digest of what is kept, per document."""
    cleaned = drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "line_counts.n_lines", "line_counts.n_dropped", F.sha2("text", 256).alias("kept_sha256"))
