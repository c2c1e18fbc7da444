"""Group near-duplicate texts by weighted MinHash.

Texts are bags of five-word shingles weighted by TF-IDF.  Improved consistent
weighted sampling draws shingles so that two texts draw the same one with the
probability of their weighted Jaccard similarity.  Texts that agree on a band of
draws are candidates; their similarity is then computed from the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.components import connected_components, least_linked
from flowlens.llm.filters import filter_of, maybe_in
from flowlens.llm.words import WindowHashes, mix, plain_word_hashes
from flowlens.session import materialize
from flowlens.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 16
ROWS = 4  # draws per band: two texts of similarity 0.8 share no band once in 5,000 times
IDF_BITS = 18
IDF_BUCKETS = 1 << IDF_BITS
TABLE_BITS = 16
TILE = 512  # texts of a crowded group compared with as many others in one task
TILE_WORDS = 2000  # mean length above which a tile takes fewer texts
BUNDLE_WORDS = 300_000  # words of small groups compared in one task
ROUNDING = 1e-9


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of every run of five words, or of all words if they are fewer; none without words."""
    return WindowHashes(words).all(min(SHINGLE, len(words))) if len(words) else words


def weigh(found: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles, ascending, and their TF-IDF weights."""
    values, counts = np.unique(found, return_counts=True)
    return values, (counts * idf[_bucket(values)]).astype(np.float32)


def weighted_bag(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return weigh(shingles(plain_word_hashes(text)), idf)


def _bucket(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - IDF_BITS)).astype(np.int64)


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers of the sampling, looked up by hash: r and ln c of Gamma(2, 1), and a uniform shift."""
    rng = np.random.default_rng(7)
    size = 1 << TABLE_BITS
    r = rng.gamma(2, 1, size).astype(np.float32)
    return r, (1 / r).astype(np.float32), np.log(rng.gamma(2, 1, size)).astype(np.float32), rng.random(size, np.float32)


def signature(values: np.ndarray, weights: np.ndarray, draws: int = BANDS * ROWS) -> np.ndarray:
    """One hash per draw of improved consistent weighted sampling: the shingle drawn and its weight step."""
    r, inverse, log_c, shift = _draws()
    salts = mix(np.arange(1, draws + 1, dtype=np.uint64)) | np.uint64(1)
    best, drawn = np.full(draws, np.inf, np.float32), np.zeros(draws, np.uint64)
    log_w = np.log(weights)
    for begin in range(0, len(values), 1024):  # bounds memory for very long texts
        part = values[begin:begin + 1024]
        at = ((part[None, :] * salts[:, None]) >> np.uint64(64 - TABLE_BITS)).view(np.int64)
        moved = shift.take(at)
        step = inverse.take(at)
        step *= log_w[begin:begin + 1024]
        step += moved
        np.floor(step, out=step)
        rank = step - moved
        rank += 1
        rank *= r.take(at)
        np.subtract(log_c.take(at), rank, out=rank)
        least = rank.argmin(axis=1)
        rows = np.arange(draws)
        better = rank[rows, least] < best
        best[better] = rank[rows, least][better]
        drawn[better] = (part[least] + mix(step[rows, least].astype(np.int64).view(np.uint64)))[better]
    return drawn


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    _, left, right = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][left], b[1][right]).sum(dtype=float))
    return shared / (float(a[1].sum(dtype=float)) + float(b[1].sum(dtype=float)) - shared)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """IDF by hash bucket over all texts: from 2 for a shingle of hardly any text down to 1 for one that all texts hold.

    It depends only on the share of texts that hold the shingle, so a pair is as
    similar in a large table as in a small one.  Shingles that share a bucket add
    about the same small share at any input size, so the table's size is fixed.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, n = np.zeros(IDF_BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found = _bucket(shingles(plain_word_hashes(text)))
                counts[found] += 1  # once for each bucket, however often it occurs in the text
                n += len(found) > 0
        for part, values in enumerate(np.split(counts, 64)):
            used = np.flatnonzero(values)
            yield pd.DataFrame({"part": [part], "n": [n if part == 0 else 0], "at": [used.astype(np.int32).tobytes()],
                                "counts": [values[used].tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        n = 0
        for batch in batches:
            n += int(batch["n"].sum())
            for part, at, counts in zip(batch["part"], batch["at"], batch["counts"], strict=True):
                total = totals.setdefault(part, np.zeros(IDF_BUCKETS // 64, np.int64))
                total[np.frombuffer(at, np.int32)] += np.frombuffer(counts, np.int64)
        for part, total in totals.items():
            yield pd.DataFrame({"part": [part], "n": [n], "counts": [total.tobytes()]})
            n = 0

    parts = (texts.select("text").mapInPandas(count, "part int, n long, at binary, counts binary")
             .repartition("part").mapInPandas(add, "part int, n long, counts binary"))
    frequency, n = np.zeros((64, IDF_BUCKETS // 64)), 0
    for row in parts.toLocalIterator():
        frequency[row["part"]] = np.frombuffer(row["counts"], np.int64)
        n += row["n"]
    return (2 - np.log2(1 + frequency.ravel() / max(n, 1))).astype(np.float32)


def _texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """(id, text) of the documents named in the frame's one column, and of few others."""
    wanted = filter_of(ids.toDF("id").distinct().select(F.xxhash64("id").alias("id")))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[maybe_in(wanted.value, batch["hash"].to_numpy(np.int64).view(np.uint64)), ["id", "text"]]

    return docs.select(F.col("doc_id").alias("id"), "text", F.xxhash64("doc_id").alias("hash")).where("id is not null").mapInPandas(
        candidates, "id long, text string")


def _linked_pairs(pairs: DataFrame, docs: DataFrame, idf: Broadcast, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough; only texts of candidates are shuffled."""
    texts = _texts_of(pairs.selectExpr("explode(array(a, b))"), docs)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, bag = None, None
        for batch in batches:
            linked = []
            for a, left, right in zip(batch["a"], batch["left"], batch["right"], strict=True):
                if a != last:
                    last, bag = a, weighted_bag(left, idf.value)
                linked.append(weighted_jaccard(bag, weighted_bag(right, idf.value)) >= similarity - ROUNDING)
            yield batch.loc[np.array(linked, bool), ["a", "b"]]

    with_right = pairs.join(texts.selectExpr("id as b", "text as right"), "b")
    both = with_right.join(texts.selectExpr("id as a", "text as left"), "a").select("a", "b", "left", "right")
    return both.mapInPandas(compare, "a long, b long")


def _flat_bags(texts: list[str], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, element, weight) of all shingles of some texts; the second of two equal shingles is another element."""
    rows, elements = [], []
    for row, text in enumerate(texts):
        values = np.sort(shingles(plain_word_hashes(text)))
        place = np.arange(len(values))
        rows.append(np.full(len(values), row))
        elements.append((values, place - np.searchsorted(values, values)))
    values = np.concatenate([e[0] for e in elements])
    repeat = np.concatenate([e[1] for e in elements]).astype(np.uint64)
    return np.concatenate(rows), values + repeat * np.uint64(0x9E3779B97F4A7C15), idf[_bucket(values)].astype(float)


def linked_texts(left: list[str], right: list[str] | None, idf: np.ndarray, similarity: float) -> np.ndarray:
    """Which texts of two lists are similar enough, for all pairs at once; a list is compared with itself if ``right`` is None."""
    sides = [_flat_bags(left, idf)]
    if right is None:
        elements, counts = np.unique(sides[0][1], return_counts=True)
        common = elements[counts > 1]
        sides, sizes = sides * 2, (len(left), len(left))
    else:
        sides.append(_flat_bags(right, idf))
        common = np.intersect1d(sides[0][1], sides[1][1])
        sizes = (len(left), len(right))
    totals = [np.bincount(rows, weights, size) for (rows, _, weights), size in zip(sides, sizes, strict=True)]
    placed = []
    for rows, elements, weights in sides:
        order = np.argsort(elements)
        order = order[np.isin(elements[order], common)]
        placed.append((np.searchsorted(common, elements[order]), rows[order], weights[order]))
    shared = np.zeros(sizes)
    for begin in range(0, len(common), 4096):  # bounds memory for very long texts
        blocks = []
        for (at, rows, weights), size in zip(placed, sizes, strict=True):
            part = slice(*np.searchsorted(at, [begin, begin + 4096]))
            block = np.zeros((size, min(4096, len(common) - begin)))
            block[rows[part], at[part] - begin] = np.sqrt(weights[part])
            blocks.append(block)
        shared += blocks[0] @ blocks[1].T
    links = shared >= (similarity - ROUNDING) * (totals[0][:, None] + totals[1][None, :] - shared)
    if right is None:
        np.fill_diagonal(links, False)
    return links


def _links_in_tiles(stars: DataFrame, docs: DataFrame, idf: Broadcast, similarity: float, tile: int) -> DataFrame:
    """Links (a, b) that join texts of a star; ``stars`` holds (leader, id, n_words, apart).

    Texts of which neither is ``apart`` are linked already.  A large star is cut
    into parts, and every two parts that may hold a new link meet in one tile.
    """
    limit = tile * TILE_WORDS
    sizes = stars.groupBy("leader").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("all_words"), F.count_if("apart").alias("n_apart"),
        F.sum(F.when(F.col("apart"), F.col("n_words")).otherwise(0)).alias("apart_words")).where("n > 1 and n_apart > 0")
    small = (F.col("n") <= tile) & (F.col("all_words") <= limit)
    parts = [F.ceil(F.greatest(F.col(n) / tile, F.col(words) / limit)).cast("int") for n, words in (
        ("n_apart", "apart_words"), ("n_near", "near_words"))]
    sizes = materialize(sizes.selectExpr("*", "n - n_apart as n_near", "all_words - apart_words as near_words").select(
        "leader", small.alias("small"), "all_words", F.when(small, 1).otherwise(parts[0]).alias("apart_parts"),
        F.when(small, 0).otherwise(parts[1]).alias("near_parts")), "stars")
    bundles = int((sizes.where("small").agg(F.sum("all_words")).first()[0] or 0) // BUNDLE_WORDS + 1)

    open_stars = stars.join(sizes, "leader").withColumn("apart", F.col("apart") | F.col("small"))
    turn = F.xxhash64("id", "leader")
    met = F.when(F.col("apart"), F.col("apart_parts") + F.col("near_parts")).otherwise(F.col("apart_parts"))
    part = F.when(F.col("apart"), F.pmod(turn, "apart_parts")).otherwise(F.col("apart_parts") + F.pmod(turn, F.greatest("near_parts", F.lit(1))))
    tiles = (open_stars.withColumn("part", part.cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
             .select("id", "leader", "small", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
             .withColumn("bundle", F.when(F.col("small"), F.pmod(F.xxhash64("leader"), F.lit(bundles))).otherwise(F.xxhash64("leader", "low", "high"))))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 2), np.int64)]
        for (_, low, high), rows in group.groupby(["leader", "low", "high"], sort=False):
            sides = [rows[rows["part"] == part] for part in ((low,) if low == high else (low, high))]
            if min(map(len, sides)) and len(rows) > 1:
                ids = [side["id"].to_numpy(np.int64) for side in sides]
                texts = [side["text"].tolist() for side in sides]
                links = linked_texts(texts[0], texts[1] if low != high else None, idf.value, similarity)
                least = least_linked(links, ids[0], ids[-1])
                found += [np.stack([i, to], axis=1)[i != to] for i, to in zip(ids, least, strict=False)]
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    texts = _texts_of(open_stars.select("id"), docs)
    return tiles.join(texts, "id").select("id", "leader", "part", "low", "high", "bundle", "text").groupBy("bundle").applyInPandas(
        compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, tile: int = TILE) -> DataFrame:
    """``doc_id, class_id``: documents linked by a similarity of ``similarity`` or more share a class.

    The class is named for its smallest doc_id.  Texts with the same words are
    copies and are compared once.  A null text or one without words is a class of
    its own.  Rows with equal ids count as one document each time they are listed;
    rows with a null id are returned with a null class.  Other columns are not read.
    Crowded groups are compared in tiles of ``tile`` by ``tile`` texts, spread over tasks.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    idf = spark.sparkContext.broadcast(document_frequencies(docs))  # 1 MB

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digests, bands, sizes = [], [], []
            for text in batch["text"]:
                words = plain_word_hashes(text)
                sizes.append(len(words))
                digests.append(xxhash.xxh3_128_digest(words.tobytes()) if len(words) else None)
                if len(words):
                    drawn = signature(*weigh(shingles(words), idf.value)).reshape(BANDS, ROWS)
                    factors = mix(np.arange(11, 11 + ROWS, dtype=np.uint64)) | np.uint64(1)
                    bands.append(mix((drawn * factors).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                else:
                    bands.append(None)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "digest": digests, "bands": bands, "n_words": sizes})

    signed = materialize(docs.mapInPandas(sign, "doc_id long, digest binary, bands array<long>, n_words long"), "signatures")
    texts = signed.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min(F.struct("doc_id", "bands", "n_words")).alias("first"))
    texts = texts.select("digest", F.col("first.doc_id").alias("id"), F.col("first.bands").alias("bands"), F.col("first.n_words").alias("n_words"))
    members = texts.select("id", "n_words", F.explode("bands").alias("band"))
    # A bucket's leader comes first in an order that all buckets share, so buckets of much the same texts form one star.
    order = F.struct(F.xxhash64("id").alias("turn"), "id")
    buckets = members.groupBy("band").agg(F.min(order)["id"].alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    stars = materialize(members.join(buckets, "band").where("id != leader").select("leader", "id", "n_words").distinct(), "candidates")

    # First each text is compared with the leaders of its stars, which links most groups ...
    groups = connected_components(_linked_pairs(stars.selectExpr("leader as a", "id as b"), docs, idf, similarity))

    # ... then with the texts of its stars that are in another group.
    placed = (stars.join(groups.withColumnRenamed("node", "id"), "id", "left")
              .join(groups.selectExpr("node as leader", "component as leading"), "leader", "left")
              .select("leader", "id", "n_words", F.coalesce(F.col("component") != F.col("leading"), F.lit(True)).alias("apart")))
    more = _links_in_tiles(placed, docs, idf, similarity, tile)
    groups = connected_components(groups.select("node", "component").union(more))

    classes = texts.select("digest", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").selectExpr("digest", "coalesce(component, id) as class_id")
    return signed.select("doc_id", "digest").join(classes, "digest", "left").selectExpr(
        "doc_id", "case when doc_id is not null then coalesce(class_id, doc_id) end as class_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
