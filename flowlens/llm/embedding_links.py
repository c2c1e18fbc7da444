"""Link near-duplicate embeddings by lattice hashing.

Each table projects unit vectors to a few groups of eight dimensions and decodes each group
to the nearest point of the E8 lattice.  These points together are the vector's cell.
Vectors that share a cell, or whose neighbouring cells meet, are compared by cosine.  More
vectors get cells of more points, so that cells stay small, and as many tables as it takes
to find nearly all close pairs.  Only vectors with the same label are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.components import connected_components, least_linked
from flowlens.llm.words import mix
from flowlens.session import materialize
from flowlens.sources.tables import read_table

SIMILARITY = 0.98
RECALL = 0.99  # share of pairs at the least similarity that must meet in a cell
CELLS = 700  # about as many cells as one lattice point can tell apart
PROBED = 2  # neighbouring lattice points looked up in each table
SCALE = 5.0  # lattice units per unit of the vectors' space, for 8 of about 64 dimensions
TILE = 1500  # vectors of a crowded cell compared with as many others in one task
BUNDLE = 20_000  # filed vectors of small cells compared in one task


@lru_cache(maxsize=1)
def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a point to its neighbours."""
    whole = [v for v in itertools.product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    halves = [v for v in itertools.product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
    return np.array(whole + halves)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer point with an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    error = x[odd] - near[odd]
    worst = np.abs(error).argmax(axis=1)
    rows = np.arange(len(odd))
    near[odd, worst] += np.where(error[rows, worst] < 0, -1, 1)
    return near


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """Nearest point of E8 to each row: integers, or integers and a half, with an even sum."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def _cell(points: np.ndarray, table: int) -> np.ndarray:
    """One key for each row of lattice points."""
    doubled = np.rint(points * 2).astype(np.int64).view(np.uint64).reshape(len(points), -1)
    factors = mix(np.arange(1, doubled.shape[1] + 1, dtype=np.uint64) + np.uint64(1000 * (table + 1))) | np.uint64(1)
    return mix((doubled * factors).sum(axis=-1, dtype=np.uint64) + np.uint64(table)).view(np.int64)


def lattice_cells(vectors: np.ndarray, tables: int, points: int = 1, probed: int = PROBED, scale: float = SCALE) -> np.ndarray:
    """For each unit vector, the cells it is filed under: its own and the ``probed`` next nearest of every table.

    A cell is made of ``points`` lattice points, each from eight dimensions of its own.
    """
    rows, size = vectors.shape
    cells = []
    for table in range(tables):
        basis = np.linalg.qr(np.random.default_rng(table).standard_normal((size, min(8 * points, size))))[0]
        flat = np.zeros((rows, 8 * points))
        flat[:, :basis.shape[1]] = vectors @ basis * scale * np.sqrt(size / 64)
        point = nearest_lattice_point(flat.reshape(-1, 8))
        towards = ((flat.reshape(-1, 8) - point) @ _neighbours().T).reshape(rows, -1)
        point = point.reshape(rows, points, 8)
        near = np.argpartition(-towards, probed, axis=1)[:, :probed]
        cells.append(_cell(point, table))
        for step in near.T:
            moved = point.copy()
            moved[np.arange(rows), step // 240] += _neighbours()[step % 240]
            cells.append(_cell(moved, table))
    return np.stack(cells, axis=1)


def points_for(count: int) -> int:
    """Lattice points in a cell, so that the number of cells keeps up with the number of vectors."""
    return max(1, int(np.ceil(np.log(max(count, 1)) / np.log(CELLS))))


@lru_cache(maxsize=64)
def tables_for(size: int, points: int, similarity: float, recall: float = RECALL) -> int:
    """Tables needed to find pairs of just this similarity, measured on random pairs of vectors of this size."""
    draw = np.random.default_rng(1)
    first, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in draw.standard_normal((2, 2000, size)))
    across = other - (other * first).sum(axis=1, keepdims=True) * first
    across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-9)
    second = similarity * first + np.sqrt(max(0.0, 1 - similarity ** 2)) * across
    second /= np.linalg.norm(second, axis=1, keepdims=True)  # one-dimensional vectors have nothing across
    tables = 1
    while True:
        left, right = (lattice_cells(x, tables, points) for x in (first, second))
        if (left[:, :, None] == right[:, None, :]).any(axis=(1, 2)).mean() >= recall:
            return tables
        tables += 1


def unit_vector(vector) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it is null, empty, zero or not finite throughout."""
    if vector is None:
        return None
    values = np.array([np.nan if x is None else x for x in vector], float)
    peak = np.abs(values).max(initial=0.0)
    if not len(values) or not np.isfinite(peak) or peak == 0:
        return None
    values = values / peak
    return values / np.sqrt(values @ values)


def _first_meeting(left: np.ndarray, right: np.ndarray, cell: int) -> np.ndarray:
    """Whether two vectors share no cell that comes before this one, for all pairs."""
    common = np.intersect1d(left[left < cell], right[right < cell])
    if not len(common):
        return np.ones((len(left), len(right)), bool)
    held = [np.zeros((len(x), len(common)), np.float32) for x in (left, right)]
    for flags, filed in zip(held, (left, right), strict=True):
        at = np.minimum(np.searchsorted(common, filed), len(common) - 1)
        row, column = np.nonzero(common[at] == filed)
        flags[row, at[row, column]] = 1
    return held[0] @ held[1].T == 0


def _tile_links(ids: np.ndarray, units: np.ndarray, cells: np.ndarray, left: np.ndarray, right: np.ndarray, cell: int,
                similarity: float) -> list[np.ndarray]:
    """(vec_id, links, least id linked) of the rows of a tile that link and did not meet in an earlier cell."""
    same = left[0] == right[0]
    first = np.frombuffer(b"".join(units[left])).reshape(len(left), -1)
    second = first if same else np.frombuffer(b"".join(units[right])).reshape(len(right), -1)
    links = first @ second.T >= similarity
    if same:
        np.fill_diagonal(links, False)
    rows, columns = links.any(axis=1), links.any(axis=0)
    if not rows.any():
        return []
    links, left, right = links[np.ix_(rows, columns)], left[rows], right[columns]
    links &= _first_meeting(np.stack(cells[left]), np.stack(cells[right]), cell)
    least = least_linked(links, ids[left], ids[right])
    found = [np.stack([ids[left], links.sum(axis=1), least[0]], axis=1)]
    if not same:
        found.append(np.stack([ids[right], links.sum(axis=0), least[1]], axis=1))
    return [f[f[:, 1] > 0] for f in found]


def link_embeddings(vectors: DataFrame, similarity: float = SIMILARITY, tile: int = TILE) -> DataFrame:
    """``vec_id, n_links, component_id`` for each row of ``vec_id, embedding, label``.

    Two vectors are linked if their labels are equal and not null and their cosine is
    ``similarity`` or more.  ``component_id`` is the smallest vec_id reachable by
    links.  Null vectors, zero vectors, those with null or non-finite parts and those
    with a null label or id link with nothing, nor do vectors of different lengths.
    Of rows that repeat an id, that with the smallest label, then vector, counts.  A crowded cell is compared in tiles of
    ``tile`` by ``tile`` vectors, spread over tasks.  Other columns are not read.
    """
    every = vectors.select("vec_id", "embedding", "label")
    points = points_for(every.count())

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = [unit_vector(v) for v in batch["embedding"]]
            for size in {len(u) for u in units if u is not None}:
                rows = [k for k, u in enumerate(units) if u is not None and len(u) == size]
                block = np.stack([units[k] for k in rows])
                yield pd.DataFrame({"vec_id": batch["vec_id"].to_numpy(np.int64)[rows], "label": batch["label"].to_numpy(np.int64)[rows],
                                    "size": size, "unit": [u.tobytes() for u in block], "cells": list(lattice_cells(block, tables_for(size, points, similarity), points))})

    units = materialize(every.where("vec_id is not null and label is not null and embedding is not null")
                        .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
                        .mapInPandas(prepare, "vec_id long, label long, size int, unit binary, cells array<long>"), "units")
    place = ["label", "size", "cell"]
    filed = units.select("vec_id", "label", "size", F.explode("cells").alias("cell"))
    crowded = materialize(filed.groupBy(*place).count().where("count > 1"), "cells")
    bundles = int((crowded.agg(F.sum("count")).first()[0] or 0) // BUNDLE + 1)
    parts = filed.join(crowded.select(*place, F.ceil(F.col("count") / tile).cast("int").alias("parts")), place)
    # Each vector of a cell is in one of its parts; every two parts meet in one tile.  Small cells are one tile.
    parts = parts.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    tiles = parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "vec_id", *place, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part",
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64(*place), F.lit(bundles)))
        .otherwise(F.xxhash64(*place, F.least("part", "other"), F.greatest("part", "other"))).alias("bundle"))
    tiles = tiles.join(units.select("vec_id", "unit", "cells"), "vec_id")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        keys = [*place, "low", "high"]
        group = group.sort_values([*keys, "vec_id"], ignore_index=True)
        ids, cells, part = group["vec_id"].to_numpy(np.int64), group["cells"].to_numpy(), group["part"].to_numpy()
        units = group["unit"].to_numpy()
        table = group[keys].to_numpy(np.int64)
        cuts = np.flatnonzero((table[1:] != table[:-1]).any(axis=1)) + 1
        found = []
        for begin, end in zip([0, *cuts], [*cuts, len(group)], strict=True):
            cell, low, high = table[begin][2:]
            rows = np.arange(begin, end)
            left, right = rows[part[begin:end] == low], rows[part[begin:end] == high]
            if len(left) and len(right):
                found += _tile_links(ids, units, cells, left, right, cell, similarity)
        return pd.DataFrame(np.concatenate([*found, np.empty((0, 3), np.int64)]), columns=["vec_id", "n", "least"])

    found = materialize(tiles.groupBy("bundle").applyInPandas(compare, "vec_id long, n long, least long"), "links")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links")).withColumnRenamed("vec_id", "of")
    groups = connected_components(found.select("vec_id", "least"))
    return (every.select("vec_id").join(counts, F.col("vec_id") == F.col("of"), "left")
            .join(groups, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links, group and whether it is the one kept of its group, for every embedding."""
    return link_embeddings(read_table(spark, root, "embeddings")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
