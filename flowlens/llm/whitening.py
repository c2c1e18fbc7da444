"""Whiten embeddings: centre them, turn them to their principal axes and give each axis unit variance.

Vectors are given as whole numbers, so that their sums, and with them the mean, are exact
whatever the order in which rows are read.  Blocks of centred rows are reduced to their
triangular QR factors, which merge into one.  The covariance matrix is never formed, so
axes of small variance keep their accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.singular_values import principal_axes
from flowlens.session import materialize

FAN_IN = 16  # triangular factors merged in one task
LONGEST = float(1 << 62)


def fixed_point(vectors: DataFrame, steps: int = 1 << 20) -> DataFrame:
    """``vec_id`` and ``embedding`` as whole numbers of ``1 / steps``, rounded down.

    Rows are left out whose vector is null, or holds a null or non-finite number, or one
    too large for a long.
    """
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * steps < LONGEST)), F.lit(False))
    return vectors.where(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * steps)).alias("embedding"))


def _triangle(blocks: list[np.ndarray]) -> np.ndarray:
    """Triangular QR factor of rows given in blocks; square, with zeros where rows are few."""
    factor = np.linalg.qr(np.concatenate(blocks), mode="r")
    return np.concatenate([factor, np.zeros((factor.shape[1] - len(factor), factor.shape[1]))])


def _from_bytes(factor: bytes) -> np.ndarray:
    values = np.frombuffer(factor)
    return values.reshape(int(np.sqrt(len(values))), -1)


def _centred(block: pd.Series, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows less the mean, and n times that as exact integers, of Python's kind where longs are too short."""
    rows = np.stack(block.to_numpy()).astype(np.int64)
    if n * float(np.abs(rows).max(initial=0)) + float(np.abs(sums).max(initial=0)) >= LONGEST:
        rows, sums = rows.astype(object), sums.astype(object)
    exact = rows * n - sums
    return (exact / n).astype(float), exact


def merged_factor(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Triangular factor of all centred rows: every task reduces its own, then groups of factors merge."""

    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factor = np.zeros((0, len(sums)))
        for batch in batches:
            if len(batch):
                factor = _triangle([factor, _centred(batch["embedding"], n, sums)[0]])
        if len(factor):
            yield pd.DataFrame({"factor": [factor.tobytes()]})

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": group["part"][:1] // FAN_IN, "factor": [_triangle([_from_bytes(f) for f in group["factor"]]).tobytes()]})

    factors = materialize(vectors.select("embedding").mapInPandas(reduce_rows, "factor binary")
                          .select(F.monotonically_increasing_id().alias("part"), "factor"), "factors")
    count = factors.count()
    # Parts are numbered by partition in the upper 31 bits; each merge leaves a sixteenth of them.
    factors = factors.withColumn("part", F.shiftright("part", 33))
    while count > 1:
        factors = materialize(factors.groupBy(F.floor(F.col("part") / FAN_IN).alias("of")).applyInPandas(merge, "part long, factor binary"), "factors")
        count = factors.count()
    return _from_bytes(factors.first()["factor"])


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each vector's coordinates on the ``components`` axes of largest variance, in units of their deviation.

    ``vectors`` has ``vec_id`` and ``embedding``, whole numbers of equal count, as from
    ``fixed_point``; rows with other numbers of them than most rows have, and null ones,
    are left out.  Other columns are not read.  Per row and axis:

    * ``component``, from 1 by falling variance; axes without variance are left out;
    * ``n``, the number of vectors, and ``deviation``, the squared distance from the mean
      times n squared, exact, null where it exceeds a long;
    * ``whitened``, the coordinate, and ``explained``, the axis's share of all variance;
    * ``identity_error``, the largest difference between the covariance of all whitened
      vectors and the identity matrix.

    Repeated rows count each time.  An empty table gives no rows.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = vectors.where("embedding is not null").select("vec_id", "embedding", F.size("embedding").alias("size"))
    usual = rows.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None or not usual["size"]:
        return vectors.sparkSession.createDataFrame([], schema)
    n, size = usual["count"], usual["size"]
    rows = materialize(rows.where(F.col("size") == size).drop("size"), "vectors")
    totals = rows.select(F.posexplode("embedding").alias("at", "x")).groupBy("at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("sum"))
    sums = np.array([int(r["sum"]) for r in totals.orderBy("at").collect()], object)
    sums = sums.astype(np.int64) if all(abs(s) < LONGEST for s in sums) else sums
    factor = merged_factor(rows, n, sums)
    squares, axes = principal_axes(factor, components)
    shares = squares / max((factor ** 2).sum(), np.finfo(float).tiny)
    scaled = axes / np.sqrt(squares / n)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                centred, exact = _centred(batch["embedding"], n, sums)
                if float(np.abs(exact).max()) ** 2 * size >= LONGEST:
                    exact = exact.astype(object)
                deviation = [int(d) if d < 1 << 63 else None for d in (exact * exact).sum(axis=1)]
                yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "deviation": pd.array(deviation, "Int64"), "whitened": list(centred @ scaled)})

    found = materialize(rows.mapInPandas(project, "vec_id long, deviation long, whitened array<double>"), "whitened")
    at = [F.get("whitened", F.lit(k)) for k in range(len(squares))]
    errors = [F.abs(F.covar_pop(at[i], at[j]) - (i == j) * 1.0) for i in range(len(squares)) for j in range(i + 1)]
    error = found.agg(F.array_max(F.array(*errors)).alias("error")).first()["error"] if errors else None
    explained = F.array(*[F.lit(float(s)) for s in shares])
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
