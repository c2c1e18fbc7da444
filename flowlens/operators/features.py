"""Preprocessing statistics fitted on training rows.

Medians, means and deviations are model parameters: a handful of numbers
per feature.  They are computed as distributed aggregates and then applied
as literal expressions, so a fitted transform is a plain projection that
works the same on tables and on streams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.values import finite_or_null, inf_to_null, is_missing
from flowlens.operators.profiling import _rows_of
from flowlens.schema import FEATURES


COUNTS = "position int, key double, n bigint"
SUMS = "position int, n bigint, first double, second double"


@F.pandas_udf(T.LongType())
def order_bucket(v: pd.Series) -> pd.Series:
    """A long that never decreases as the value grows: the leading bits of a double, 1024 steps for each doubling."""
    bits = (v.to_numpy("float64") + 0.0).view("int64")  # adding zero makes -0.0 the same as 0.0
    return pd.Series(np.where(bits < 0, -(bits & np.iinfo("int64").max), bits) >> 42)


def _finite(frame: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Position, from 1, and finite values of each column."""
    for i, name in enumerate(frame.columns, 1):
        v = frame[name].to_numpy("float64", na_value=np.nan)
        yield i, v[np.isfinite(v)]


def _doubles(rows: DataFrame, features) -> DataFrame:
    return rows.select(*[F.col(c).cast("double").alias(c) for c in features])


def key_counts(rows: DataFrame, features, key: Callable[[int, np.ndarray], np.ndarray]) -> DataFrame:
    """How often each key of finite values occurs, by the position of the feature; tasks count what they read first."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, v in _finite(frame):
                keys, n = np.unique(key(i, v), return_counts=True)
                yield pd.DataFrame({"position": np.full(len(keys), i), "key": keys.astype("float64"), "n": n})

    return _doubles(rows, features).mapInPandas(count, COUNTS).groupBy("position", "key").agg(F.sum("n").alias("n"))


def middle_keys(counts: DataFrame) -> DataFrame:
    """The one or two keys of each position that hold the middle ranks ``k1`` and ``k2``, with the rows before them."""
    upto = Window.partitionBy("position").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = counts.withColumn("hi", F.col("before") + F.sum("n").over(upto)).withColumn("lo", F.col("hi") - F.col("n"))
    holds = [(F.col("lo") <= F.col(k)) & (F.col(k) < F.col("hi")) for k in ("k1", "k2")]
    return ends.where(holds[0] | holds[1])


def exact_medians(train: DataFrame, features=FEATURES) -> DataFrame:
    """Median of the finite values of each feature (mean of the two middle ones); 0 if none.

    Rows are counted per monotone magnitude bucket first.  Running counts over each
    feature's buckets locate the one or two buckets holding the middle ranks, and only
    the values of those buckets are shuffled and ordered.
    """
    spark, bucket = train.sparkSession, order_bucket.func
    whole = F.sum("n").over(Window.partitionBy("position"))
    buckets = key_counts(train, features, lambda i, v: bucket(pd.Series(v)).to_numpy()).select(
        "*", F.lit(0).alias("before"), F.floor((whole - 1) / 2).alias("k1"), F.floor(whole / 2).alias("k2"))
    # At most two rows for each feature are collected.
    holding = middle_keys(buckets).groupBy("position").agg(
        F.min("key").alias("low"), F.max("key").alias("high"), F.min("lo").alias("before"), F.first("k1").alias("k1"), F.first("k2").alias("k2")).collect()
    ranges = {r["position"]: (r["low"], r["high"]) for r in holding}

    def near(i: int, v: np.ndarray) -> np.ndarray:
        low, high = ranges.get(i, (0, -1))
        keys = bucket(pd.Series(v)).to_numpy()
        return v[(keys >= low) & (keys <= high)]

    ranks = spark.createDataFrame([(r["position"], r["before"], r["k1"], r["k2"]) for r in holding], "position int, before bigint, k1 bigint, k2 bigint")
    medians = middle_keys(key_counts(train, features, near).join(F.broadcast(ranks), "position")).groupBy("position").agg(F.avg("key").alias("median"))
    names = spark.createDataFrame([(i + 1, c) for i, c in enumerate(features)], "position int, feature string")
    return names.join(medians, "position", "left").select(
        "position", "feature", F.coalesce("median", F.lit(0.0)).alias("median")
    )


def approx_medians(train: DataFrame, features=FEATURES, accuracy: int = 10000) -> DataFrame:
    """Approximate medians from bounded sketches, for very large training sets."""
    row = train.agg(*[F.percentile_approx(finite_or_null(c), 0.5, accuracy).alias(c) for c in features])
    return row.select(_rows_of(list(features), F.col).alias("e")).select(
        F.col("e.position").cast("int").alias("position"), F.col("e.column").alias("feature"),
        F.coalesce(F.col("e.value"), F.lit(0.0)).alias("median"),
    )


def missing_counts(train: DataFrame, features=FEATURES) -> DataFrame:
    """Values per feature that imputation fills (null, NaN or infinite)."""
    row = train.agg(*[F.count_if(is_missing(inf_to_null(c))).alias(c) for c in features])
    return row.select(_rows_of(list(features), F.col).alias("e")).select(
        F.col("e.position").cast("int").alias("position"), F.col("e.value").cast("long").alias("filled")
    )


def median_impute(train: DataFrame, features=FEATURES, exact: bool = True) -> DataFrame:
    """Per feature: position, name, fitted median and how many train values it fills."""
    medians = exact_medians(train, features) if exact else approx_medians(train, features)
    return medians.join(missing_counts(train, features), "position").select(
        F.col("position").cast("int").alias("position"), "feature", "median", "filled"
    )


def standard_scale(train: DataFrame, medians: dict, features=FEATURES) -> DataFrame:
    """Mean and population deviation of median-filled values; a zero deviation scales by 1.

    Sums are taken of the distances to the median, which is never further from the mean than
    one deviation: so their squares lose no digits, and a constant column gives exactly zero.
    """
    centres = [float(medians[c]) for c in features]

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            away = [(i, v - centres[i - 1]) for i, v in _finite(frame)]
            yield pd.DataFrame([(i, len(frame), v.sum(), v @ v) for i, v in away], columns=["position", "n", "first", "second"])

    sums = _doubles(train, features).mapInPandas(add_up, SUMS).groupBy("position").agg(
        (F.sum("first") / F.sum("n")).alias("shift"), (F.sum("second") / F.sum("n")).alias("square"))
    names = train.sparkSession.createDataFrame([(i, c, m) for i, (c, m) in enumerate(zip(features, centres), 1)], "position int, feature string, median double")
    deviation = F.sqrt(F.greatest(F.col("square") - F.col("shift") ** 2, F.lit(0.0)))
    return names.join(sums, "position", "left").select(
        "position", "feature", (F.col("median") + F.col("shift")).alias("mean"),
        F.when(F.col("square").isNull() | (deviation == 0), F.lit(1.0)).otherwise(deviation).alias("scale"),
    )


def class_weights(train: DataFrame, class_col: str) -> DataFrame:
    """Weight N / (K * n_c) for every class present in the training rows."""
    counts = train.groupBy(F.col(class_col).alias("class")).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    n = F.sum("rows").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return counts.select("class", "rows", (n / (k * F.col("rows"))).alias("weight"))
