"""Sampling and splitting jobs, reported as per-class counts or assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import labels as L
from flowlens.operators import sampling
from flowlens.plans.sql_fragments import LINES, holdout_counts, FINAL_COUNTS
from flowlens.schema import BENIGN, IDENTITY, TARGET
from flowlens.sources import tables


def _binary_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = tables.flow_lines(spark, root).select(*IDENTITY, TARGET)
    return lines.withColumn("binary_label", L.binary_label(F.col(TARGET)))


def _final_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = tables.flow_lines(spark, root).select(*IDENTITY, TARGET)
    return lines.withColumn("class", L.final_label(F.col(TARGET))).where(F.col("class").isNotNull())




def balanced_sample(spark: SparkSession, root: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Exactly n rows of each binary class, reproducibly; by default all rows of the smaller class."""
    lines = _binary_lines(spark, root)
    if n is None:
        n = min(sampling.class_counts(lines, "binary_label").values())
    return sampling.balanced_sample(lines, "binary_label", n, seed=seed).select(*IDENTITY, "binary_label")


def proportional_downsample(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Rows and quota per label of the benign-anchored downsample; quota is what the draw kept."""
    lines = tables.flow_lines(spark, root).select(*IDENTITY, TARGET).where(F.col(TARGET).isNotNull())
    sample, counts, _ = sampling.proportional_downsample(lines, TARGET, BENIGN, seed=seed)
    kept = sample.groupBy(F.col(TARGET).alias("label")).agg(F.count(F.lit(1)).alias("quota"))
    totals = spark.createDataFrame([(c, n) for c, n in counts.items()], "label string, class_rows bigint")
    return totals.join(kept, "label", "left").select("label", "class_rows", F.coalesce("quota", F.lit(0)).cast("long").alias("quota"))


def stratified_holdout(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    assigned, _, _ = sampling.stratified_holdout(_final_lines(spark, root), "class", fraction, seed=seed)
    return sampling.split_counts(assigned, "class", ["train", "test"])


def stratified_three_way(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    assigned = sampling.stratified_three_way(_final_lines(spark, root), "class", seed=seed)
    return sampling.split_counts(assigned, "class", ["train", "val", "test"])


def stratified_kfold(spark: SparkSession, root: str, k: int = 3, seed: int = 42) -> DataFrame:
    lines = _final_lines(spark, root)
    counts = sampling.class_counts(lines, "class")
    folds = sampling.stratified_kfold(lines, "class", k, seed=seed, n_buckets=sampling.buckets_for(max(counts.values(), default=0)))
    sizes = folds.groupBy("class", "fold").agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame([(c, f) for c in counts for f in range(k)], "class string, fold int")
    return grid.join(sizes, ["class", "fold"], "left").select("class", "fold", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def seeded_shuffle(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    lines = tables.flow_lines(spark, root).select(*IDENTITY)
    return sampling.seeded_shuffle(lines, seed=seed).select(*IDENTITY, "position")


PROPORTIONAL_DOWNSAMPLE_SQL = f"""
WITH c AS (SELECT label, COUNT(*) AS class_rows FROM {LINES} WHERE label IS NOT NULL GROUP BY label),
t AS (SELECT SUM(class_rows) FILTER (WHERE label = 'BENIGN') AS b, SUM(class_rows) FILTER (WHERE label != 'BENIGN') AS a FROM c)
SELECT label, class_rows,
       CAST(CASE WHEN label = 'BENIGN' THEN class_rows
                 ELSE greatest(1, round_even(CAST(class_rows AS DOUBLE) / a * COALESCE(b, 0), 0)) END AS BIGINT) AS quota
FROM c, t
"""

STRATIFIED_HOLDOUT_SQL = f"""
WITH {FINAL_COUNTS}, {holdout_counts('c', 0.2, 'h')}
SELECT class, n AS rows, kept AS train, n - kept AS test FROM h
"""

STRATIFIED_THREE_WAY_SQL = f"""
WITH {FINAL_COUNTS}, {holdout_counts('c', 0.2, 'h')},
k AS (SELECT class, kept AS n FROM h), {holdout_counts('k', 0.2, 'v')}
SELECT h.class, h.n AS rows, v.kept AS train, k.n - v.kept AS val, h.n - h.kept AS test
FROM h JOIN k ON h.class = k.class JOIN v ON v.class = h.class
"""

STRATIFIED_KFOLD_SQL = f"""
WITH {FINAL_COUNTS}
SELECT class, CAST(f AS INTEGER) AS fold, CAST(n // 3 + CASE WHEN f < n % 3 THEN 1 ELSE 0 END AS BIGINT) AS rows
FROM c, range(3) AS r(f)
"""
