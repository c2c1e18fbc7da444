"""Jobs over a saved split membership: audits, selection and fitted statistics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import labels as L
from flowlens.functions.values import inf_to_null
from flowlens.operators import equal_measurements, features, splits
from flowlens.plans.sql_fragments import LINES, finite, TRAIN_ROWS
from flowlens.schema import FEATURES, IDENTITY, TARGET
from flowlens.session import materialize, new_work_dir
from flowlens.sources import tables


def check_split_sanity(spark: SparkSession, root: str) -> DataFrame:
    return splits.check_split_sanity(tables.split_assignments(spark, root))


def split_overlap(spark: SparkSession, root: str) -> DataFrame:
    return splits.split_overlap(tables.split_assignments(spark, root))


def split_coverage(spark: SparkSession, root: str) -> DataFrame:
    return splits.split_coverage(tables.split_assignments(spark, root))


def split_equality(spark: SparkSession, root: str) -> DataFrame:
    return splits.split_equality(tables.split_assignments(spark, root))


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    return splits.split_summary(tables.split_assignments(spark, root), tables.flow_lines(spark, root))


def split_leakage(spark: SparkSession, root: str) -> DataFrame:
    return equal_measurements.split_leakage(tables.split_assignments(spark, root), tables.flow_lines(spark, root))


def apply_frozen_split(spark: SparkSession, root: str) -> DataFrame:
    """Flow rows of each split; the number of listings without a flow row goes to a report table."""
    matched, unmatched = splits.apply_frozen_split(tables.split_assignments(spark, root), tables.flow_lines(spark, root))
    unmatched.write.parquet(os.path.join(new_work_dir(spark, "apply_frozen_split"), "unmatched_listings"))
    return matched


def _train_rows(spark: SparkSession, root: str) -> DataFrame:
    matched, _ = splits.apply_frozen_split(tables.split_assignments(spark, root), tables.flow_lines(spark, root))
    return matched.where(F.col("split") == "train").select(*IDENTITY, *[inf_to_null(c).alias(c) for c in FEATURES], TARGET)


def median_impute(spark: SparkSession, root: str) -> DataFrame:
    return features.median_impute(materialize(_train_rows(spark, root)))


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    train = materialize(_train_rows(spark, root))
    medians = {r["feature"]: r["median"] for r in features.exact_medians(train).collect()}
    return features.standard_scale(train, medians)


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    train = _train_rows(spark, root).withColumn("binary_label", L.binary_label(F.col(TARGET)))
    return features.class_weights(train, "binary_label")


CHECK_SPLIT_SANITY_SQL = """
WITH s AS (SELECT * FROM split_assignments WHERE split IN ('train', 'val', 'test')),
d AS (SELECT DISTINCT split, source_file, line_no FROM s),
r AS (SELECT source_file, line_no, bool_or(split = 'train') AS t, bool_or(split = 'val') AS v,
             bool_or(split = 'test') AS e, COUNT(*) AS k FROM d GROUP BY ALL),
x AS (
  SELECT 'overlap_train_val' AS "check", (SELECT COUNT(*) FROM r WHERE t AND v) AS n
  UNION ALL SELECT 'overlap_train_test', (SELECT COUNT(*) FROM r WHERE t AND e)
  UNION ALL SELECT 'overlap_val_test', (SELECT COUNT(*) FROM r WHERE v AND e)
  UNION ALL SELECT 'repeated_listings', (SELECT COUNT(*) FROM s) - (SELECT COUNT(*) FROM d)
  UNION ALL SELECT 'uncovered', (SELECT COUNT(*) FROM d) - (SELECT COUNT(*) FROM r)
  UNION ALL SELECT 'val_equals_test', CASE WHEN (SELECT COUNT(*) FROM r WHERE v != e) = 0 THEN 1 ELSE 0 END)
SELECT "check", CAST(n AS BIGINT) AS n, n = 0 AS ok FROM x
"""

APPLY_FROZEN_SPLIT_SQL = f"""
SELECT s.split, f.* FROM (SELECT DISTINCT split, source_file, line_no FROM split_assignments) s
JOIN {LINES} f ON s.source_file = f.source_file AND s.line_no = f.line_no
"""

MEDIAN_IMPUTE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS feature, COALESCE(median({finite(c)}), 0.0) AS median, "
    f"COUNT(*) - COUNT({finite(c)}) AS filled FROM {TRAIN_ROWS}"
    for i, c in enumerate(FEATURES)
) + ")"

STANDARD_SCALE_SQL = "WITH m AS (" + " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS feature, COALESCE(median({finite(c)}), 0.0) AS med FROM {TRAIN_ROWS}"
    for i, c in enumerate(FEATURES)
) + ") SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS feature, AVG(COALESCE({finite(c)}, (SELECT med FROM m WHERE position = {i + 1}))) AS mean, "
    f"CASE WHEN COALESCE(stddev_pop(COALESCE({finite(c)}, (SELECT med FROM m WHERE position = {i + 1}))), 0) = 0 THEN 1.0 "
    f"ELSE stddev_pop(COALESCE({finite(c)}, (SELECT med FROM m WHERE position = {i + 1}))) END AS scale FROM {TRAIN_ROWS}"
    for i, c in enumerate(FEATURES)
) + ")"

BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT CASE WHEN label = 'BENIGN' THEN 'BENIGN' ELSE 'ATTACK' END AS class, COUNT(*) AS rows
           FROM {TRAIN_ROWS} GROUP BY 1)
SELECT class, rows, SUM(rows) OVER () / (COUNT(*) OVER () * rows) AS weight FROM c
"""
