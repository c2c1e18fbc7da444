"""Flow-table quality jobs: ingest, profiles and cleaning views.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.values import inf_to_null
from flowlens.operators import equal_measurements, profiling
from flowlens.plans.datasets import dedup_rows as _dedup_rows
from flowlens.plans.sql_fragments import LINES
from flowlens.schema import FEATURES, IDENTITY, TARGET
from flowlens.session import new_work_dir
from flowlens.sources import shards, tables


def ingest_flow_shards(spark: SparkSession, root: str) -> DataFrame:
    """Load delivered shard rows into a typed flow table keyed by (source_file, line_no)."""
    rows = tables.read_table(spark, root, "flow_records")
    return shards.ingest_flow_shards(spark, rows, new_work_dir(spark, "flow_table"))


def shard_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.shard_row_counts(tables.flow_rows(spark, root))


def inspect_flow_table(spark: SparkSession, root: str) -> DataFrame:
    return profiling.inspect_flow_table(tables.flow_rows(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profiling.class_distribution(tables.flow_rows(spark, root))


def imbalance_check(spark: SparkSession, root: str) -> DataFrame:
    return profiling.imbalance_check(tables.flow_rows(spark, root))


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.missing_value_profile(tables.flow_rows(spark, root))


def duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.duplicate_profile(tables.flow_rows(spark, root))


def low_cardinality_columns(spark: SparkSession, root: str) -> DataFrame:
    return profiling.low_cardinality_columns(tables.flow_rows(spark, root))


def infinity_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.infinity_profile(tables.flow_rows(spark, root))


def max_abs_finite(spark: SparkSession, root: str) -> DataFrame:
    return profiling.max_abs_finite(tables.flow_rows(spark, root))


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    return profiling.dataset_overview(tables.read_table(spark, root, "flow_records"))


def schema_alignment(spark: SparkSession, root: str) -> DataFrame:
    return profiling.schema_alignment(spark, tables.read_table(spark, root, "flow_records"))


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profiling.approx_feature_quantiles(tables.flow_lines(spark, root))


def approx_distinct_per_column(spark: SparkSession, root: str) -> DataFrame:
    return profiling.approx_distinct_per_column(tables.flow_rows(spark, root))


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return equal_measurements.label_conflicts(tables.flow_lines(spark, root))


def sanitize_non_finite(spark: SparkSession, root: str) -> DataFrame:
    """Every flow line with ±infinity turned to null; NaN and the row are kept."""
    lines = tables.flow_lines(spark, root)
    return lines.select(*IDENTITY, *[inf_to_null(c).alias(c) for c in FEATURES], TARGET)


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct (features, binary label) content, with its size and kept identity."""
    return _dedup_rows(tables.flow_lines(spark, root))


SANITIZE_NON_FINITE_SQL = (
    "SELECT source_file, line_no, "
    + ", ".join(f"CASE WHEN \"{c}\" IN ('inf'::DOUBLE, '-inf'::DOUBLE) THEN NULL ELSE \"{c}\" END AS \"{c}\"" for c in FEATURES)
    + f", label FROM {LINES}"
)


def shard_label_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each label within each capture shard against its share of the whole table.

    A shard whose mix departs from the table's (large share_gap) points at a
    capture that over- or under-represents a class.
    """
    lines = tables.flow_lines(spark, root).select("source_file", TARGET)
    counts = lines.groupBy("source_file", TARGET).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    table_share = (
        counts.groupBy(TARGET).agg(F.sum("n").alias("label_rows"))
        .select(F.col(TARGET).alias("_label"), (F.col("label_rows") / F.sum("label_rows").over(everything)).alias("table_share"))
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("source_file"))
    mixed = counts.withColumn("share", share).join(F.broadcast(table_share), F.col(TARGET).eqNullSafe(F.col("_label")))
    return mixed.select(
        "source_file", F.col(TARGET).alias("label"), "n", "share", "table_share",
        (F.col("share") - F.col("table_share")).alias("share_gap"),
    )


SHARD_LABEL_MIX_SQL = f"""
WITH c AS (SELECT source_file, label, COUNT(*) AS n FROM {LINES} GROUP BY ALL),
t AS (SELECT label, SUM(n) / SUM(SUM(n)) OVER () AS table_share FROM c GROUP BY label)
SELECT c.source_file, c.label, c.n, c.n / SUM(c.n) OVER (PARTITION BY c.source_file) AS share, t.table_share,
       c.n / SUM(c.n) OVER (PARTITION BY c.source_file) - t.table_share AS share_gap
FROM c JOIN t ON c.label IS NOT DISTINCT FROM t.label
"""
