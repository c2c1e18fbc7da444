"""Label jobs over the flow table: collapse, taxonomy, index and coding."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import labels as L
from flowlens.operators import labels as ops
from flowlens.plans.sql_fragments import LINES, GROUP_SQL
from flowlens.schema import IDENTITY, TARGET
from flowlens.session import materialize, new_work_dir
from flowlens.sources import tables


def binarize_label(spark: SparkSession, root: str) -> DataFrame:
    lines = tables.flow_lines(spark, root)
    return lines.select(*IDENTITY, TARGET, L.binary_label(F.col(TARGET)).alias("binary_label"))


def map_label_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Family and final class of every labelled row; rows without a label go to a quarantine table."""
    lines = tables.flow_lines(spark, root).select(*IDENTITY, TARGET)
    lines.where(F.col(TARGET).isNull()).write.parquet(os.path.join(new_work_dir(spark, "taxonomy"), "quarantine"))
    return ops.map_label_taxonomy(lines.where(F.col(TARGET).isNotNull())).select(*IDENTITY, TARGET, "grouped_label", "final_label")


def merge_rare_classes(spark: SparkSession, root: str) -> DataFrame:
    return ops.merge_rare_counts(tables.flow_lines(spark, root))


def filter_by_class(spark: SparkSession, root: str) -> DataFrame:
    return ops.class_subset_counts(tables.flow_lines(spark, root))


def unmapped_labels(spark: SparkSession, root: str) -> DataFrame:
    return ops.unmapped_labels(tables.flow_rows(spark, root))


def label_index(spark: SparkSession, root: str) -> DataFrame:
    return ops.label_index(tables.flow_rows(spark, root))


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Index id of every labelled row; the number of rows without a label goes to a report table."""
    lines = materialize(tables.flow_lines(spark, root).select(*IDENTITY, TARGET), "labels")
    encoded, report = ops.encode_labels(lines, ops.label_index(lines))
    report.write.parquet(os.path.join(new_work_dir(spark, "encode_labels"), "null_labels"))
    return encoded


def decode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Decode the encoded labels back to names; this must give back each label."""
    lines = materialize(tables.flow_lines(spark, root).select(*IDENTITY, TARGET), "labels")
    index = ops.label_index(lines)
    encoded, _ = ops.encode_labels(lines, index)
    return ops.decode_labels(encoded, index).select(*IDENTITY, "label_idx", "label_name")


BINARIZE_LABEL_SQL = f"""
SELECT source_file, line_no, label, CASE WHEN label = 'BENIGN' THEN 'BENIGN' ELSE 'ATTACK' END AS binary_label
FROM {LINES}
"""

FILTER_BY_CLASS_SQL = f"""
SELECT 'benign' AS subset, COUNT(*) FILTER (WHERE label IS NOT DISTINCT FROM 'BENIGN') AS rows,
       COUNT(DISTINCT label) FILTER (WHERE label IS NOT DISTINCT FROM 'BENIGN') AS distinct_labels FROM {LINES}
UNION ALL
SELECT 'attack', COUNT(*) FILTER (WHERE label IS DISTINCT FROM 'BENIGN'),
       COUNT(DISTINCT label) FILTER (WHERE label IS DISTINCT FROM 'BENIGN') FROM {LINES}
"""

MERGE_RARE_CLASSES_SQL = f"""
SELECT grp AS "group", CASE WHEN grp IN ('Web', 'BruteForce') THEN 'Rare' ELSE grp END AS final, COUNT(*) AS n
FROM (SELECT {GROUP_SQL} AS grp FROM {LINES}) GROUP BY grp
"""


_INDEX_SQL = (
    "(SELECT label_name, CAST(ROW_NUMBER() OVER (ORDER BY label_name) - 1 AS INTEGER) AS label_idx "
    f"FROM (SELECT DISTINCT label AS label_name FROM {LINES} WHERE label IS NOT NULL))"
)

ENCODE_LABELS_SQL = f"""
SELECT f.source_file, f.line_no, i.label_idx FROM {LINES} f JOIN {_INDEX_SQL} i ON f.label = i.label_name
"""

DECODE_LABELS_SQL = f"""
SELECT f.source_file, f.line_no, i.label_idx, i.label_name FROM {LINES} f JOIN {_INDEX_SQL} i ON f.label = i.label_name
"""
