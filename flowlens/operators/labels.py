"""Label operators: binary collapse, taxonomy mapping, label index and coding.

The taxonomy is a small fixed table, so its lookups are literal map expressions.
The label index is joined; adaptive execution broadcasts it once it has measured
that it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions import labels as L
from flowlens.schema import BENIGN, IDENTITY, TARGET, TAXONOMY
from flowlens.session import new_work_dir


class UnmappedLabelsError(ValueError):
    """Raised when rows carry labels that a lookup does not know."""


def binarize(flows: DataFrame, label_col: str = TARGET) -> DataFrame:
    """Add binary_label: BENIGN only for an exact 'BENIGN', otherwise ATTACK."""
    return flows.withColumn("binary_label", L.binary_label(F.col(label_col)))


def fail_if_any(bad: DataFrame, problem: str) -> None:
    """Fail if there are bad labels.  All of them are written to a table that the error names, with the first few."""
    if not bad.isEmpty():
        path = new_work_dir(bad.sparkSession, "bad_labels")
        bad.distinct().write.mode("append").parquet(path)
        listed = bad.sparkSession.read.parquet(path)
        some = [repr(r[0]) for r in listed.orderBy(*listed.columns).limit(5).collect()]
        raise UnmappedLabelsError(f"{listed.count()} {problem}, listed in {path}: {', '.join(some)} ...")


def check_known_labels(flows: DataFrame, label_col: str = TARGET) -> None:
    """Fail if any label is null or outside the taxonomy."""
    fail_if_any(flows.select(label_col).where(F.col(label_col).isNull() | ~L.known_label(F.col(label_col))), "labels outside the taxonomy")


def map_label_taxonomy(flows: DataFrame, label_col: str = TARGET, check: bool = True) -> DataFrame:
    """Add grouped_label (attack family) and final_label (seven classes)."""
    if check:
        check_known_labels(flows, label_col)
    label = F.col(label_col)
    return flows.withColumn("grouped_label", L.grouped_label(label)).withColumn(
        "final_label", L.merge_rare(F.col("grouped_label"))
    )


def unmapped_labels(flows: DataFrame, label_col: str = TARGET) -> DataFrame:
    """Distinct labels (null included) that the taxonomy does not know, with row counts."""
    label = F.col(label_col)
    return (
        flows.where(label.isNull() | ~L.known_label(label))
        .groupBy(label_col)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col(label_col).alias("label"), "n")
    )


UNMAPPED_LABELS_SQL = (
    "SELECT label, COUNT(*) AS n FROM flow_records "
    "WHERE label IS NULL OR label NOT IN ("
    + ", ".join(f"'{k}'" for k in TAXONOMY)
    + ") GROUP BY label"
)


def merge_rare_counts(flows: DataFrame, label_col: str = TARGET) -> DataFrame:
    """Rows per family and the final class each family merges into."""
    group = L.grouped_label(F.col(label_col))
    return (
        flows.groupBy(group.alias("group"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("group", L.merge_rare(F.col("group")).alias("final"), "n")
    )


def filter_by_class(flows: DataFrame, label_col: str = TARGET) -> tuple[DataFrame, DataFrame]:
    """Benign rows (label exactly 'BENIGN') and all other rows, null labels included."""
    is_benign = F.col(label_col).eqNullSafe(F.lit(BENIGN))
    return flows.where(is_benign), flows.where(~is_benign)


def class_subset_counts(flows: DataFrame, label_col: str = TARGET) -> DataFrame:
    """Rows and distinct labels of the benign and attack subsets, in one pass."""
    is_benign = F.col(label_col).eqNullSafe(F.lit(BENIGN))
    row = flows.agg(
        F.count_if(is_benign).alias("b_rows"),
        F.count_distinct(F.when(is_benign, F.col(label_col))).alias("b_labels"),
        F.count_if(~is_benign).alias("a_rows"),
        F.count_distinct(F.when(~is_benign, F.col(label_col))).alias("a_labels"),
    )
    return row.select(
        F.explode(
            F.array(
                F.struct(F.lit("benign").alias("subset"), F.col("b_rows").alias("rows"), F.col("b_labels").alias("distinct_labels")),
                F.struct(F.lit("attack").alias("subset"), F.col("a_rows").alias("rows"), F.col("a_labels").alias("distinct_labels")),
            )
        ).alias("e")
    ).select("e.subset", "e.rows", "e.distinct_labels")


def label_index(flows: DataFrame, label_col: str = TARGET) -> DataFrame:
    """Distinct non-null labels sorted by code point, numbered from 0."""
    labels = flows.select(F.col(label_col).alias("label_name")).where(F.col("label_name").isNotNull()).distinct()
    return labels.select(
        "label_name", (F.row_number().over(Window.orderBy("label_name")) - 1).cast("int").alias("label_idx")
    )


LABEL_INDEX_SQL = """
SELECT label_name, CAST(ROW_NUMBER() OVER (ORDER BY label_name) - 1 AS INTEGER) AS label_idx
FROM (SELECT DISTINCT label AS label_name FROM flow_records WHERE label IS NOT NULL)
"""


def encode_labels(flows: DataFrame, index: DataFrame, label_col: str = TARGET, keep=IDENTITY) -> tuple[DataFrame, DataFrame]:
    """Replace labels by their index ids.

    Returns the encoded rows (null labels left out) and a one-row report of the
    null labels.  Labels absent from the index fail the job.
    """
    idx = index.select(F.col("label_name").alias("_l"), "label_idx")
    labelled = flows.where(F.col(label_col).isNotNull())
    fail_if_any(labelled.select(label_col).distinct().join(idx, F.col(label_col) == F.col("_l"), "left_anti"), "labels missing from the index")
    encoded = labelled.join(idx, F.col(label_col) == F.col("_l"), "inner").select(*keep, "label_idx")
    report = flows.agg(F.count_if(F.col(label_col).isNull()).alias("null_labels"))
    return encoded, report


def decode_labels(ids: DataFrame, index: DataFrame, id_col: str = "label_idx") -> DataFrame:
    """Add label_name from the index; an unknown id becomes its decimal text."""
    idx = index.select(F.col("label_idx").alias("_i"), F.col("label_name").alias("_n"))
    return ids.join(idx, F.col(id_col) == F.col("_i"), "left").select(
        *ids.columns, F.coalesce(F.col("_n"), F.col(id_col).cast("string")).alias("label_name")
    )
