"""Audits and use of a saved train/validation/test membership.

A membership lists flow rows by (source_file, line_no) per split.  All audits
group the listings once by row key, with a flag per split, so each check is a
sum over that grouping rather than a join of splits against each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.frames import with_single_row
from flowlens.functions.labels import binary_label
from flowlens.operators.profiling import row_inf_count, row_max_abs_finite
from flowlens.schema import FEATURES, IDENTITY, TARGET

SPLITS = ["train", "val", "test"]


def _row_flags(listings: DataFrame, splits=SPLITS) -> DataFrame:
    flags = [F.max(F.when(F.col("split") == s, 1).otherwise(0)).alias(f"in_{s}") for s in splits]
    return listings.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("listings"), *flags)


def split_overlap(listings: DataFrame, splits=SPLITS) -> DataFrame:
    """Distinct rows shared by each pair of splits; all should be zero."""
    flags = _row_flags(listings.where(F.col("split").isin(*splits)), splits)
    pairs = [(a, b) for i, a in enumerate(splits) for b in splits[i + 1:]]
    agg = flags.agg(*[F.count_if((F.col(f"in_{a}") == 1) & (F.col(f"in_{b}") == 1)).alias(f"{a}_{b}") for a, b in pairs])
    return agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("split_a"), F.lit(b).alias("split_b"), F.col(f"{a}_{b}").alias("shared")) for a, b in pairs])
        ).alias("e")
    ).select("e.split_a", "e.split_b", "e.shared", (F.col("e.shared") == 0).alias("ok"))


SPLIT_OVERLAP_SQL = """
WITH r AS (SELECT source_file, line_no, bool_or(split = 'train') AS t, bool_or(split = 'val') AS v, bool_or(split = 'test') AS s
           FROM split_assignments WHERE split IN ('train', 'val', 'test') GROUP BY ALL)
SELECT 'train' AS split_a, 'val' AS split_b, COUNT(*) FILTER (WHERE t AND v) AS shared, COUNT(*) FILTER (WHERE t AND v) = 0 AS ok FROM r
UNION ALL SELECT 'train', 'test', COUNT(*) FILTER (WHERE t AND s), COUNT(*) FILTER (WHERE t AND s) = 0 FROM r
UNION ALL SELECT 'val', 'test', COUNT(*) FILTER (WHERE v AND s), COUNT(*) FILTER (WHERE v AND s) = 0 FROM r
"""


def split_coverage(listings: DataFrame) -> DataFrame:
    """Listed rows, sum of per-split distinct rows and distinct rows overall."""
    per_split = listings.groupBy("split", *IDENTITY).agg(F.count(F.lit(1)).alias("n"))
    per_row = per_split.groupBy(*IDENTITY).agg(F.sum("n").alias("listed"), F.count(F.lit(1)).alias("in_splits"))
    agg = per_row.agg(
        F.coalesce(F.sum("listed"), F.lit(0)).cast("long").alias("listed"),
        F.coalesce(F.sum("in_splits"), F.lit(0)).cast("long").alias("sum_split_sizes"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    )
    return agg.select(
        "listed", "sum_split_sizes", "distinct_rows",
        ((F.col("distinct_rows") == F.col("sum_split_sizes")) & (F.col("sum_split_sizes") == F.col("listed"))).alias("ok"),
    )


SPLIT_COVERAGE_SQL = """
WITH c AS (
  SELECT (SELECT COUNT(*) FROM split_assignments) AS listed,
         (SELECT COUNT(*) FROM (SELECT DISTINCT split, source_file, line_no FROM split_assignments)) AS sum_split_sizes,
         (SELECT COUNT(*) FROM (SELECT DISTINCT source_file, line_no FROM split_assignments)) AS distinct_rows)
SELECT listed, sum_split_sizes, distinct_rows, distinct_rows = sum_split_sizes AND sum_split_sizes = listed AS ok FROM c
"""


def check_split_sanity(listings: DataFrame, splits=SPLITS) -> DataFrame:
    """One row per audit check with its count and whether it passed (n = 0)."""
    named = listings.where(F.col("split").isin(*splits))
    per_split = named.groupBy("split", *IDENTITY).agg(F.count(F.lit(1)).alias("n"))
    flags = [F.max(F.when(F.col("split") == s, 1).otherwise(0)).alias(f"in_{s}") for s in splits]
    per_row = per_split.groupBy(*IDENTITY).agg(F.sum("n").alias("listed"), F.count(F.lit(1)).alias("k"), *flags)
    t, v, s = (F.col(f"in_{x}") == 1 for x in splits)
    agg = per_row.agg(
        F.count_if(t & v).alias("overlap_train_val"),
        F.count_if(t & s).alias("overlap_train_test"),
        F.count_if(v & s).alias("overlap_val_test"),
        (F.coalesce(F.sum("listed"), F.lit(0)) - F.coalesce(F.sum("k"), F.lit(0))).alias("repeated_listings"),
        (F.coalesce(F.sum("k"), F.lit(0)) - F.count(F.lit(1))).alias("uncovered"),
        F.when(F.count_if(v != s) == 0, F.lit(0)).otherwise(F.lit(1)).alias("_differ"),
    )
    checks = ["overlap_train_val", "overlap_train_test", "overlap_val_test", "repeated_listings", "uncovered"]
    rows = [F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("n")) for c in checks]
    rows.append(F.struct(F.lit("val_equals_test").alias("check"), (1 - F.col("_differ")).cast("long").alias("n")))
    return agg.select(F.explode(F.array(*rows)).alias("e")).select("e.check", "e.n", (F.col("e.n") == 0).alias("ok"))


def split_equality(listings: DataFrame, a: str = "val", b: str = "test", show: int = 20) -> DataFrame:
    """Whether two splits list the same rows as a multiset and in order, with first differences."""
    two = listings.where(F.col("split").isin(a, b))
    counted = two.groupBy(*IDENTITY).agg(F.count_if(F.col("split") == a).alias("na"), F.count_if(F.col("split") == b).alias("nb"))
    multiset = counted.agg(F.count_if(F.col("na") != F.col("nb")).alias("_mismatch"))
    at_pos = two.groupBy("position", *IDENTITY).agg(
        F.count_if(F.col("split") == a).alias("na"), F.count_if(F.col("split") == b).alias("nb")
    )
    differing = at_pos.where(F.col("na") != F.col("nb")).select("position").distinct()
    first = differing.orderBy("position").limit(show).agg(
        F.sort_array(F.collect_list("position")).alias("first_diff"), F.count(F.lit(1)).alias("_ndiff")
    )
    both = with_single_row(multiset, first)
    same_multiset = F.col("_mismatch") == 0
    return both.select(
        same_multiset.alias("same_multiset"),
        (same_multiset & (F.col("_ndiff") == 0)).alias("same_order"),
        F.coalesce(F.col("first_diff"), F.array().cast("array<bigint>")).cast("array<bigint>").alias("first_diff"),
    )


def unique_listings(listings: DataFrame) -> DataFrame:
    """Each (split, source_file, line_no) once."""
    return listings.dropDuplicates(["split", *IDENTITY])


def apply_frozen_split(listings: DataFrame, flow_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flow rows of each split (a row listed twice appears twice) and a count of unmatched listings."""
    keyed = unique_listings(listings).select("split", *IDENTITY)
    matched = keyed.join(flow_lines, IDENTITY, "inner").select("split", *IDENTITY, *FEATURES, TARGET)
    unmatched = keyed.join(flow_lines.select(*IDENTITY), IDENTITY, "left_anti").agg(F.count(F.lit(1)).alias("unmatched"))
    return matched, unmatched


def split_summary(listings: DataFrame, flow_lines: DataFrame) -> DataFrame:
    """Rows per split and binary class with '__all__' totals, infinities and largest finite value."""
    keyed = unique_listings(listings).select("split", *IDENTITY)
    rows = keyed.join(flow_lines.withColumn("_hit", F.lit(1)), IDENTITY, "left").select(
        "split",
        F.when(F.col("_hit").isNotNull(), binary_label(F.col(TARGET))).alias("label"),
        row_inf_count().alias("_inf"),
        row_max_abs_finite().alias("_max"),
    )
    cube = rows.cube("split", "label").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_inf").alias("_inf"), F.max("_max").alias("_max"),
        F.grouping("split").alias("_gs"), F.grouping("label").alias("_gl"),
    )
    split = F.when(F.col("_gs") == 1, F.lit("__all__")).otherwise(F.col("split"))
    label = F.when(F.col("_gl") == 1, F.lit("__all__")).otherwise(F.col("label"))
    is_all = F.col("_gl") == 1
    return cube.select(
        split.alias("split"), label.alias("label"), F.col("n").cast("long").alias("n"),
        F.when(is_all, F.col("_inf")).cast("long").alias("inf_count"),
        F.when(is_all, F.col("_max")).alias("max_abs_finite"),
    )
