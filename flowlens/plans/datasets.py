"""Dataset versions: build, describe, freeze and load.

A dataset version is a folder::

    rows/          Parquet, partitioned by split when the dataset is split
    label_index/   (label_name, label_idx), sorted by code point from 0
    manifest/      one JSON row: rows, features, target, classes, class counts
    quarantine/    rows held back (null labels), when any
    lines/         the input lines, each once
    profile_*/     data-quality profiles taken before sampling

Builds never overwrite: the caller names a new folder for each version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import labels as L
from flowlens.functions.values import inf_to_null
from flowlens.operators import profiling, sampling
from flowlens.operators.labels import check_known_labels, fail_if_any
from flowlens.schema import BENIGN, FEATURES, IDENTITY, TARGET

SPLIT_NAMES = ("train", "test", "full")


class DatasetError(ValueError):
    """Raised for an unknown split or labels missing from the saved index."""


def _path(root: str, part: str) -> str:
    return os.path.join(root, part)


def write_manifest(spark: SparkSession, root: str, dataset_name: str, target: str, counts: dict,
                   features=FEATURES) -> DataFrame:
    """Write and return the manifest row of a dataset version."""
    classes = sorted(counts)
    manifest = spark.createDataFrame(
        [(dataset_name, int(sum(counts.values())), len(features), target, classes, list(features),
          {c: int(counts[c]) for c in classes})],
        "dataset_name string, num_rows bigint, num_features int, target_column string, classes array<string>, "
        "features array<string>, class_counts map<string,bigint>",
    )
    manifest.coalesce(1).write.json(_path(root, "manifest"))
    return manifest


def write_label_index(spark: SparkSession, root: str, classes) -> DataFrame:
    index = spark.createDataFrame([(c, i) for i, c in enumerate(sorted(classes))], "label_name string, label_idx int")
    index.coalesce(1).write.parquet(_path(root, "label_index"))
    return index


def read_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_path(root, "rows"))


def read_label_index(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_path(root, "label_index"))


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.json(_path(root, "manifest"))


def _written_once(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The input lines as a table of their own: what finds each line once then runs once, not for every count and draw."""
    lines.write.parquet(_path(out_dir, "lines"))
    return spark.read.schema(lines.schema).parquet(_path(out_dir, "lines"))


# --- binary ------------------------------------------------------------------

def dedup_rows(lines: DataFrame, features=FEATURES, label_col: str = TARGET) -> DataFrame:
    """Collapse rows equal in the features and binary label to one, keeping the smallest identity.

    Grouping treats null as equal to null and NaN as equal to NaN, and
    normalises -0.0 to 0.0.  Output: features, binary label, group size n and
    the kept row's identity.
    """
    binary = lines.withColumn(label_col, L.binary_label(F.col(label_col)))
    groups = binary.groupBy(*features, label_col).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*IDENTITY)).alias("_keep")
    )
    return groups.select(
        *features, label_col, "n", F.col("_keep.source_file").alias("keep_file"), F.col("_keep.line_no").alias("keep_line")
    )


def build_binary_dataset(spark: SparkSession, lines: DataFrame, out_dir: str, n: int | None = 10000, seed: int = 42,
                         features=FEATURES, label_col: str = TARGET) -> DataFrame:
    """Binarize, profile, deduplicate, draw n rows per class, shuffle and save.

    The distinct-content table is written once (``distinct_rows``) and the
    duplicate profile, class counts and the draw all read it.  The written
    rows keep their identity (the kept row of each duplicate group) and a
    seeded shuffle position.  A class with fewer than n distinct rows fails
    the job before anything is sampled; ``n=None`` takes
    all distinct rows of the smaller class.
    """
    lines = _written_once(spark, lines, out_dir)
    binary = lines.withColumn(label_col, L.binary_label(F.col(label_col)))
    profiling.missing_value_profile(binary, features, label_col).write.parquet(_path(out_dir, "profile_missing"))
    dedup_rows(lines, features, label_col).write.parquet(_path(out_dir, "distinct_rows"))
    groups = spark.read.parquet(_path(out_dir, "distinct_rows"))
    groups.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.col("rows").cast("long").alias("rows"), (F.col("rows") - F.col("distinct_rows")).cast("long").alias("duplicates"),
        F.try_divide(F.lit(100.0) * (F.col("rows") - F.col("distinct_rows")), F.col("rows")).alias("pct"),
    ).write.parquet(_path(out_dir, "profile_duplicates"))
    distinct_rows = groups.select(
        F.col("keep_file").alias("source_file"), F.col("keep_line").alias("line_no"), *features, label_col
    )
    counts = sampling.class_counts(distinct_rows, label_col)
    if n is None:
        n = min(counts.values())
    short = {c: k for c, k in counts.items() if k < n}
    if short:
        raise sampling.QuotaError(f"classes with fewer than {n} distinct rows: {short}")
    drawn = sampling.draw_quota(distinct_rows, label_col, {c: n for c in counts}, seed=seed, purpose="balanced",
                                counts=counts)
    shuffled = sampling.seeded_shuffle(drawn, seed=seed)
    shuffled.write.parquet(_path(out_dir, "rows"))
    write_label_index(spark, out_dir, sorted({BENIGN, "ATTACK"}))
    write_manifest(spark, out_dir, "binary_v1", label_col, {c: n for c in counts}, features)
    return read_rows(spark, out_dir)


# --- grouped and fine --------------------------------------------------------

def _quarantine(spark: SparkSession, lines: DataFrame, out_dir: str, label_col: str) -> DataFrame:
    lines = _written_once(spark, lines, out_dir)
    lines.where(F.col(label_col).isNull()).write.parquet(_path(out_dir, "quarantine"))
    kept = lines.where(F.col(label_col).isNotNull())
    check_known_labels(kept, label_col)
    return kept


def build_grouped_dataset(spark: SparkSession, lines: DataFrame, out_dir: str, seed: int = 42,
                          test_fraction: float = 0.2, label_col: str = TARGET) -> DataFrame:
    """Map to families, rebalance against benign, merge rare families, split and save.

    Null labels are quarantined; any other unknown label fails the job.  All
    benign rows are kept; family g keeps max(1, round_half_even(n_g / A * B))
    rows.  The split is a stratified holdout on final_label.
    """
    labelled = _quarantine(spark, lines, out_dir, label_col).withColumn(
        "grouped_label", L.grouped_label(F.col(label_col))
    )
    sampled, counts, quotas = sampling.proportional_downsample(labelled, "grouped_label", BENIGN, seed=seed)
    final = sampled.withColumn("final_label", L.merge_rare(F.col("grouped_label")))
    final_counts: dict = {}
    for g, q in quotas.items():
        key = "Rare" if g in ("BruteForce", "Web") else g
        final_counts[key] = final_counts.get(key, 0) + q
    split, _, _ = sampling.stratified_holdout(final, "final_label", test_fraction, counts=final_counts, seed=seed,
                                              purpose="test")
    split.select(*IDENTITY, *FEATURES, label_col, "grouped_label", "final_label", "split").write.partitionBy(
        "split"
    ).parquet(_path(out_dir, "rows"))
    write_label_index(spark, out_dir, final_counts)
    write_manifest(spark, out_dir, "multiclass_v1", "final_label", final_counts)
    return read_rows(spark, out_dir)


def build_fine_dataset(spark: SparkSession, lines: DataFrame, out_dir: str, seed: int = 42,
                       test_fraction: float = 0.2, label_col: str = TARGET) -> DataFrame:
    """Rebalance the raw labels against benign, split 80/20 stratified and save."""
    labelled = _quarantine(spark, lines, out_dir, label_col)
    sampled, counts, quotas = sampling.proportional_downsample(labelled, label_col, BENIGN, seed=seed)
    split, _, _ = sampling.stratified_holdout(sampled, label_col, test_fraction, counts=dict(quotas), seed=seed,
                                              purpose="test")
    split.select(*IDENTITY, *FEATURES, label_col, "split").write.partitionBy("split").parquet(_path(out_dir, "rows"))
    write_label_index(spark, out_dir, quotas)
    write_manifest(spark, out_dir, "multiclass_33_v1", label_col, quotas)
    return read_rows(spark, out_dir)


def dataset_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """One row per class of a built dataset with its index and row count."""
    m = read_manifest(spark, dataset_dir)
    entries = m.select(
        "dataset_name", F.col("num_rows").cast("long").alias("num_rows"), F.col("num_features").cast("int").alias("num_features"),
        "target_column", F.explode(F.map_entries(F.from_json(F.to_json("class_counts"), "map<string,bigint>"))).alias("e"),
    )
    index = read_label_index(spark, dataset_dir)
    return entries.select(
        "dataset_name", "num_rows", "num_features", "target_column",
        F.col("e.key").alias("class_name"), F.col("e.value").cast("long").alias("class_rows"),
    ).join(F.broadcast(index), F.col("class_name") == F.col("label_name")).select(
        "dataset_name", "num_rows", "num_features", "target_column", "class_name",
        F.col("label_idx").cast("int").alias("class_idx"), "class_rows",
    )


def load_dataset_split(spark: SparkSession, dataset_dir: str, split: str, target: str = "final_label",
                       features=FEATURES) -> DataFrame:
    """One split (train, test or full) as identity, features in order (±inf as null) and label_idx."""
    if split not in SPLIT_NAMES:
        raise DatasetError(f"unknown split {split!r}; expected one of {SPLIT_NAMES}")
    rows = read_rows(spark, dataset_dir)
    if split != "full":
        rows = rows.where(F.col("split") == split)
    index = F.broadcast(read_label_index(spark, dataset_dir).select(F.col("label_name").alias("_l"), "label_idx"))
    fail_if_any(rows.select(target).distinct().join(index, F.col(target) == F.col("_l"), "left_anti"), "labels missing from the index")
    return rows.join(index, F.col(target) == F.col("_l")).select(
        *IDENTITY, *[inf_to_null(c).alias(c) for c in features], F.col("label_idx").cast("int").alias("label_idx")
    )


# --- frozen split ------------------------------------------------------------

def freeze_binary_split(spark: SparkSession, dataset: DataFrame, out_dir: str, seed: int = 42,
                        label_col: str = TARGET) -> DataFrame:
    """Freeze a stratified 70/15/15 membership with 0-based positions by row key.

    Held-out sizes are truncated as int(0.30 N) and int(0.15 N).  Writes the
    membership and a split summary, and fails if splits overlap or miss rows.
    """
    counts = sampling.class_counts(dataset, label_col)
    total = sum(counts.values())
    n_temp, n_test = int(0.30 * total), int(0.15 * total)
    first, _, keep = sampling.stratified_holdout(dataset, label_col, n_holdout=n_temp, seed=seed, purpose="temp",
                                                 kept="train", held="temp", split_col="_s1", counts=counts)
    temp_counts = {c: counts[c] - keep[c] for c in counts}
    temp = first.where(F.col("_s1") == "temp").drop("_s1")
    second, _, _ = sampling.stratified_holdout(temp, label_col, n_holdout=n_test, seed=seed, purpose="test",
                                               kept="val", held="test", counts=temp_counts)
    train = first.where(F.col("_s1") == "train").drop("_s1").withColumn("split", F.lit("train"))
    member = train.unionByName(second)
    positioned = sampling.key_positions(member, "split")
    positioned.select(*IDENTITY, "split", "position", label_col, *FEATURES).write.partitionBy("split").parquet(
        _path(out_dir, "membership_rows")
    )
    membership = spark.read.parquet(_path(out_dir, "membership_rows"))
    summary = membership.groupBy("split", label_col).agg(
        F.count(F.lit(1)).alias("n"), F.sum(profiling.row_inf_count()).alias("inf_count"),
        F.max(profiling.row_max_abs_finite()).alias("max_abs_finite"),
    )
    summary.write.parquet(_path(out_dir, "split_summary"))
    check = membership.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("k")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("k").alias("max_k")
    ).first()
    if check["rows"] != total or (check["max_k"] or 0) > 1:
        raise DatasetError(f"frozen split overlaps or misses rows: {check['rows']} of {total}, max listings {check['max_k']}")
    membership.select(*IDENTITY, "split", "position").write.parquet(_path(out_dir, "membership"))
    return spark.read.parquet(_path(out_dir, "membership"))
