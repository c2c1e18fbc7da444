"""Exact, repeatable sampling and splitting.

Every draw orders rows by a seeded 64-bit hash of their key, so the same seed
and input give the same rows whatever the partitioning or file order.  Ranks
within a class are computed without sending a whole class to one task: rows
are spread over hash buckets, bucket sizes per class are counted (a table of
classes x buckets), their running offsets are joined back, and only a
bucket's rows are sorted together.  A class that holds a third of the table
is therefore split over all buckets.

Per-class quotas come from class counts: one number per class, worked out on the
driver and joined back as a small table, which Spark broadcasts while it is small.
Rows are compared with the hash of the last row that their class's quota takes, so a
draw or a split moves hashes between tasks, never whole rows.
"""

from __future__ import annotations

import math
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.schema import IDENTITY

DEFAULT_SEED = 42
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 64
QUOTA_BUCKETS = 4096  # ranges of the hash among which the end of a quota is looked up


class QuotaError(ValueError):
    """Raised when a class cannot supply the rows its quota asks for."""


def hash_key(seed: int, purpose: str, key_cols) -> Column:
    """Seeded hash of a row key; a different purpose gives an independent order."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(c) for c in key_cols])


def buckets_for(largest_group: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hash buckets so that one (group, bucket) holds about ``rows_per_bucket`` rows at most."""
    return max(MIN_BUCKETS, -(-int(largest_group) // rows_per_bucket))


def hash_bucket(h: str, n_buckets: int) -> Column:
    """Which of ``n_buckets`` equal ranges a 64-bit hash is in; it never decreases as the hash grows."""
    return F.least(F.floor((F.col(h) / F.lit(2.0**64) + 0.5) * n_buckets), F.lit(n_buckets - 1))


def ranked(df: DataFrame, group_cols, key_cols=IDENTITY, seed: int = DEFAULT_SEED, purpose: str = "rank",
           n_buckets: int | None = None, rank_col: str = "_rank") -> DataFrame:
    """Add a 0-based rank within ``group_cols`` in a seeded pseudo-random order.

    Ranks are exact and dense (0 .. n-1 per group).  The key columns must
    identify rows; they also break hash ties.  Rows are numbered inside their
    (group, hash bucket); bucket sizes are counted from the keys alone, so whole
    rows are shuffled once and the small offsets table is joined back.
    Without ``n_buckets`` the largest group is counted first and buckets are
    sized to hold about a million rows each.  Buckets are ranges of the hash, so
    the ranks do not depend on their number.
    """
    group_cols = list(group_cols)
    if n_buckets is None:
        largest = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0
        n_buckets = buckets_for(largest)
    hashed = df.withColumn("_h", hash_key(seed, purpose, key_cols)).withColumn("_b", hash_bucket("_h", n_buckets))
    sizes = hashed.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_c"))
    if not group_cols:
        hashed = hashed.repartitionByRange("_b")  # tasks, and so files, follow the order of the ranks
    within = Window.partitionBy(*group_cols, "_b").orderBy("_h", *key_cols)
    numbered = hashed.withColumn("_rn", F.row_number().over(within))
    running = Window.partitionBy(*group_cols).orderBy("_b")
    renamed = [F.col(g).alias(f"_g{i}") for i, g in enumerate(group_cols)]
    offsets = sizes.select(*renamed, F.col("_b").alias("_ob"), (F.sum("_c").over(running) - F.col("_c")).alias("_off"))
    cond = F.col("_b") == F.col("_ob")
    for i, g in enumerate(group_cols):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    # One row for each group and bucket is broadcast, so the rows stay where they were numbered.
    out = numbered.join(F.broadcast(offsets), cond, "inner").withColumn(rank_col, F.col("_off") + F.col("_rn") - F.lit(1))
    return out.drop("_h", "_b", "_rn", "_ob", "_off", *[f"_g{i}" for i in range(len(group_cols))])


def class_counts(df: DataFrame, class_col: str) -> dict:
    """Rows per class, collected: one number per class."""
    return {r[0]: int(r[1]) for r in df.groupBy(class_col).agg(F.count(F.lit(1)).alias("n")).collect()}


def with_class_value(df: DataFrame, class_col: str, classes: list, values: list, name: str) -> DataFrame:
    """Add a whole number given for each class; null for other classes."""
    kind = df.schema[class_col].dataType
    # From a pandas frame, Spark knows the table's size and can broadcast it.
    rows = pd.DataFrame({"_of": pd.Series(classes, dtype=object), name: pd.Series(values, dtype="int64")})
    table = df.sparkSession.createDataFrame(rows, T.StructType().add("_of", kind).add(name, T.LongType()))
    return df.join(table, F.col(class_col).eqNullSafe(F.col("_of")), "left").drop("_of")


def last_hashes(df: DataFrame, class_col: str, quotas: dict, key: Column) -> list:
    """For each class with a quota: the hash of the last row taken, and whether the quota ends with that hash.

    Hashes are counted by range first; only those of the range where a quota ends are put in order.
    """
    hashes = df.select(F.col(class_col).alias("_class"), key.alias("_h")).withColumn("_b", hash_bucket("_h", QUOTA_BUCKETS))
    sizes = hashes.groupBy("_class", "_b").agg(F.count(F.lit(1)).alias("_c"))
    whole = Window.partitionBy("_class")
    ends = with_class_value(sizes.select("*", F.sum("_c").over(whole.orderBy("_b")).alias("_to"), F.sum("_c").over(whole).alias("_all")),
                            "_class", list(quotas), list(quotas.values()), "_quota")
    taken = F.least("_quota", "_all")
    holding = ends.where(F.col("_quota").isNotNull() & (F.col("_to") - F.col("_c") < taken) & (taken <= F.col("_to"))).select(
        F.col("_class").alias("_of"), F.col("_b").alias("_ob"), (F.col("_to") - F.col("_c")).alias("_before"), taken.alias("_taken"))
    # At most one row for each class is broadcast.
    near = hashes.join(F.broadcast(holding), F.col("_class").eqNullSafe(F.col("_of")) & (F.col("_b") == F.col("_ob")))
    counted = near.groupBy("_class", "_h", "_before", "_taken").agg(F.count(F.lit(1)).alias("_n"))
    upto = counted.withColumn("_to", F.col("_before") + F.sum("_n").over(whole.orderBy("_h")))
    return upto.where((F.col("_to") - F.col("_n") < F.col("_taken")) & (F.col("_taken") <= F.col("_to"))).select(
        "_class", "_h", (F.col("_to") == F.col("_taken")).alias("exact")).collect()


def within_quota(df: DataFrame, class_col: str, quotas: dict, key_cols, seed: int, purpose: str, n_buckets: int | None,
                 name: str) -> DataFrame:
    """Add ``name``: whether the row's rank in its class is below the class's quota; classes without one have none."""
    key = hash_key(seed, purpose, key_cols)
    last = last_hashes(df, class_col, quotas, key)
    if all(r["exact"] for r in last):
        joined = with_class_value(df, class_col, [r["_class"] for r in last], [r["_h"] for r in last], "_last")
        return joined.withColumn(name, F.coalesce(key <= F.col("_last"), F.lit(False))).drop("_last")
    # Rows with equal hashes lie on both sides of a quota's end: only their ranks tell them apart.
    joined = with_class_value(ranked(df, [class_col], key_cols, seed, purpose, n_buckets), class_col, list(quotas),
                              list(quotas.values()), "_quota")
    return joined.withColumn(name, F.col("_rank") < F.coalesce("_quota", F.lit(0))).drop("_quota", "_rank")


def literal_lookup(mapping: dict, key: Column, default=None) -> Column:
    """Look a key up in a small literal map."""
    if not mapping:
        return F.lit(default)
    m = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    value = F.try_element_at(m, key)
    return value if default is None else F.coalesce(value, F.lit(default))


# --- quota rules -------------------------------------------------------------

def proportional_quotas(counts: dict, benign: str = "BENIGN") -> dict:
    """Keep every benign row; each other class keeps max(1, round_half_even(n / A * B)).

    Computed in doubles, division first, as the rule is stated; Python's
    ``round`` is half-to-even.  Quotas are not adjusted to add up.
    """
    b = counts.get(benign, 0)
    a = sum(n for c, n in counts.items() if c != benign)
    quotas = {}
    for c, n in counts.items():
        quotas[c] = n if c == benign else max(1, round(n / a * b))
    return quotas


def holdout_size(n: int, fraction: float) -> int:
    """Rows held out of n for a fraction: ceil(f * n), in doubles."""
    return int(math.ceil(fraction * n))


def holdout_keep_counts(counts: dict, n_holdout: int) -> dict:
    """Kept rows per class for a stratified holdout of ``n_holdout`` rows.

    Class c first keeps floor(n_c * K / N) rows (K = N - n_holdout, exact
    integers); the remaining kept rows go one each to the largest remainders,
    ties by class name.  The rest of each class is held out.
    """
    total = sum(counts.values())
    keep = total - n_holdout
    if total == 0:
        return {c: 0 for c in counts}
    base = {c: n * keep // total for c, n in counts.items()}
    remainder = {c: n * keep % total for c, n in counts.items()}
    spare = keep - sum(base.values())
    for c in sorted(counts, key=lambda c: (-remainder[c], c))[:spare]:
        base[c] += 1
    return base


# --- operators ---------------------------------------------------------------

def draw_quota(df: DataFrame, class_col: str, quotas: dict, key_cols=IDENTITY, seed: int = DEFAULT_SEED,
               purpose: str = "sample", n_buckets: int | None = None, counts: dict | None = None) -> DataFrame:
    """Keep exactly quotas[c] rows of each class c, chosen by seeded hash rank."""
    if n_buckets is None and counts is not None:
        n_buckets = buckets_for(max(counts.values(), default=0))
    return within_quota(df, class_col, quotas, key_cols, seed, purpose, n_buckets, "_drawn").where("_drawn").drop("_drawn")


def balanced_sample(df: DataFrame, class_col: str, n: int, key_cols=IDENTITY, seed: int = DEFAULT_SEED,
                    n_buckets: int | None = None) -> DataFrame:
    """Exactly n rows of every class without replacement; a smaller class fails."""
    counts = class_counts(df, class_col)
    short = {c: k for c, k in counts.items() if k < n}
    if short:
        raise QuotaError(f"classes with fewer than {n} rows: {short}")
    return draw_quota(df, class_col, {c: n for c in counts}, key_cols, seed, "balanced", n_buckets, counts)


def proportional_downsample(df: DataFrame, class_col: str, benign: str = "BENIGN", key_cols=IDENTITY,
                            seed: int = DEFAULT_SEED, n_buckets: int | None = None,
                            cap: bool = False) -> tuple[DataFrame, dict, dict]:
    """Keep all benign rows and a proportional quota of every other class.

    Returns the sample, the class counts and the quotas.  A quota above the
    class size fails unless ``cap`` is set, in which case the class is kept whole.
    """
    counts = class_counts(df, class_col)
    quotas = proportional_quotas(counts, benign)
    over = {c: (q, counts[c]) for c, q in quotas.items() if q > counts[c]}
    if over and not cap:
        raise QuotaError(f"quota above class size (quota, rows): {over}")
    quotas = {c: min(q, counts[c]) for c, q in quotas.items()}
    return draw_quota(df, class_col, quotas, key_cols, seed, "downsample", n_buckets, counts), counts, quotas


def quota_table(spark, counts: dict, quotas: dict, class_name: str = "label") -> DataFrame:
    return spark.createDataFrame(
        [(c, counts[c], quotas[c]) for c in counts], f"{class_name} string, class_rows bigint, quota bigint"
    )


def stratified_holdout(df: DataFrame, class_col: str, fraction: float | None = None, n_holdout: int | None = None,
                       key_cols=IDENTITY, seed: int = DEFAULT_SEED, purpose: str = "holdout",
                       kept: str = "train", held: str = "test", split_col: str = "split",
                       counts: dict | None = None, n_buckets: int | None = None) -> tuple[DataFrame, dict, dict]:
    """Assign every row to ``kept`` or ``held`` with exact per-class counts.

    Give either a fraction (held out = ceil(f * N)) or a held-out row count.
    Returns the assigned rows, the class counts and the kept count per class.
    """
    if counts is None:
        counts = class_counts(df, class_col)
    total = sum(counts.values())
    if n_holdout is None:
        n_holdout = holdout_size(total, fraction)
    keep = holdout_keep_counts(counts, n_holdout)
    if n_buckets is None:
        n_buckets = buckets_for(max(counts.values(), default=0))
    placed = within_quota(df, class_col, keep, key_cols, seed, purpose, n_buckets, "_kept")
    assigned = placed.withColumn(split_col, F.when(F.col("_kept"), F.lit(kept)).otherwise(F.lit(held))).drop("_kept")
    return assigned, counts, keep


def stratified_three_way(df: DataFrame, class_col: str, test_fraction: float = 0.2, val_fraction: float = 0.2,
                         key_cols=IDENTITY, seed: int = DEFAULT_SEED, split_col: str = "split",
                         n_buckets: int | None = None) -> DataFrame:
    """Two holdouts in a row: test from all rows, then val from the kept rows."""
    first, counts, keep = stratified_holdout(df, class_col, test_fraction, key_cols=key_cols, seed=seed,
                                             purpose="test", kept="train", held="test", split_col="_s1",
                                             n_buckets=n_buckets)
    kept_counts = {c: k for c, k in keep.items()}
    n_val = holdout_size(sum(kept_counts.values()), val_fraction)
    keep2 = holdout_keep_counts(kept_counts, n_val)
    if n_buckets is None:
        n_buckets = buckets_for(max(kept_counts.values(), default=0))
    placed = within_quota(first.where(F.col("_s1") == "train").drop("_s1"), class_col, keep2, key_cols, seed, "val", n_buckets, "_kept")
    second = placed.withColumn(split_col, F.when(F.col("_kept"), F.lit("train")).otherwise(F.lit("val"))).drop("_kept")
    tests = first.where(F.col("_s1") == "test").withColumn(split_col, F.lit("test")).drop("_s1")
    return second.unionByName(tests)


def stratified_kfold(df: DataFrame, class_col: str, k: int = 3, key_cols=IDENTITY, seed: int = DEFAULT_SEED,
                     fold_col: str = "fold", n_buckets: int | None = None) -> DataFrame:
    """Fold ids 0..k-1; fold sizes within a class differ by at most one."""
    if n_buckets is None:
        n_buckets = buckets_for(max(class_counts(df, class_col).values(), default=0))
    r = ranked(df, [class_col], key_cols, seed, "kfold", n_buckets)
    return r.withColumn(fold_col, F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank")


def seeded_shuffle(df: DataFrame, key_cols=IDENTITY, seed: int = DEFAULT_SEED, position_col: str = "position",
                   n_buckets: int | None = None) -> DataFrame:
    """A reproducible permutation: positions 0..N-1, each once."""
    return ranked(df, [], key_cols, seed, "shuffle", n_buckets, rank_col=position_col)


def split_counts(assigned: DataFrame, class_col: str, splits: list[str], split_col: str = "split") -> DataFrame:
    """Per-class rows and rows per split, as one wide row per class."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(F.col(split_col) == s).alias(s) for s in splits]
    return assigned.groupBy(F.col(class_col).alias("class")).agg(*aggs)


def key_positions(df: DataFrame, group_col: str, file_col: str = "source_file", line_col: str = "line_no",
                  position_col: str = "position", lines_per_bucket: int = 1 << 20) -> DataFrame:
    """0-based rank by (file, line) within each group, without a single-task sort.

    Rows are counted per (group, file, line bucket); running offsets over that
    small table are joined back and only a bucket's rows are ordered together,
    so a file holding a third of the rows is still spread over many tasks.
    """
    b = F.floor(F.col(line_col) / F.lit(lines_per_bucket))
    keyed = df.withColumn("_lb", b)
    counts = keyed.groupBy(group_col, file_col, "_lb").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(group_col).orderBy(file_col, "_lb")
    offsets = counts.select(
        F.col(group_col).alias("_og"), F.col(file_col).alias("_of"), F.col("_lb").alias("_olb"),
        (F.sum("_c").over(running) - F.col("_c")).alias("_off"),
    )
    cond = (
        F.col(group_col).eqNullSafe(F.col("_og")) & (F.col(file_col) == F.col("_of")) & (F.col("_lb") == F.col("_olb"))
    )
    joined = keyed.join(F.broadcast(offsets), cond)  # one row for each group, file and about a million lines
    within = Window.partitionBy(group_col, file_col, "_lb").orderBy(line_col)
    out = joined.withColumn(position_col, F.col("_off") + F.row_number().over(within) - F.lit(1))
    return out.drop("_lb", "_og", "_of", "_olb", "_off")
