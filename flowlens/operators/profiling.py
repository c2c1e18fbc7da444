"""Data-quality profiles of a flow table.

Every profile is a single aggregate pass (or one shuffle of distinct values)
over the table; per-column results are turned into rows afterwards, so the
width of the table never multiplies the number of scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.values import (
    finite_or_null,
    is_missing,
    normalized,
)
from flowlens.schema import FEATURES, IDENTITY, TARGET, TARGET_CANDIDATES


def _rows_of(columns: list[str], value_of) -> F.Column:
    """Explode one aggregated row into (column, position, value) rows."""
    return F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.lit(i + 1).alias("position"),
                    value_of(c).alias("value"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )


def class_distribution(flows: DataFrame, label_col: str = TARGET) -> DataFrame:
    """Rows and share per label, largest first; null labels form their own row."""
    counts = flows.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    order = Window.orderBy(F.desc("n"), F.col(label_col).asc_nulls_last())
    return counts.select(
        F.col(label_col).alias("label"),
        "n",
        (F.lit(100.0) * F.col("n") / F.sum("n").over(everything)).alias("pct"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


CLASS_DISTRIBUTION_SQL = """
SELECT label, n, 100.0 * n / SUM(n) OVER () AS pct,
       CAST(ROW_NUMBER() OVER (ORDER BY n DESC, label ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT label, COUNT(*) AS n FROM flow_records GROUP BY label)
"""


def imbalance_check(flows: DataFrame, label_col: str = TARGET, threshold_pct: float = 80.0) -> DataFrame:
    """The dominant label, its share, and whether it exceeds the threshold."""
    top = class_distribution(flows, label_col).where(F.col("rank") == 1)
    return top.select(
        F.col("label").alias("dominant_label"),
        F.col("pct").alias("dominant_pct"),
        (F.col("pct") > F.lit(threshold_pct)).alias("imbalanced"),
    )


IMBALANCE_CHECK_SQL = """
SELECT label AS dominant_label, pct AS dominant_pct, pct > 80 AS imbalanced
FROM (""" + CLASS_DISTRIBUTION_SQL + """) WHERE rank = 1
"""


def missing_value_profile(flows: DataFrame, features=FEATURES, label_col: str = TARGET) -> DataFrame:
    """Missing (null or NaN) values per column, with a 2-decimal percentage."""
    columns = list(features) + [label_col]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_missing(c)).alias(c) for c in features]
    aggs += [F.count_if(F.col(label_col).isNull()).alias(label_col)]
    row = flows.agg(*aggs)
    long = row.select("_rows", _rows_of(columns, F.col).alias("e")).select(
        "_rows", F.col("e.column").alias("column"), F.col("e.value").alias("missing")
    )
    order = Window.orderBy(F.desc("missing"), F.asc("column"))
    return long.where(F.col("missing") > 0).select(
        "column",
        "missing",
        F.bround(F.lit(100.0) * F.col("missing") / F.col("_rows"), 2).alias("pct"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def _missing_sql() -> str:
    parts = [
        f"SELECT '{c}' AS \"column\", COUNT(*) FILTER (WHERE \"{c}\" IS NULL OR isnan(\"{c}\")) AS missing, COUNT(*) AS rows FROM flow_records"
        for c in FEATURES
    ]
    parts.append("SELECT 'label' AS \"column\", COUNT(*) FILTER (WHERE label IS NULL) AS missing, COUNT(*) AS rows FROM flow_records")
    return (
        "SELECT \"column\", missing, round_even(100.0 * missing / rows, 2) AS pct, "
        "CAST(ROW_NUMBER() OVER (ORDER BY missing DESC, \"column\") AS INTEGER) AS rank FROM ("
        + " UNION ALL ".join(parts)
        + ") WHERE missing > 0"
    )


MISSING_VALUE_PROFILE_SQL = _missing_sql()


def duplicate_profile(flows: DataFrame, features=FEATURES, label_col: str = TARGET) -> DataFrame:
    """Rows that repeat an earlier row over all data columns (identity ignored)."""
    groups = flows.groupBy(*features, label_col).agg(F.count(F.lit(1)).alias("c"))
    totals = groups.agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    dup = F.col("rows") - F.col("distinct_rows")
    return totals.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(dup, F.lit(0)).cast("long").alias("duplicates"),
        F.coalesce(F.try_divide(F.lit(100.0) * dup, F.col("rows")), F.lit(0.0)).alias("pct"),
    )


DUPLICATE_PROFILE_SQL = (
    "SELECT CAST(SUM(c) AS BIGINT) AS rows, CAST(SUM(c) - COUNT(*) AS BIGINT) AS duplicates, "
    "100.0 * (SUM(c) - COUNT(*)) / SUM(c) AS pct FROM (SELECT COUNT(*) AS c FROM flow_records GROUP BY "
    + ", ".join(f'"{c}"' for c in FEATURES + ["label"])
    + ")"
)


HASH_BUCKETS = 1 << 15  # bits of the map kept for each column


def low_cardinality_columns(flows: DataFrame, k: int = 10, features=FEATURES, label_col: str = TARGET) -> DataFrame:
    """The k columns with the fewest distinct non-missing values.

    The hash buckets that a column's values fill are never more than its distinct values,
    and one pass marks them for all columns in small bitmaps.  Only columns that can still
    be among the k lowest have their distinct values counted one by one.
    """
    names = [*features, label_col]
    value = {c: F.when(~F.isnan(c), normalized(c)) for c in features} | {label_col: F.col(label_col)}
    bucket = {c: F.when(v.isNotNull(), F.pmod(F.xxhash64(v), F.lit(HASH_BUCKETS)) + 1) for c, v in value.items()}
    least = flows.agg(*[F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(bucket[c]))).alias(c) for c in names]).first().asDict()

    def exact(columns: list[str]) -> dict[str, int]:
        found = {label_col: flows.agg(F.count_distinct(label_col)).first()[0]} if label_col in columns else {}
        if numbers := [F.struct(F.lit(c).alias("column"), value[c].alias("v")) for c in columns if c != label_col]:
            cells = flows.select(F.explode(F.array(*numbers)).alias("e")).select("e.*").where("v is not null").distinct()
            found |= {r["column"]: r["count"] for r in cells.groupBy("column").count().collect()}
        return {c: found.get(c, 0) for c in columns}

    counts = exact(sorted(names, key=least.get)[:k])
    others = [c for c in names if c not in counts and least[c] <= max(counts.values())]
    counts |= exact(others) if others else {}
    ranked = sorted(counts.items(), key=lambda item: (item[1], item[0]))[:k]
    return flows.sparkSession.createDataFrame([(r, c, n) for r, (c, n) in enumerate(ranked, 1)], "rank int, column string, n_distinct long")


def _low_card_sql() -> str:
    parts = [
        f"SELECT '{c}' AS \"column\", COUNT(DISTINCT \"{c}\" + 0.0) FILTER (WHERE NOT isnan(\"{c}\")) AS n_distinct FROM flow_records"
        for c in FEATURES
    ]
    parts.append("SELECT 'label' AS \"column\", COUNT(DISTINCT label) AS n_distinct FROM flow_records")
    return (
        "SELECT * FROM (SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_distinct, \"column\") AS INTEGER) AS rank, \"column\", "
        "CAST(n_distinct AS BIGINT) AS n_distinct FROM (" + " UNION ALL ".join(parts) + ")) WHERE rank <= 10"
    )


LOW_CARDINALITY_COLUMNS_SQL = _low_card_sql()


def infinity_profile(flows: DataFrame, features=FEATURES) -> DataFrame:
    """+inf and -inf counts per feature (non-zero only) and a '__all__' total row."""
    aggs = []
    for c in features:
        aggs.append(F.count_if(F.col(c) == F.lit(float("inf"))).alias(f"p_{c}"))
        aggs.append(F.count_if(F.col(c) == F.lit(float("-inf"))).alias(f"n_{c}"))
    row = flows.agg(*aggs)
    long = row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col(f"p_{c}").alias("pos_inf"),
                        F.col(f"n_{c}").alias("neg_inf"),
                    )
                    for c in features
                ]
            )
        ).alias("e")
    ).select("e.*").withColumn("total", F.col("pos_inf") + F.col("neg_inf"))
    order = Window.orderBy(F.desc("total"), F.asc("column"))
    per_column = long.where(F.col("total") > 0).withColumn("rank", F.row_number().over(order).cast("int"))
    overall = long.agg(
        F.lit("__all__").alias("column"),
        F.sum("pos_inf").cast("long").alias("pos_inf"),
        F.sum("neg_inf").cast("long").alias("neg_inf"),
        F.sum("total").cast("long").alias("total"),
        F.lit(0).alias("rank"),
    )
    return per_column.unionByName(overall)


def _inf_sql() -> str:
    parts = [
        f"SELECT '{c}' AS \"column\", COUNT(*) FILTER (WHERE \"{c}\" = 'inf'::DOUBLE) AS pos_inf, "
        f"COUNT(*) FILTER (WHERE \"{c}\" = '-inf'::DOUBLE) AS neg_inf FROM flow_records"
        for c in FEATURES
    ]
    base = "(" + " UNION ALL ".join(parts) + ")"
    return (
        "SELECT \"column\", CAST(pos_inf AS BIGINT) AS pos_inf, CAST(neg_inf AS BIGINT) AS neg_inf, "
        "CAST(pos_inf + neg_inf AS BIGINT) AS total, "
        "CAST(ROW_NUMBER() OVER (ORDER BY pos_inf + neg_inf DESC, \"column\") AS INTEGER) AS rank "
        f"FROM {base} WHERE pos_inf + neg_inf > 0 "
        "UNION ALL SELECT '__all__', CAST(SUM(pos_inf) AS BIGINT), CAST(SUM(neg_inf) AS BIGINT), "
        f"CAST(SUM(pos_inf + neg_inf) AS BIGINT), 0 FROM {base}"
    )


INFINITY_PROFILE_SQL = _inf_sql()


def row_inf_count(features=FEATURES) -> F.Column:
    """Number of infinite feature values in a row."""
    return sum((F.when(F.abs(F.col(c)) == F.lit(float("inf")), 1).otherwise(0) for c in features), F.lit(0))


def row_max_abs_finite(features=FEATURES) -> F.Column:
    """Largest finite magnitude among a row's features (null if none)."""
    return F.greatest(*[F.abs(finite_or_null(c)) for c in features])


def max_abs_finite(flows: DataFrame, features=FEATURES) -> DataFrame:
    """Largest finite |value| over all features, with the first column holding it."""
    row = flows.agg(*[F.max(F.abs(finite_or_null(c))).alias(c) for c in features])
    top = F.greatest(*[F.col(c) for c in features])
    holder = F.coalesce(*[F.when(F.col(c) == top, F.lit(c)) for c in features])
    return row.select(top.alias("max_abs"), holder.alias("column"))


def _max_abs_sql() -> str:
    parts = [
        f"SELECT {i} AS pos, '{c}' AS col, MAX(abs(\"{c}\")) FILTER "
        f"(WHERE NOT isnan(\"{c}\") AND abs(\"{c}\") != 'inf'::DOUBLE) AS m FROM flow_records"
        for i, c in enumerate(FEATURES)
    ]
    return (
        "WITH per_column AS (" + " UNION ALL ".join(parts) + ") "
        "SELECT (SELECT MAX(m) FROM per_column) AS max_abs, "
        "(SELECT col FROM per_column WHERE m = (SELECT MAX(m) FROM per_column) ORDER BY pos LIMIT 1) AS \"column\""
    )


MAX_ABS_FINITE_SQL = _max_abs_sql()


def detect_target(columns: list[str]) -> str | None:
    """The first present target candidate column, or None."""
    for c in TARGET_CANDIDATES:
        if c in columns:
            return c
    return None


def dataset_overview(flows: DataFrame, identity=IDENTITY) -> DataFrame:
    """One row per column: position, Spark type, plus table shape and target."""
    fields = flows.schema.fields
    names = [f.name for f in fields]
    target = detect_target(names)
    n_features = len([c for c in names if c not in identity and c != target])
    columns = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    shape = flows.agg(F.count(F.lit(1)).alias("rows"))
    return shape.select(F.explode(columns).alias("e"), "rows").select(
        "e.column",
        "e.position",
        "e.data_type",
        "rows",
        F.lit(len(names)).alias("n_columns"),
        F.lit(target).cast("string").alias("target"),
        F.lit(n_features).alias("n_features"),
    )


def schema_alignment_rows(columns: list[str], features=FEATURES, target: str = TARGET) -> list[tuple[str, str]]:
    """(column, status) for every declared or present column name."""
    present = set(columns)
    declared = list(features)
    rows = [(c, "ok" if c in present else "missing") for c in declared]
    rows.append((target, "ok" if target in present else "missing_target"))
    rows += [(c, "extra") for c in columns if c not in set(declared) and c != target]
    return rows


def schema_alignment(spark: SparkSession, table: DataFrame, features=FEATURES, target: str = TARGET,
                     strict: bool = False) -> DataFrame:
    """Compare a table's columns with the declared features and target.

    In strict mode a missing feature or target fails; extra columns never do.
    """
    rows = schema_alignment_rows(table.columns, features, target)
    missing = [c for c, s in rows if s in ("missing", "missing_target")]
    if strict and missing:
        raise ValueError(f"missing declared columns: {missing}")
    return spark.createDataFrame(rows, "column string, status string")


def approx_feature_quantiles(flows: DataFrame, features=FEATURES, accuracy: int = 10000) -> DataFrame:
    """Exact finite-value count and approximate quartiles of each feature.

    ``percentile_approx`` keeps a bounded sketch per column, so this runs in one
    pass whatever the table size; the rank error is at most 1/accuracy.
    """
    aggs = []
    for c in features:
        aggs.append(F.count(finite_or_null(c)).alias(f"n_{c}"))
        aggs.append(F.percentile_approx(finite_or_null(c), [0.25, 0.5, 0.75], accuracy).alias(f"q_{c}"))
    row = flows.agg(*aggs)
    long = row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(c).alias("feature"),
                        F.col(f"n_{c}").alias("n"),
                        F.col(f"q_{c}").alias("q"),
                    )
                    for i, c in enumerate(features)
                ]
            )
        ).alias("e")
    ).select("e.*")
    return long.select(
        "feature",
        F.col("n").cast("long").alias("n"),
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q75"),
    )


def approx_distinct_per_column(flows: DataFrame, features=FEATURES, label_col: str = TARGET,
                               rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of non-missing values, one row per column."""
    aggs = [
        F.approx_count_distinct(F.when(~is_missing(c), normalized(c)), rsd).alias(c) for c in features
    ]
    aggs.append(F.approx_count_distinct(label_col, rsd).alias(label_col))
    row = flows.agg(*aggs)
    columns = list(features) + [label_col]
    return row.select(_rows_of(columns, F.col).alias("e")).select(
        F.col("e.column").alias("column"), F.col("e.value").cast("long").alias("approx_distinct")
    )


def shard_row_counts(flows: DataFrame, features=FEATURES, label_col: str = TARGET) -> DataFrame:
    """Rows delivered and distinct lines per shard file, and its data-column count."""
    data_columns = len([c for c in flows.columns if c in set(features) or c == label_col])
    return flows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.lit(data_columns).alias("n_columns"),
    )


SHARD_ROW_COUNTS_SQL = """
SELECT source_file, COUNT(*) AS rows_read, COUNT(DISTINCT line_no) AS distinct_lines, 40 AS n_columns
FROM flow_records GROUP BY source_file
"""


def inspect_flow_table(flows: DataFrame, features=FEATURES, label_col: str = TARGET) -> DataFrame:
    """A data-quality report as (section, item, value) rows.

    Sections: shape, target, class shares, imbalance, missing values and
    duplicates -- the checks to read before building a dataset.
    """
    spark = flows.sparkSession
    target = detect_target(flows.columns)
    shape = flows.agg(F.count(F.lit(1)).alias("rows")).select(
        F.explode(
            F.array(
                F.struct(F.lit("shape").alias("section"), F.lit("rows").alias("item"), F.col("rows").cast("double").alias("value")),
                F.struct(F.lit("shape").alias("section"), F.lit("columns").alias("item"), F.lit(float(len(flows.columns))).alias("value")),
                F.struct(F.lit("shape").alias("section"), F.lit("features").alias("item"), F.lit(float(len(features))).alias("value")),
            )
        ).alias("e")
    ).select("e.*")
    target_row = spark.createDataFrame([("target", str(target), 1.0)], "section string, item string, value double")
    classes = class_distribution(flows, label_col).select(
        F.lit("class_pct").alias("section"), F.coalesce("label", F.lit("<null>")).alias("item"), F.col("pct").alias("value")
    )
    imbalance = imbalance_check(flows, label_col).select(
        F.lit("imbalance").alias("section"),
        F.coalesce("dominant_label", F.lit("<null>")).alias("item"),
        F.col("imbalanced").cast("double").alias("value"),
    )
    missing = missing_value_profile(flows, features, label_col).select(
        F.lit("missing_pct").alias("section"), F.col("column").alias("item"), F.col("pct").alias("value")
    )
    dups = duplicate_profile(flows, features, label_col).select(
        F.lit("duplicates").alias("section"), F.lit("rows").alias("item"), F.col("duplicates").cast("double").alias("value")
    )
    return shape.unionByName(target_row).unionByName(classes).unionByName(imbalance).unionByName(missing).unionByName(dups)
