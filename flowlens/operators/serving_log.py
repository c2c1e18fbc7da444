"""Views over the scoring service's prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.schema import IDENTITY, TARGET

RECENT_ENTRIES = 100


def correct_flag(actual: str = "actual", predicted: str = "predicted") -> F.Column:
    """actual = predicted as exact text; null when the truth is unknown."""
    return F.when(F.col(actual).isNotNull(), F.coalesce(F.col(actual) == F.col(predicted), F.lit(False)))


def recent_predictions(log: DataFrame, k: int = RECENT_ENTRIES) -> DataFrame:
    """The newest k entries per model, newest first (recency 1 = latest record).

    The row_number filter becomes a partial top-k before the shuffle, so each
    task sends at most k rows per model whatever a model's share of the log.
    """
    newest = Window.partitionBy("model").orderBy(F.desc("logged_at"), F.desc("entry_id"))
    ranked = log.withColumn("recency", F.row_number().over(newest)).where(F.col("recency") <= k)
    return ranked.select(
        "model", F.col("recency").cast("int").alias("recency"), "entry_id", "row_index", "actual", "predicted",
        correct_flag().alias("correct"), "confidence",
    )


RECENT_PREDICTIONS_SQL = """
SELECT model, recency, entry_id, row_index, actual, predicted,
       CASE WHEN actual IS NULL THEN NULL ELSE COALESCE(actual = predicted, false) END AS correct, confidence
FROM (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY model ORDER BY logged_at DESC, entry_id DESC) AS INTEGER) AS recency
      FROM prediction_log) WHERE recency <= 100
"""


def recent_summary(recent: DataFrame) -> DataFrame:
    """Rows, observed accuracy (known truths only) and mean confidence per model."""
    conf = F.when(~F.isnan("confidence"), F.col("confidence"))
    return recent.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows_logged"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"),
        F.avg(conf).alias("mean_confidence"),
    )


RECENT_SUMMARY_SQL = (
    "SELECT model, COUNT(*) AS rows_logged, AVG(CAST(correct AS DOUBLE)) AS accuracy, AVG(confidence) AS mean_confidence "
    "FROM (" + RECENT_PREDICTIONS_SQL + ") GROUP BY model"
)


def prediction_log_entries(log: DataFrame, flow_lines: DataFrame, label_col: str = TARGET) -> DataFrame:
    """Log entries with a correctness flag and the flow row they were scored from."""
    raw = flow_lines.select(*IDENTITY, F.lit(True).alias("_found"), F.col(label_col).alias("raw_label"))
    joined = log.join(raw, IDENTITY, "left")
    return joined.select(
        "entry_id", "model", "actual", "predicted", correct_flag().alias("correct"), "confidence",
        F.coalesce("_found", F.lit(False)).alias("raw_found"), "raw_label",
        F.when(F.col("probabilities").isNotNull(), F.size("probabilities")).cast("int").alias("n_classes"),
    )


PREDICTION_LOG_ENTRIES_SQL = """
WITH f AS (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, label FROM flow_records)
SELECT l.entry_id, l.model, l.actual, l.predicted,
       CASE WHEN l.actual IS NULL THEN NULL ELSE COALESCE(l.actual = l.predicted, false) END AS correct,
       l.confidence, f.source_file IS NOT NULL AS raw_found, f.label AS raw_label,
       CAST(cardinality(l.probabilities) AS INTEGER) AS n_classes
FROM prediction_log l LEFT JOIN f ON l.source_file = f.source_file AND l.line_no = f.line_no
"""


def model_agreement(log: DataFrame, first: str = "multiclass_best", second: str = "multiclass_nn",
                    feed: str = "multiclass") -> DataFrame:
    """The two models side by side per feed row both scored, in one grouping pass."""
    rows = log.where((F.col("feed") == feed) & F.col("model").isin(first, second))
    order = F.struct("logged_at", "entry_id")
    entry = F.struct("actual", "predicted", "confidence")
    pairs = rows.groupBy("row_index").agg(
        F.max_by(entry, F.when(F.col("model") == first, order)).alias("a"),
        F.max_by(entry, F.when(F.col("model") == second, order)).alias("b"),
        F.count_if(F.col("model") == first).alias("_na"),
        F.count_if(F.col("model") == second).alias("_nb"),
    )
    return pairs.where((F.col("_na") > 0) & (F.col("_nb") > 0)).select(
        "row_index", F.col("a.actual").alias("actual"),
        F.col("a.predicted").alias("predicted_best"), F.col("b.predicted").alias("predicted_nn"),
        F.col("a.confidence").alias("confidence_best"), F.col("b.confidence").alias("confidence_nn"),
        F.coalesce(F.col("a.predicted") == F.col("b.predicted"), F.lit(False)).alias("same_prediction"),
    )


MODEL_AGREEMENT_SQL = """
WITH a AS (SELECT * FROM prediction_log WHERE feed = 'multiclass' AND model = 'multiclass_best'),
     b AS (SELECT * FROM prediction_log WHERE feed = 'multiclass' AND model = 'multiclass_nn')
SELECT a.row_index, a.actual, a.predicted AS predicted_best, b.predicted AS predicted_nn,
       a.confidence AS confidence_best, b.confidence AS confidence_nn,
       COALESCE(a.predicted = b.predicted, false) AS same_prediction
FROM a JOIN b ON a.row_index = b.row_index
"""


def class_probabilities(log: DataFrame) -> DataFrame:
    """Top class of each probability map, its probability, the map total and consistency."""
    entries = F.filter(F.map_entries("probabilities"), lambda e: e["value"].isNotNull())
    ordered = F.array_sort(F.transform(entries, lambda e: F.struct((-e["value"]).alias("nv"), e["key"].alias("k"))))
    top = F.try_element_at(ordered, F.lit(1))
    total = F.aggregate(F.map_values("probabilities"), F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    rows = log.where(F.col("probabilities").isNotNull()).select(
        "entry_id", "predicted", "confidence",
        top["k"].alias("top_class"), (-top["nv"]).alias("top_probability"), total.alias("total"),
    )
    consistent = F.coalesce(
        (F.col("top_class") == F.col("predicted"))
        & (F.abs(F.col("top_probability") - F.col("confidence")) <= F.lit(1e-9)),
        F.lit(False),
    )
    return rows.select("entry_id", "top_class", "top_probability", "total", consistent.alias("consistent"))
