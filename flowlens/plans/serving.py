"""Evaluation and log views over the scoring service's prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import evaluation, serving_log, thresholds
from flowlens.sources import tables


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.log_confusion_matrix(tables.prediction_log(spark, root))


def split_scores(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.log_split_scores(tables.prediction_log(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.log_classification_report(tables.prediction_log(spark, root))


def macro_f1_declared_vs_observed(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.log_macro_f1_declared_vs_observed(tables.prediction_log(spark, root))


def benign_fpr(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.log_benign_fpr(tables.prediction_log(spark, root))


def mean_attack_probability(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.log_mean_attack_probability(tables.prediction_log(spark, root))


def recent_predictions(spark: SparkSession, root: str) -> DataFrame:
    return serving_log.recent_predictions(tables.prediction_log(spark, root))


def recent_summary(spark: SparkSession, root: str) -> DataFrame:
    return serving_log.recent_summary(serving_log.recent_predictions(tables.prediction_log(spark, root)))


def prediction_log_entries(spark: SparkSession, root: str) -> DataFrame:
    return serving_log.prediction_log_entries(tables.prediction_log(spark, root), tables.flow_lines(spark, root))


def model_agreement(spark: SparkSession, root: str) -> DataFrame:
    return serving_log.model_agreement(tables.prediction_log(spark, root))


def class_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return serving_log.class_probabilities(tables.prediction_log(spark, root))


def detection_threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    return thresholds.detection_threshold_curve(tables.prediction_log(spark, root))


CLASS_PROBABILITIES_SQL = """
WITH e AS (SELECT entry_id, predicted, confidence, probabilities,
                  list_filter(map_entries(probabilities), lambda x: x.value IS NOT NULL) AS kv FROM prediction_log
           WHERE probabilities IS NOT NULL),
t AS (SELECT *, list_sort(list_transform(kv, lambda x: {'nv': -x.value, 'k': x.key}))[1] AS top,
             list_sum(list_transform(map_values(probabilities), lambda x: COALESCE(x, 0.0))) AS total FROM e)
SELECT entry_id, top.k AS top_class, -top.nv AS top_probability, COALESCE(total, 0.0) AS total,
       COALESCE(top.k = predicted AND abs(-top.nv - confidence) <= 1e-9, false) AS consistent
FROM t
"""


def model_calibration(spark: SparkSession, root: str, bands: int = 10) -> DataFrame:
    """Per serving model and confidence band: entries, mean confidence and observed accuracy.

    Entries need a known truth and a confidence; a well-calibrated model has
    accuracy close to its mean confidence in every band.
    """
    log = tables.prediction_log(spark, root).where(
        F.col("actual").isNotNull() & F.col("confidence").isNotNull() & ~F.isnan("confidence")
    )
    band = F.least(F.floor(F.col("confidence") * bands), F.lit(bands - 1)).cast("int")
    correct = (F.col("actual") == F.col("predicted")).cast("double")
    out = log.groupBy("model", band.alias("band")).agg(
        F.count(F.lit(1)).alias("entries"), F.avg("confidence").alias("mean_confidence"), F.avg(correct).alias("accuracy")
    )
    return out.withColumn("gap", F.col("mean_confidence") - F.col("accuracy"))


MODEL_CALIBRATION_SQL = """
SELECT model, CAST(least(floor(confidence * 10), 9) AS INTEGER) AS band, COUNT(*) AS entries,
       AVG(confidence) AS mean_confidence, AVG(CAST(actual = predicted AS DOUBLE)) AS accuracy,
       AVG(confidence) - AVG(CAST(actual = predicted AS DOUBLE)) AS gap
FROM prediction_log WHERE actual IS NOT NULL AND confidence IS NOT NULL AND NOT isnan(confidence)
GROUP BY ALL
"""
