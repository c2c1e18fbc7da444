"""Run registry jobs: metrics scan, fallbacks, champions, pins and the leaderboard."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.operators import registry
from flowlens.plans import training
from flowlens.sources import tables
from flowlens.sources.run_files import registry_schema

BINARY_CANDIDATES = ["logistic_regression_binary", "random_forest_binary"]
GROUPED_CANDIDATES = ["logistic_regression_multiclass", "random_forest_multiclass"]
FINE_CANDIDATES = ["logistic_regression_33class", "random_forest_33class"]


def scan_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    return registry.scan_run_metrics(tables.run_metrics(spark, root))


def metric_fallback(spark: SparkSession, root: str) -> DataFrame:
    return registry.metric_fallback(tables.run_metrics(spark, root))


def latest_run_per_family(spark: SparkSession, root: str) -> DataFrame:
    return registry.latest_run_per_family(tables.run_metrics(spark, root))


def best_tuned_run(spark: SparkSession, root: str) -> DataFrame:
    return registry.best_tuned_run(tables.run_metrics(spark, root)).select("run_name", "file_name", "macro_f1")


SERVING_VIEW = ["slot", "run_name", "selected_score", "selected_accuracy", "candidates", "promoted_at"]


def promote(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Append promotions to the registry, all or none, and return the rows that now serve their slots.

    Every run that says where its model lies must have its whole bundle there: model,
    feature order and label index.  If a part is missing, the job fails and the registry
    stays as it was.
    """
    rows = spark.createDataFrame(rows.collect(), rows.schema)  # one row per slot
    slots = rows.select("slot", "bundle").collect()
    for row in slots:
        if row["bundle"] is not None:
            training.load_bundle(spark, row["bundle"])
    path = registry.registry_folder(spark)
    registry.append_registry(rows.coalesce(1), path)
    return registry.current_registry(spark, path).where(F.col("slot").isin([r["slot"] for r in slots])).select(*SERVING_VIEW)


def serving_bundle(spark: SparkSession, slot: str) -> tuple[str, str]:
    """Run name and model folder of the newest promotion to a slot that has a model."""
    promoted = spark.read.schema(registry_schema()).parquet(registry.registry_folder(spark)).where((F.col("slot") == slot) & F.col("bundle").isNotNull())
    row = promoted.orderBy(F.desc("promoted_at")).first()
    if row is None:
        raise registry.PromotionError(f"no model serves slot {slot}")
    return row["run_name"], row["bundle"]


def promote_binary_champion(spark: SparkSession, root: str) -> DataFrame:
    row = registry.select_champion(tables.run_metrics(spark, root), "binary", BINARY_CANDIDATES, exact_names=False)
    return promote(spark, row)


def promote_grouped_champion(spark: SparkSession, root: str) -> DataFrame:
    row = registry.select_champion(
        tables.run_metrics(spark, root), "multiclass_best", GROUPED_CANDIDATES, exact_names=True,
        f1_keys=registry.PROMOTION_F1_KEYS + ["best_val_macro_f1"],
        acc_keys=registry.PROMOTION_ACC_KEYS + ["best_val_accuracy"],
    )
    return promote(spark, row)


def promote_fine_champion(spark: SparkSession, root: str) -> DataFrame:
    row = registry.select_champion(tables.run_metrics(spark, root), "class33", FINE_CANDIDATES, exact_names=True)
    return promote(spark, row)


def pin_grouped_mlp(spark: SparkSession, root: str, run_name: str | None = None, runs_dir: str | None = None) -> DataFrame:
    """Pin a tuned network run to the neural slot; by default the best tuned run.

    ``runs_dir`` names the folder of runs trained here; the run must then have its whole bundle there.
    """
    runs = tables.run_metrics(spark, root)
    if run_name is None:
        best = registry.best_tuned_run(runs).select("run_name").first()
        if best is None:
            raise registry.PromotionError("no tuned run to pin")
        run_name = best["run_name"]
    if runs_dir is not None:
        training.load_bundle(spark, os.path.join(runs_dir, run_name))
    return promote(spark, registry.pin_run(runs, "multiclass_nn", run_name))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return registry.model_leaderboard(tables.run_metrics(spark, root))


def leaderboard_unpivot(spark: SparkSession, root: str) -> DataFrame:
    return registry.leaderboard_unpivot(model_leaderboard(spark, root))


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Validation macro-F1 of every stamped run per family over time, with the change from the previous run."""
    metrics = tables.run_metrics(spark, root)
    scanned = registry.scan_run_metrics(metrics).where(F.col("run_time").isNotNull() & (F.col("file_name") == "metrics.json"))
    scores = registry.metric_fallback(metrics).select("run_name", "macro_f1", "macro_f1_key")
    history = scanned.join(scores, "run_name").select("family", "run_name", "run_time", "macro_f1", "macro_f1_key")
    order = Window.partitionBy("family").orderBy("run_time", "run_name")
    return history.select(
        "family", "run_name", "run_time", "macro_f1", "macro_f1_key",
        F.row_number().over(order).cast("int").alias("run_number"),
        (F.col("macro_f1") - F.lag("macro_f1").over(order)).alias("change"),
    )
