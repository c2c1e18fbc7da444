"""Model jobs: train per task and family, tune, promote, evaluate and score.

Training data comes from the dataset versions built from the flow table.
Within one application each task and family is trained once on the same files and
reused by promotion and evaluation jobs.  Scoring loads the run that the registry names.
"""

from __future__ import annotations

import concurrent.futures as cf
import datetime as dt
import itertools
import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import evaluation, registry, sampling
from flowlens.plans import dataset_jobs, datasets, runs, training
from flowlens.schema import FEATURES, IDENTITY, TARGET
from flowlens.session import materialize, new_work_dir
from flowlens.sources import tables

log = logging.getLogger(__name__)

TASK_DATASETS = {
    "binary": ("binary_v1", TARGET),
    "multiclass": ("multiclass_v1", "final_label"),
    "class33": ("multiclass_33_v1", TARGET),
}
RUN_PREFIXES = {
    ("random_forest", "binary"): "random_forest_binary",
    ("logistic_regression", "binary"): "logistic_regression_binary",
    ("random_forest", "multiclass"): "random_forest_multiclass",
    ("logistic_regression", "multiclass"): "logistic_regression_multiclass",
    ("random_forest", "class33"): "random_forest_33class",
    ("logistic_regression", "class33"): "logistic_regression_33class",
    ("mlp", "multiclass"): "mlp_multiclass_v1",
    ("mlp_tuned", "multiclass"): "mlp_tuned_multiclass_v1",
}
# Task and candidate families of each serving slot, in declared order.
CANDIDATES = {
    "binary": ("binary", ["logistic_regression", "random_forest"]),
    "multiclass_best": ("multiclass", ["logistic_regression", "random_forest"]),
    "multiclass_nn": ("multiclass", ["mlp"]),
    "class33": ("class33", ["logistic_regression", "random_forest"]),
}
SLOTS = {"binary": "binary", "multiclass": "multiclass_best", "class33": "class33"}

_RUNS: dict = {}
_ROWS: dict = {}
_WORK: dict = {}


class TaskError(ValueError):
    """Raised for an unknown task."""


def _work(spark: SparkSession, name: str) -> str:
    key = (spark.sparkContext.applicationId, name)
    if key not in _WORK:
        _WORK[key] = new_work_dir(spark, name)
    return _WORK[key]


def task_data(spark: SparkSession, root: str, task: str) -> tuple[DataFrame, list[str], str]:
    """Identity, features, label and train/val/test split of a task, with its classes and label column."""
    if task not in TASK_DATASETS:
        raise TaskError(f"unknown task {task!r}; expected one of {sorted(TASK_DATASETS)}")
    _, label_col = TASK_DATASETS[task]
    if task == "binary":
        ddir = dataset_jobs.binary_dataset_dir(spark, root)
        rows = datasets.read_rows(spark, ddir).select(*IDENTITY, *FEATURES, label_col)
        first, counts, keep = sampling.stratified_holdout(rows, label_col, 0.4, purpose="temp", kept="train",
                                                          held="temp", split_col="_s1")
        temp_counts = {c: counts[c] - keep[c] for c in counts}
        temp, _, _ = sampling.stratified_holdout(first.where(F.col("_s1") == "temp").drop("_s1"), label_col, 0.5,
                                                 purpose="test", kept="val", held="test", counts=temp_counts)
        data = first.where(F.col("_s1") == "train").drop("_s1").withColumn("split", F.lit("train")).unionByName(temp)
    else:
        ddir = (dataset_jobs.grouped_dataset_dir if task == "multiclass" else dataset_jobs.fine_dataset_dir)(spark, root)
        rows = datasets.read_rows(spark, ddir).select(*IDENTITY, *FEATURES, label_col, "split")
        test = rows.where(F.col("split") == "test")
        train_part = rows.where(F.col("split") == "train").drop("split")
        second, _, _ = sampling.stratified_holdout(train_part, label_col, 0.2, purpose="val", kept="train", held="val")
        data = second.unionByName(test)
    classes = [r["label_name"] for r in datasets.read_label_index(spark, ddir).orderBy("label_idx").collect()]
    return data, classes, label_col


def prepared_rows(spark: SparkSession, root: str, task: str, scale: bool) -> tuple[DataFrame, list[str], str, tuple[dict, dict | None]]:
    """What ``task_data`` gives, written once for all model families, and the preprocessing fitted on its training rows."""
    key = dataset_jobs.input_key(spark, root, task)
    if key not in _ROWS:
        data, classes, label_col = task_data(spark, root, task)
        _ROWS[key] = materialize(data.select(*IDENTITY, *FEATURES, label_col, "split"), f"{task}_rows"), classes, label_col, {}
    data, classes, label_col, fitted = _ROWS[key]
    if scale not in fitted:
        known = fitted.get(not scale)
        fitted[scale] = training.fit_preprocessing(data.where(F.col("split") == "train"), scale, medians=known and known[0])
    return data, classes, label_col, fitted[scale]


def spec_for(family: str, task: str) -> training.ModelSpec:
    if family == "random_forest":
        return training.random_forest()
    if family == "logistic_regression":
        return training.logistic_regression(max_iter=2000 if task == "multiclass" else 3000)
    if family == "mlp":
        return training.mlp()
    raise ValueError(f"unknown family {family}")


def trained_run(spark: SparkSession, root: str, family: str, task: str) -> training.Run:
    key = dataset_jobs.input_key(spark, root, family, task)
    if key not in _RUNS:
        spec = spec_for(family, task)
        data, classes, label_col, fitted = prepared_rows(spark, root, task, spec.scale)
        dataset, _ = TASK_DATASETS[task]
        _RUNS[key] = training.train_and_record(
            spark, data, spec, task, dataset, label_col, classes, _work(spark, "runs"), RUN_PREFIXES[(family, task)], fitted=fitted,
        )
    return _RUNS[key]


def _scores(run: training.Run) -> DataFrame:
    order = F.when(F.col("split") == "train", 0).when(F.col("split") == "val", 1).otherwise(2)
    return run.scores.orderBy(order).select("split", "rows", "accuracy", "macro_f1", "weighted_f1")


def train_random_forest_binary(spark: SparkSession, root: str) -> DataFrame:
    return _scores(trained_run(spark, root, "random_forest", "binary"))


def train_random_forest_grouped(spark: SparkSession, root: str) -> DataFrame:
    return _scores(trained_run(spark, root, "random_forest", "multiclass"))


def train_random_forest_fine(spark: SparkSession, root: str) -> DataFrame:
    return _scores(trained_run(spark, root, "random_forest", "class33"))


def train_logistic_regression_binary(spark: SparkSession, root: str) -> DataFrame:
    return _scores(trained_run(spark, root, "logistic_regression", "binary"))


def train_logistic_regression_grouped(spark: SparkSession, root: str) -> DataFrame:
    return _scores(trained_run(spark, root, "logistic_regression", "multiclass"))


def train_logistic_regression_fine(spark: SparkSession, root: str) -> DataFrame:
    return _scores(trained_run(spark, root, "logistic_regression", "class33"))


def train_mlp_grouped(spark: SparkSession, root: str) -> DataFrame:
    return _scores(trained_run(spark, root, "mlp", "multiclass"))


def feature_importance_topk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    run = trained_run(spark, root, "random_forest", "multiclass")
    imp = spark.read.parquet(os.path.join(run.run_dir, "feature_importances"))
    return imp.where(F.col("rank") <= k).select("rank", "feature", "importance")


# --- promotion over trained runs -------------------------------------------------

def _promotions(spark: SparkSession, root: str, tasks: dict[str, tuple[str, list[str]]]) -> DataFrame:
    """A registry row for each slot: the best of the runs trained on ``root``.  ``tasks`` names each slot's task and families."""
    when = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = []
    for slot, (task, families) in tasks.items():
        trained = [spark.read.parquet(os.path.join(trained_run(spark, root, family, task).run_dir, "metrics")) for family in families]
        rows.append(registry.select_champion(reduce(DataFrame.unionByName, trained), slot, [RUN_PREFIXES[(f, task)] for f in families],
                                             exact_names=False, promoted_at=when))
    return reduce(DataFrame.unionByName, rows)


def retrain_and_promote(spark: SparkSession, root: str, slots: dict[str, tuple[str, list[str]]] = CANDIDATES) -> DataFrame:
    """Train the candidates of every slot, promote the best of each and return what now serves.

    Nothing is promoted unless every winner has its whole bundle.  Runs trained in this
    application on the same files are not trained again.
    """
    return runs.promote(spark, _promotions(spark, root, slots))


def promoted_run_dir(spark: SparkSession, root: str, task: str) -> tuple[str, str]:
    """Run name and folder of the model that the registry names for a task.

    The best run trained on ``root`` is promoted first, unless this application did so before.
    """
    if task not in SLOTS:
        raise TaskError(f"unknown task {task!r}; expected one of {sorted(SLOTS)}")
    key = dataset_jobs.input_key(spark, root, "promoted", task)
    if key not in _RUNS:
        _RUNS[key] = retrain_and_promote(spark, root, {SLOTS[task]: CANDIDATES[SLOTS[task]]})
    return runs.serving_bundle(spark, SLOTS[task])


def score_table(spark: SparkSession, lines: DataFrame, run_dir: str, task: str) -> DataFrame:
    """Score flow rows with a bundle: predicted class, confidence and class probabilities."""
    bundle = training.load_bundle(spark, run_dir)
    missing = [c for c in bundle.features if c not in lines.columns]
    if missing:
        raise training.BundleError(f"features missing from the input: {missing}")
    extra = [c for c in lines.columns if c not in bundle.features and c not in IDENTITY]
    if extra:
        log.warning("extra columns ignored by the model: %s", extra)
    scored = training.predict(bundle.model, lines.select(*IDENTITY, *bundle.features), bundle.classes)
    return scored.select(
        *IDENTITY, F.lit(task).alias("task"), F.lit(bundle.run_name).alias("model_source"),
        "predicted", "confidence", "probabilities",
    )


def score_flow_table(spark: SparkSession, root: str, task: str = "multiclass") -> DataFrame:
    """Score the whole flow table with the promoted model of a task."""
    _, run_dir = promoted_run_dir(spark, root, task)
    return score_table(spark, tables.flow_lines(spark, root), run_dir, task)


def compare_models(spark: SparkSession, lines: DataFrame, first_dir: str, second_dir: str) -> DataFrame:
    """Score rows with two bundles side by side and flag whether they agree.

    Both models run as chained transforms over the same rows, so no join is
    needed to line their predictions up.
    """
    a = training.load_bundle(spark, first_dir)
    b = training.load_bundle(spark, second_dir)
    scored = training.predict(a.model, lines.select(*IDENTITY, *a.features), a.classes).select(
        *IDENTITY, *a.features, F.col("predicted").alias("predicted_first"), F.col("confidence").alias("confidence_first")
    )
    both = training.predict(b.model, scored, b.classes)
    return both.select(
        *IDENTITY, "predicted_first", F.col("predicted").alias("predicted_second"), "confidence_first",
        F.col("confidence").alias("confidence_second"),
        F.coalesce(F.col("predicted_first") == F.col("predicted"), F.lit(False)).alias("same_prediction"),
    )


def compare_grouped_models(spark: SparkSession, root: str) -> DataFrame:
    """The seven-class champion and the network side by side on every flow row."""
    _, champion = promoted_run_dir(spark, root, "multiclass")
    network = trained_run(spark, root, "mlp", "multiclass").run_dir
    return compare_models(spark, tables.flow_lines(spark, root), champion, network)


def evaluate_promoted_model(spark: SparkSession, root: str, task: str = "multiclass") -> DataFrame:
    """Check the promoted bundle against the data, then report it on its run's test rows."""
    run_name, run_dir = promoted_run_dir(spark, root, task)
    bundle = training.load_bundle(spark, run_dir)
    data, classes, label_col = task_data(spark, root, task)
    known = {*FEATURES, *bundle.features}
    if [c for c in data.columns if c in known] != list(bundle.features):
        raise training.BundleError("feature order differs from the bundle")
    if sorted(bundle.classes) != list(bundle.classes) or training.model_classes(bundle) != len(bundle.classes):
        raise training.BundleError("the model's classes differ from the bundle's label index")
    report_dir = new_work_dir(spark, f"evaluation-{run_name}")
    test_ids = spark.read.parquet(os.path.join(run_dir, "test_rows")).select(*IDENTITY)
    test = data.join(test_ids, IDENTITY, "left_semi")
    pred = training.predict(bundle.model, test, bundle.classes).withColumn("_g", F.lit("test"))
    pred = pred.select("_g", label_col, "predicted", "probabilities").persist()
    declared = evaluation.declared_table(spark, {"test": bundle.classes}, "_g")
    counts = evaluation.confusion_counts(pred, ["_g"], label_col, "predicted")
    evaluation.dense_confusion(counts, declared, ["_g"]).write.parquet(os.path.join(report_dir, "confusion"))
    stats = evaluation.class_stats(counts, declared, ["_g"])
    report = evaluation.report_rows(stats, ["_g"], observed_only=True)
    fpr = evaluation.benign_fpr(stats, ["_g"]).select(
        F.lit("benign_fpr").alias("row"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"), F.col("benign_fpr").alias("f1"),
        F.lit(None).cast("long").alias("support"),
    )
    attack = evaluation.mean_attack_probability(pred, ["_g"]).select(
        F.lit("mean_attack_probability").alias("row"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"), F.col("mean_attack_probability").alias("f1"),
        F.lit(None).cast("long").alias("support"),
    )
    out = report.select("row", "precision", "recall", "f1", F.col("support").cast("long").alias("support")).unionByName(fpr).unionByName(attack)
    out.write.parquet(os.path.join(report_dir, "report"))
    pred.unpersist()
    return spark.read.parquet(os.path.join(report_dir, "report"))


# --- tuning ------------------------------------------------------------------------

HIDDEN_LAYERS = [[64], [128], [128, 64], [256, 128]]
SOLVERS = [("l-bfgs", None), ("gd", 0.3)]  # with the step size, where the solver has one


def _network(hidden: list[int], solver: str, step_size: float | None, iterations: int, **notes) -> training.ModelSpec:
    """A network fitted in one go, without early stopping."""
    return training.ModelSpec("mlp", {"hidden": hidden, "solver": solver, "step_size": step_size, "max_epochs": 1,
                                      "iters_per_epoch": iterations, "seed": 42, **notes},
                              class_weights=False, scale=True)


def search_mlp_grouped(spark: SparkSession, root: str, folds: int = 3, iterations: int = 150, parallelism: int = 4,
                       layouts: list[list[int]] = HIDDEN_LAYERS, solvers: list[tuple] = SOLVERS) -> DataFrame:
    """Score each network layout and solver on stratified folds; refit the best on all train rows and record it.

    Every score is the mean over the setting's own fits, one per fold.
    """
    data, classes, label_col = task_data(spark, root, "multiclass")
    train = data.where(F.col("split") != "test").drop("split")
    folded = sampling.stratified_kfold(train, label_col, folds).persist()
    # Each fold's medians and scales serve all settings.
    fitted = [training.fit_preprocessing(folded.where(F.col("fold") != fold), scale=True) for fold in range(folds)]
    settings = [(hidden, *solver) for hidden, solver in itertools.product(layouts, solvers)]

    def fold_score(job) -> float:
        setting, fold = job
        fit_rows = folded.where(F.col("fold") != fold).drop("fold")
        held = folded.where(F.col("fold") == fold).drop("fold")
        model, _ = training.fit_model(fit_rows, _network(*setting, iterations), label_col, classes, fitted=fitted[fold])
        pred = training.predict(model, held, classes).withColumn("_g", F.lit("fold"))
        declared = evaluation.declared_table(spark, {"fold": classes}, "_g")
        stats = evaluation.class_stats(evaluation.confusion_counts(pred, ["_g"], label_col, "predicted"), declared, ["_g"])
        return evaluation.summary_scores(stats, ["_g"]).first()["macro_f1"] or 0.0

    with cf.ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = list(pool.map(fold_score, itertools.product(settings, range(folds))))
    folded.unpersist()
    means = [sum(scores[k * folds:(k + 1) * folds]) / folds for k in range(len(settings))]
    order = sorted(range(len(settings)), key=lambda k: (-means[k], k))
    table = spark.createDataFrame(
        [(*settings[k], means[k], rank) for rank, k in enumerate(order, 1)],
        "hidden_layers array<int>, solver string, step_size double, mean_macro_f1 double, rank int",
    )
    spec = _network(*settings[order[0]], iterations, cv_macro_f1=means[order[0]])
    run = training.train_and_record(spark, data, spec, "multiclass", "multiclass_v1", label_col, classes,
                                    _work(spark, "runs"), RUN_PREFIXES[("mlp_tuned", "multiclass")])
    table.write.parquet(os.path.join(run.run_dir, "grid_results"))
    return spark.read.parquet(os.path.join(run.run_dir, "grid_results"))
