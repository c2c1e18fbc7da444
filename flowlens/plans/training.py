"""Training runs: fit, evaluate and record MLlib classifiers on dataset splits.

A run's model is a saved ``PipelineModel`` of three stages:

1. a ``SQLTransformer`` that turns ±infinity and NaN into the training
   median and, for linear and neural models, applies the training z-score --
   fitted numbers written as literals, so the same stage serves tables and
   streams;
2. a ``VectorAssembler`` over the features in declared order;
3. the classifier.

Preprocessing statistics come from the training rows only.  Class weights
N / (K * n_c) are a literal lookup on the label, fed through ``weightCol``.
Each run folder holds the model bundle (model, feature order, label index),
metrics in the registry's (run_name, file_name, body, written_at) shape, the
confusion matrices, class reports, parameters and the identity of its test
rows.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import evaluation, features as feats, sampling
from flowlens.plans import forest, logistic, network
from flowlens.schema import FEATURES, IDENTITY

VECTOR = "features_vec"
TREES_PER_GROUP = 100
COEFFICIENTS_FOR_CURVATURE = 500  # with more, a pass that adds up the curvature costs more than the passes it saves


class BundleError(ValueError):
    """Raised when a model bundle is incomplete or does not match the data."""


@dataclass
class ModelSpec:
    family: str                      # random_forest, logistic_regression or mlp
    params: dict = field(default_factory=dict)
    class_weights: bool = True
    scale: bool = False


def random_forest(num_trees: int = 300, max_depth: int = 30, seed: int = 42) -> ModelSpec:
    """Gini forest, sqrt(d) features per split, bootstrap, grown to MLlib's depth limit (30)."""
    return ModelSpec("random_forest", {"numTrees": num_trees, "maxDepth": max_depth, "seed": seed})


def logistic_regression(max_iter: int = 3000, c: float = 1.0, tol: float = 1e-4) -> ModelSpec:
    """Multinomial L2 logistic regression with C on the weighted loss."""
    return ModelSpec("logistic_regression", {"maxIter": max_iter, "C": c, "tol": tol}, scale=True)


def mlp(hidden=(128, 64), max_epochs: int = 100, patience: int = 10, learning_rate: float = 0.003,
        holdout: float = 0.1, seed: int = 42) -> ModelSpec:
    """Feed-forward network with early stopping on a held-out slice of train; no class weights."""
    return ModelSpec("mlp", {"hidden": list(hidden), "max_epochs": max_epochs, "patience": patience,
                             "learning_rate": learning_rate, "holdout": holdout, "seed": seed},
                     class_weights=False, scale=True)


# --- preprocessing ---------------------------------------------------------------

def _lit(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def preprocessing_statement(medians: dict, scaling: dict | None, features=FEATURES) -> str:
    """SQL of the cleaning stage: non-finite -> median, then optional z-score."""
    exprs = []
    for c in features:
        clean = (f"CASE WHEN `{c}` IS NULL OR isnan(`{c}`) OR abs(`{c}`) = double('inf') "
                 f"THEN {_lit(medians[c])} ELSE `{c}` END")
        if scaling:
            mean, scale = scaling[c]
            clean = f"(({clean}) - {_lit(mean)}) / {_lit(scale)}"
        exprs.append(f"{clean} AS `_p_{c}`")
    return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"


def fit_preprocessing(train: DataFrame, scale: bool, features=FEATURES, medians: dict | None = None) -> tuple[dict, dict | None]:
    """Exact medians, unless they are known, and (optionally) mean and population deviation, from training rows."""
    medians = medians or {r["feature"]: r["median"] for r in feats.exact_medians(train, features).collect()}
    scaling = None
    if scale:
        scaling = {r["feature"]: (r["mean"], r["scale"]) for r in feats.standard_scale(train, medians, features).collect()}
    return medians, scaling


def labelled(df: DataFrame, label_col: str, classes: list[str], weights: dict | None) -> DataFrame:
    """Add label_idx (with its class count as ML metadata) and, if given, a weight column."""
    idx = sampling.literal_lookup({c: i for i, c in enumerate(classes)}, F.col(label_col))
    meta = {"ml_attr": {"type": "nominal", "num_vals": len(classes), "name": "label_idx"}}
    out = df.withColumn("label_idx", idx.cast("double").alias("label_idx", metadata=meta))
    if weights is not None:
        out = out.withColumn("weight", sampling.literal_lookup(weights, F.col(label_col), 0.0).cast("double"))
    return out


# --- fitting -----------------------------------------------------------------------

def _estimator(spec: ModelSpec, n_classes: int, weight_sum: float | None):
    if spec.family == "logistic_regression":
        p = spec.params
        return LogisticRegression(
            featuresCol=VECTOR, labelCol="label_idx", weightCol="weight", family="multinomial",
            regParam=1.0 / (p["C"] * weight_sum), elasticNetParam=0.0, standardization=False, maxIter=p["maxIter"],
            tol=p.get("tol", 1e-6),
        )
    raise ValueError(f"unknown family {spec.family}")


def _mlp_fit(train_vec: DataFrame, spec: ModelSpec, n_classes: int, d: int):
    """A network that stops early by its accuracy on a held-out slice, or one fitted in a single run of a solver."""
    p = spec.params
    layers = [d, *p["hidden"], n_classes]
    if p["max_epochs"] <= 1:
        est = MultilayerPerceptronClassifier(featuresCol=VECTOR, labelCol="label_idx", layers=layers,
                                             maxIter=p["iters_per_epoch"], seed=p["seed"], solver=p.get("solver", "l-bfgs"))
        if p.get("step_size") is not None:
            est = est.setStepSize(p["step_size"])
        return est.fit(train_vec), {"epochs_run": 1, "best_holdout_accuracy": None}
    train_vec = train_vec.withColumn("_strat", F.col("label_idx"))
    assigned, _, _ = sampling.stratified_holdout(train_vec, "_strat", p["holdout"], key_cols=IDENTITY, seed=p["seed"],
                                                 purpose="early_stop", kept="fit", held="stop", split_col="_es")
    assigned = assigned.withColumn("_held", F.col("_es") == "stop").persist()
    weights, epochs, score = network.fit_weights(assigned, VECTOR, "label_idx", "_held", layers, p["max_epochs"], p["patience"],
                                                 p["learning_rate"], p["seed"])
    # No iterations: the classifier takes the weights as they are.
    model = MultilayerPerceptronClassifier(featuresCol=VECTOR, labelCol="label_idx", layers=layers, maxIter=0, seed=p["seed"],
                                           initialWeights=Vectors.dense(weights)).fit(assigned.limit(1))
    assigned.unpersist()
    return model, {"epochs_run": epochs, "best_holdout_accuracy": score}


def fit_model(train: DataFrame, spec: ModelSpec, label_col: str, classes: list[str], features=FEATURES,
              fitted: tuple[dict, dict | None] | None = None):
    """Fit preprocessing and classifier on training rows; return the PipelineModel and fit notes.

    ``fitted`` is what ``fit_preprocessing`` gave for the same rows, if it ran before.
    """
    medians, scaling = fitted or fit_preprocessing(train, spec.scale, features)
    weights = None
    if spec.class_weights:
        wrows = feats.class_weights(train, label_col).collect()
        weights = {r["class"]: float(r["weight"]) for r in wrows}
    prep = SQLTransformer(statement=preprocessing_statement(medians, scaling, features))
    assembler = VectorAssembler(inputCols=[f"_p_{c}" for c in features], outputCol=VECTOR)
    data = labelled(train, label_col, classes, weights)
    notes = {"medians": medians, "scaling": scaling, "class_weights": weights}
    if spec.family == "mlp":
        vec = assembler.transform(prep.transform(data)).select(*IDENTITY, VECTOR, "label_idx").persist()
        model, extra = _mlp_fit(vec, spec, len(classes), len(features))
        vec.unpersist()
        notes.update(extra)
        return PipelineModel(stages=[prep, assembler, model]), notes
    if spec.family == "random_forest":
        vec = assembler.transform(prep.transform(data)).select(*IDENTITY, VECTOR, "label_idx")
        p = spec.params
        model = forest.fit_forest(vec, VECTOR, "label_idx", [weights.get(c, 0.0) if weights else 1.0 for c in classes], p["numTrees"], p["maxDepth"],
                                  p["seed"], TREES_PER_GROUP)
        return PipelineModel(stages=[prep, assembler, model]), notes
    if len(classes) * (len(features) + 1) <= COEFFICIENTS_FOR_CURVATURE:
        vec = assembler.transform(prep.transform(data)).select(*IDENTITY, VECTOR, "label_idx")
        p = spec.params
        model = logistic.fit_logistic(vec, VECTOR, "label_idx", [weights.get(c, 0.0) for c in classes], p["C"], p["maxIter"], p["tol"])
        return PipelineModel(stages=[prep, assembler, model]), notes
    weight_sum = float(data.agg(F.sum("weight")).first()[0])
    data = data.persist()
    model = Pipeline(stages=[prep, assembler, _estimator(spec, len(classes), weight_sum)]).fit(data)
    data.unpersist()
    return model, notes


def predict(model: PipelineModel, df: DataFrame, classes: list[str]) -> DataFrame:
    """Add probabilities (class -> p), confidence (max p) and predicted (its class)."""
    *preparation, classifier = model.stages
    if isinstance(classifier, RandomForestClassificationModel):
        out = PipelineModel(preparation).transform(df)
        out = out.withColumn("probability", forest.probabilities(df.sparkSession, classifier, VECTOR))
        probs = F.col("probability")
    else:
        out = model.transform(df)
        probs = vector_to_array(F.col("probability"))
    names = F.array(*[F.lit(c) for c in classes])
    conf = F.array_max(probs)
    keep = [c for c in df.columns]
    return out.select(
        *keep,
        F.map_from_arrays(names, probs).alias("probabilities"),
        conf.alias("confidence"),
        F.element_at(names, F.array_position(probs, conf).cast("int")).alias("predicted"),
    )


# --- runs ---------------------------------------------------------------------------

@dataclass
class Run:
    run_name: str
    run_dir: str
    task: str
    classes: list
    label_col: str
    scores: DataFrame


def run_stamp(now: dt.datetime | None = None) -> str:
    return (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S")


def evaluate_splits(pred: DataFrame, label_col: str, classes: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-split scores, dense confusion matrices and class reports."""
    spark = pred.sparkSession
    splits = [r[0] for r in pred.select("split").distinct().collect()]
    declared = evaluation.declared_table(spark, {s: classes for s in splits}, "split")
    counts = evaluation.confusion_counts(pred, ["split"], label_col, "predicted")
    stats = evaluation.class_stats(counts, declared, ["split"])
    scores = evaluation.summary_scores(stats, ["split"]).select(
        "split", F.col("rows").cast("long").alias("rows"), "accuracy", "macro_f1", "weighted_f1"
    )
    confusion = evaluation.dense_confusion(counts, declared, ["split"]).select("split", "actual", "predicted", "n")
    report = evaluation.report_rows(stats, ["split"]).select("split", "row", "precision", "recall", "f1", "support")
    return scores, confusion, report


def _metrics_body(scores: list, family: str, dataset: str, classes: list[str], extra: dict) -> str:
    by = {r["split"]: r for r in scores}
    body = {"model": family, "dataset": dataset, "num_classes": len(classes), "class_names": list(classes)}
    for s in ("train", "val", "test"):
        if s in by:
            body[f"{s}_size"] = int(by[s]["rows"])
    for s in ("val", "test"):
        if s in by:
            for m in ("accuracy", "macro_f1", "weighted_f1"):
                body[f"{s}_{m}"] = by[s][m]
    body.update(extra)
    return json.dumps(body)


def train_and_record(spark: SparkSession, data: DataFrame, spec: ModelSpec, task: str, dataset: str, label_col: str,
                     classes: list[str], runs_root: str, run_prefix: str, features=FEATURES,
                     fitted: tuple[dict, dict | None] | None = None) -> Run:
    """Fit on split 'train', score train/val/test and write the run folder.

    ``data`` holds identity, features, the label and a split column.  ``fitted`` is as for ``fit_model``.
    """
    started = dt.datetime.now(dt.timezone.utc)
    run_name = f"{run_prefix}_{run_stamp(started)}"
    run_dir = os.path.join(runs_root, run_name)
    data = data.select(*IDENTITY, *features, label_col, "split").persist()
    train = data.where(F.col("split") == "train")
    model, notes = fit_model(train, spec, label_col, classes, features, fitted)
    model.write().save(os.path.join(run_dir, "model"))
    pred = predict(model, data, classes)
    pred = pred.select(*IDENTITY, label_col, "split", "predicted", "confidence", "probabilities").persist()
    scores, confusion, report = evaluate_splits(pred, label_col, classes)
    confusion.write.parquet(os.path.join(run_dir, "confusion_matrix"))
    report.write.parquet(os.path.join(run_dir, "class_report"))
    pred.where(F.col("split") == "test").select(*IDENTITY, label_col).write.parquet(os.path.join(run_dir, "test_rows"))
    score_rows = scores.collect()
    pred.unpersist()
    data.unpersist()
    extra = {}
    if spec.family == "random_forest":
        imp = importances(model, features)
        imp.write.parquet(os.path.join(run_dir, "feature_importances"))
        extra["top_10_features"] = [
            {"feature": r["feature"], "importance": r["importance"]} for r in imp.where(F.col("rank") <= 10).orderBy("rank").collect()
        ]
    if spec.family == "mlp":
        extra["training"] = {k: notes[k] for k in ("epochs_run", "best_holdout_accuracy")}
    extra["bundle"] = run_dir
    body = _metrics_body(score_rows, spec.family, dataset, classes, extra)
    spark.createDataFrame(
        [(run_name, "metrics.json", body, started.replace(tzinfo=None))],
        "run_name string, file_name string, body string, written_at timestamp",
    ).write.parquet(os.path.join(run_dir, "metrics"))
    params = {"family": spec.family, "task": task, "params": spec.params, "class_weights": notes["class_weights"],
              "features": list(features)}
    spark.createDataFrame([(run_name, json.dumps(params))], "run_name string, params string").write.parquet(
        os.path.join(run_dir, "params")
    )
    save_bundle_parts(spark, run_dir, features, classes)
    scores_out = spark.createDataFrame(score_rows, scores.schema)
    return Run(run_name, run_dir, task, list(classes), label_col, scores_out)


def importances(model: PipelineModel, features=FEATURES) -> DataFrame:
    """Impurity importances of a fitted forest by feature name, ranked (ties by name)."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    spark = SparkSession.getActiveSession()
    rows = sorted(zip(features, values), key=lambda fv: (-fv[1], fv[0]))
    return spark.createDataFrame(
        [(i + 1, f, float(v)) for i, (f, v) in enumerate(rows)], "rank int, feature string, importance double"
    )


# --- bundles -------------------------------------------------------------------------

def save_bundle_parts(spark: SparkSession, run_dir: str, features, classes) -> None:
    spark.createDataFrame([(list(features),)], "features array<string>").write.parquet(os.path.join(run_dir, "feature_order"))
    spark.createDataFrame([(c, i) for i, c in enumerate(classes)], "label_name string, label_idx int").write.parquet(
        os.path.join(run_dir, "label_index")
    )


@dataclass
class Bundle:
    run_name: str
    model: PipelineModel
    features: list
    classes: list


def load_bundle(spark: SparkSession, run_dir: str) -> Bundle:
    """Load model, feature order and label index; a missing part fails."""
    parts = {}
    for part in ("model", "feature_order", "label_index"):
        try:
            if part == "model":
                parts[part] = PipelineModel.load(os.path.join(run_dir, part))
            else:
                parts[part] = spark.read.parquet(os.path.join(run_dir, part))
        except Exception as err:
            raise BundleError(f"bundle part {part} missing under {run_dir}: {err}") from err
    feature_list = parts["feature_order"].first()["features"]
    classes = [r["label_name"] for r in parts["label_index"].orderBy("label_idx").collect()]
    return Bundle(os.path.basename(run_dir.rstrip("/")), parts["model"], list(feature_list), classes)


def model_classes(bundle: Bundle) -> int:
    """Number of classes the fitted classifier predicts."""
    return int(bundle.model.stages[-1].numClasses)
