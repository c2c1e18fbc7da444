"""Run metrics, champion selection and the serving registry.

Training runs leave one metrics document per run (sometimes a second,
promotion-ready one).  Their keys changed over time, numbers are sometimes
text, and some files are truncated, so every lookup goes through an ordered
key fallback that accepts only finite numbers and reports the key it used.
All of this works on a table of (run_name, file_name, body, written_at) rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.session import shared_dir

METRICS_FILE = "metrics.json"
PROMOTION_FILE = "promotion_ready_metrics.json"
NESTED_OBJECTS = ["validation", "test", "val", "results"]

# Keys of the validation-first fallback, for macro-F1 and accuracy.
VAL_F1_KEYS = ["val_macro_f1", "validation_macro_f1", "macro_f1", "test_macro_f1"]
VAL_ACC_KEYS = ["val_accuracy", "validation_accuracy", "accuracy", "test_accuracy"]
# Keys the leaderboard tries for test values.
TEST_F1_KEYS = ["test_macro_f1", "macro_f1", "val_macro_f1", "validation_macro_f1"]
TEST_ACC_KEYS = ["test_accuracy", "accuracy", "val_accuracy", "validation_accuracy"]
# Keys used when ranking promotion candidates.
PROMOTION_F1_KEYS = ["val_macro_f1", "test_macro_f1", "macro_f1", "validation_macro_f1"]
PROMOTION_ACC_KEYS = ["val_accuracy", "test_accuracy", "accuracy", "validation_accuracy"]
TUNED_F1_KEYS = ["val_macro_f1", "test_macro_f1", "macro_f1"]
TUNED_ACC_KEYS = ["val_accuracy", "test_accuracy", "accuracy"]

FAMILY_PREFIXES = [
    "random_forest_binary_", "logistic_regression_binary_",
    "random_forest_multiclass_", "logistic_regression_multiclass_",
    "random_forest_33class_", "logistic_regression_33class_",
    "mlp_multiclass_v1_", "mlp_tuned_multiclass_v1_",
]
TUNED_PREFIX = "mlp_tuned_multiclass_v1"

RUN_STAMP = r"_(\d{8}_\d{6})$"

CANDIDATE_TYPE = "array<struct<model_name:string,run_name:string,macro_f1:double,accuracy:double>>"


class PromotionError(ValueError):
    """Raised when a champion cannot be chosen or recorded."""


def parsed(body: Column) -> Column:
    """The body as a map of top-level keys to JSON text; null unless a JSON object and nothing else."""
    # As the only element of a list, text after the object makes the whole unreadable.
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(listed) == 1, F.try_element_at(listed, F.lit(1)))


def number(text: Column) -> Column:
    """A finite double from JSON text (a number or numeric text), else null."""
    v = F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))
    return F.when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def lookup(doc: Column, key: str) -> Column:
    """A counting value of a top-level key of ``with_doc``'s document, or of 'object.key' inside a nested object."""
    obj, inner = key.split(".", 1) if "." in key else ("top", key)
    return number(F.try_element_at(doc[obj], F.lit(inner)))


def fallback(doc: Column, keys: list[str], nested: bool = False) -> tuple[Column, Column]:
    """First counting value over keys (then nested objects) and the key that gave it."""
    paths = list(keys)
    if nested:
        paths += [f"{o}.{k}" for o in NESTED_OBJECTS for k in keys]
    values = F.array(*[F.struct(lookup(doc, p).alias("value"), F.lit(p).alias("key")) for p in paths])
    first = F.get(F.filter(values, lambda v: v["value"].isNotNull()), F.lit(0))
    return first["value"], first["key"]


def with_doc(runs: DataFrame) -> DataFrame:
    """Add ``_doc``: the body's ``top`` level and its nested objects as maps, each parsed once; null if unreadable."""
    top = F.col("_top")
    objects = [parsed(F.try_element_at(top, F.lit(o))).alias(o) for o in NESTED_OBJECTS]
    return runs.withColumn("_top", parsed(F.col("body"))).withColumn("_doc", F.when(top.isNotNull(), F.struct(top.alias("top"), *objects))).drop("_top")


def scan_run_metrics(runs: DataFrame) -> DataFrame:
    """Per metrics file: readable flag, key count, run time from the name, family."""
    doc = parsed(F.col("body"))
    stamp = F.regexp_extract("run_name", RUN_STAMP, 1)
    run_time = F.when(stamp != "", F.try_to_timestamp(stamp, F.lit("yyyyMMdd_HHmmss")))
    return runs.select(
        "run_name", "file_name",
        doc.isNotNull().alias("readable"),
        F.when(doc.isNotNull(), F.size(doc)).cast("int").alias("n_keys"),
        run_time.cast("timestamp").alias("run_time"),
        F.regexp_replace("run_name", RUN_STAMP, "").alias("family"),
    )


def metric_fallback(runs: DataFrame) -> DataFrame:
    """Validation macro-F1 and accuracy of each run's metrics file, with the keys used."""
    docs = with_doc(runs.where(F.col("file_name") == METRICS_FILE)).where(F.col("_doc").isNotNull())
    f1, f1_key = fallback(F.col("_doc"), VAL_F1_KEYS, nested=True)
    acc, acc_key = fallback(F.col("_doc"), VAL_ACC_KEYS, nested=True)
    return docs.select("run_name", f1.alias("macro_f1"), f1_key.alias("macro_f1_key"), acc.alias("accuracy"),
                       acc_key.alias("accuracy_key"))


def latest_run_per_family(runs: DataFrame, prefixes: list[str] = FAMILY_PREFIXES) -> DataFrame:
    """Greatest readable run name per family prefix, with the count of readable runs."""
    spark = runs.sparkSession
    readable = with_doc(runs.where(F.col("file_name") == METRICS_FILE)).where(F.col("_doc").isNotNull())
    matches = F.filter(F.array(*[F.lit(p) for p in prefixes]), lambda p: F.col("run_name").startswith(p))
    per_prefix = (
        readable.select("run_name", F.explode(matches).alias("prefix"))
        .groupBy("prefix")
        .agg(F.max("run_name").alias("run_name"), F.count(F.lit(1)).alias("n_runs"))
    )
    names = spark.createDataFrame([(p,) for p in prefixes], "prefix string")
    return names.join(per_prefix, "prefix", "left").select(
        "prefix", "run_name", F.coalesce("n_runs", F.lit(0)).cast("long").alias("n_runs")
    )


def best_tuned_run(runs: DataFrame, prefix: str = TUNED_PREFIX) -> DataFrame:
    """The tuned run with the highest macro-F1, preferring its promotion-ready file."""
    docs = with_doc(runs.where(F.col("run_name").startswith(prefix))).where(
        F.col("_doc").isNotNull() & F.col("file_name").isin(PROMOTION_FILE, METRICS_FILE)
    )
    preference = Window.partitionBy("run_name").orderBy(F.when(F.col("file_name") == PROMOTION_FILE, 0).otherwise(1))
    chosen = docs.withColumn("_p", F.row_number().over(preference)).where(F.col("_p") == 1)
    score, _ = fallback(F.col("_doc"), TUNED_F1_KEYS)
    scored = chosen.select("run_name", "file_name", "_doc", score.alias("macro_f1")).where(F.col("macro_f1").isNotNull())
    best = Window.orderBy(F.desc("macro_f1"), F.desc("run_name"))
    return scored.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).drop("_r")


# --- promotion ----------------------------------------------------------------

def _candidate_docs(runs: DataFrame, candidates: list[str], exact: bool) -> DataFrame:
    metrics = runs.where(F.col("file_name") == METRICS_FILE)
    rows = []
    for order, name in enumerate(candidates):
        if exact:
            picked = metrics.where(F.col("run_name") == name)
        else:
            newest = Window.orderBy(F.desc("run_name"))
            picked = (
                metrics.where(F.col("run_name").startswith(name + "_"))
                .withColumn("_n", F.row_number().over(newest))
                .where(F.col("_n") == 1)
            )
        rows.append(picked.select(F.lit(name).alias("model_name"), F.lit(order).alias("_order"), "run_name", "body"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def select_champion(runs: DataFrame, slot: str, candidates: list[str], exact_names: bool,
                    f1_keys: list[str] = PROMOTION_F1_KEYS, acc_keys: list[str] = PROMOTION_ACC_KEYS,
                    promoted_at: dt.datetime | None = None) -> DataFrame:
    """Rank candidates by macro-F1, then accuracy, then declared order; one registry row.

    A candidate without a run, a readable metrics file or a score fails the
    job, as does an empty candidate list.
    """
    if not candidates:
        raise PromotionError("no candidates")
    docs = with_doc(_candidate_docs(runs, candidates, exact_names))
    f1, _ = fallback(F.col("_doc"), f1_keys)
    acc, _ = fallback(F.col("_doc"), acc_keys)
    scored = docs.select(
        "model_name", "_order", "run_name", F.col("_doc").isNotNull().alias("_readable"),
        f1.alias("macro_f1"), F.coalesce(acc, F.lit(0.0)).alias("accuracy"), _bundle(),
    )
    checked = {r["model_name"]: r for r in scored.collect()}
    for name in candidates:
        row = checked.get(name)
        if row is None:
            raise PromotionError(f"no run for candidate {name}")
        if not row["_readable"]:
            raise PromotionError(f"unreadable metrics for candidate {name} ({row['run_name']})")
        if row["macro_f1"] is None:
            raise PromotionError(f"no macro-F1 for candidate {name} ({row['run_name']})")
    return _registry_row(scored, slot, promoted_at)


def _bundle() -> Column:
    """Where the run's model lies, if its document says so; runs known by their metrics alone have none."""
    return F.try_element_at("_doc.top", F.lit("bundle")).alias("bundle")


def _registry_row(scored: DataFrame, slot: str, promoted_at: dt.datetime | None) -> DataFrame:
    rank = Window.orderBy(F.desc("macro_f1"), F.desc("accuracy"), F.asc("_order"))
    ranked = scored.withColumn("_rank", F.row_number().over(rank))
    cand = F.struct(
        F.col("model_name").alias("model_name"), F.col("run_name").alias("run_name"),
        F.col("macro_f1").alias("macro_f1"), F.col("accuracy").alias("accuracy"),
    )
    when = promoted_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return ranked.agg(
        F.max_by("run_name", -F.col("_rank")).alias("run_name"),
        F.max_by("macro_f1", -F.col("_rank")).alias("selected_score"),
        F.max_by("accuracy", -F.col("_rank")).alias("selected_accuracy"),
        F.sort_array(F.collect_list(F.struct(F.col("_rank"), cand.alias("c")))).alias("_c"),
        F.max_by("bundle", -F.col("_rank")).alias("bundle"),
    ).select(
        F.lit(slot).alias("slot"), "run_name", "selected_score", "selected_accuracy",
        F.transform("_c", lambda x: x["c"]).cast(CANDIDATE_TYPE).alias("candidates"),
        F.lit(when).cast("timestamp").alias("promoted_at"), "bundle",
    )


def pin_run(runs: DataFrame, slot: str, run_name: str, model_name: str = TUNED_PREFIX,
            promoted_at: dt.datetime | None = None) -> DataFrame:
    """Pin a named run to a slot without ranking, recording its score."""
    mine = with_doc(runs.where(F.col("run_name") == run_name))
    files = {r["file_name"]: r["_readable"] for r in mine.select("file_name", F.col("_doc").isNotNull().alias("_readable")).collect()}
    if not files.get(METRICS_FILE):
        raise PromotionError(f"run {run_name} has no readable {METRICS_FILE}")
    source = PROMOTION_FILE if files.get(PROMOTION_FILE) else METRICS_FILE
    f1, _ = fallback(F.col("_doc"), TUNED_F1_KEYS)
    acc, _ = fallback(F.col("_doc"), TUNED_ACC_KEYS)
    scored = mine.where(F.col("file_name") == source).select(
        F.lit(model_name).alias("model_name"), F.lit(0).alias("_order"), "run_name", f1.alias("macro_f1"), acc.alias("accuracy"),
        _bundle(),
    )
    return _registry_row(scored, slot, promoted_at)


def registry_folder(spark: SparkSession) -> str:
    """The one registry that all promotions of a shared folder append to."""
    return os.path.join(shared_dir(spark), "serving_registry")


# --- leaderboard --------------------------------------------------------------

LEADERBOARD_ROWS = [
    ("binary", "random_forest", "random_forest_binary_"),
    ("binary", "logistic_regression", "logistic_regression_binary_"),
    ("grouped", "random_forest", "random_forest_multiclass_"),
    ("grouped", "logistic_regression", "logistic_regression_multiclass_"),
    ("fine", "random_forest", "random_forest_33class_"),
    ("fine", "logistic_regression", "logistic_regression_33class_"),
]


def model_leaderboard(runs: DataFrame) -> DataFrame:
    """Validation and test accuracy and macro-F1 of the newest run per task and family."""
    spark = runs.sparkSession
    rows = spark.createDataFrame(LEADERBOARD_ROWS, "task string, family string, prefix string")
    latest = latest_run_per_family(runs, [p for _, _, p in LEADERBOARD_ROWS]).where(F.col("run_name").isNotNull())
    picked = rows.join(latest.select("prefix", "run_name"), "prefix").join(
        runs.where(F.col("file_name") == METRICS_FILE).select("run_name", "body"), "run_name"
    )
    picked = with_doc(picked).select("task", "family", "run_name", "_doc")
    tuned = best_tuned_run(runs).select(F.lit("grouped").alias("task"), F.lit("mlp_tuned").alias("family"), "run_name", "_doc")
    both = picked.unionByName(tuned)
    doc = F.col("_doc")
    return both.select(
        "task", "family", "run_name",
        fallback(doc, VAL_ACC_KEYS_LB, nested=True)[0].alias("val_accuracy"),
        fallback(doc, VAL_F1_KEYS_LB, nested=True)[0].alias("val_macro_f1"),
        fallback(doc, TEST_ACC_KEYS, nested=True)[0].alias("test_accuracy"),
        fallback(doc, TEST_F1_KEYS, nested=True)[0].alias("test_macro_f1"),
    )


# Leaderboard validation keys: val_, validation_, bare, test_.
VAL_F1_KEYS_LB = ["val_macro_f1", "validation_macro_f1", "macro_f1", "test_macro_f1"]
VAL_ACC_KEYS_LB = ["val_accuracy", "validation_accuracy", "accuracy", "test_accuracy"]


def leaderboard_unpivot(board: DataFrame) -> DataFrame:
    """Long (model_name, metric, value) rows for charting, without missing values."""
    metrics = ["val_accuracy", "val_macro_f1", "test_accuracy", "test_macro_f1"]
    long = board.select(
        F.concat_ws("_", "task", "family").alias("model_name"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("e"),
    )
    return long.select("model_name", "e.metric", "e.value").where(F.col("value").isNotNull())
