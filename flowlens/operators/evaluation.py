"""Classification metrics computed as aggregates.

The data is scanned once into confusion counts per group (a model, a split,
...) and pair of classes; every metric -- accuracy, both macro-F1 averages,
weighted F1, the per-class report, the benign false-positive rate -- is
derived from that small table, so evaluating many models costs one pass.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.schema import ATTACK, BENIGN, SLOT_CLASSES


def declared_table(spark: SparkSession, declared: dict, group_col: str = "model") -> DataFrame:
    """(group, cls, cls_idx) rows for a mapping of group value -> class list."""
    rows = [(g, c, i) for g, classes in declared.items() for i, c in enumerate(classes)]
    return spark.createDataFrame(rows, f"{group_col} string, cls string, cls_idx int")


def classes_of(declared: dict, group: Column) -> Column:
    """The declared class array of a group value, null for an unknown group."""
    m = F.create_map(*chain.from_iterable((F.lit(g), F.array(*[F.lit(c) for c in cs])) for g, cs in declared.items()))
    return F.try_element_at(m, group)


def scored_entries(log: DataFrame, declared: dict = SLOT_CLASSES, group_col: str = "model",
                   actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Entries with a known truth whose truth and prediction are both declared classes."""
    classes = classes_of(declared, F.col(group_col))
    return log.where(
        F.col(actual).isNotNull()
        & F.coalesce(F.array_contains(classes, F.col(actual)), F.lit(False))
        & F.coalesce(F.array_contains(classes, F.col(predicted)), F.lit(False))
    )


def confusion_counts(scored: DataFrame, group_cols, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    return scored.groupBy(*group_cols, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def dense_confusion(counts: DataFrame, declared: DataFrame, group_cols) -> DataFrame:
    """K x K counts per group over its declared classes, zeros included."""
    a = declared.select(*group_cols, F.col("cls").alias("actual"), F.col("cls_idx").alias("a_idx"))
    p = declared.select(*group_cols, F.col("cls").alias("predicted"), F.col("cls_idx").alias("p_idx"))
    grid = a.join(p, list(group_cols))
    return grid.join(counts, [*group_cols, "actual", "predicted"], "left").select(
        *group_cols, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "a_idx", "p_idx"
    )


def class_stats(counts: DataFrame, declared: DataFrame, group_cols) -> DataFrame:
    """tp, support and predicted count per group and declared class."""
    as_actual = counts.select(
        *group_cols, F.col("actual").alias("cls"), F.col("n").alias("support"), F.lit(0).cast("long").alias("pred"),
        F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(F.lit(0)).cast("long").alias("tp"),
    )
    as_pred = counts.select(
        *group_cols, F.col("predicted").alias("cls"), F.lit(0).cast("long").alias("support"), F.col("n").alias("pred"),
        F.lit(0).cast("long").alias("tp"),
    )
    sums = as_actual.unionByName(as_pred).groupBy(*group_cols, "cls").agg(
        F.sum("tp").alias("tp"), F.sum("support").alias("support"), F.sum("pred").alias("pred")
    )
    out = declared.join(sums, [*group_cols, "cls"], "left").select(
        *group_cols, "cls", "cls_idx",
        F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("pred", F.lit(0)).cast("long").alias("pred"),
    )
    f1 = F.coalesce(F.try_divide(F.lit(2.0) * F.col("tp"), F.col("support") + F.col("pred")), F.lit(0.0))
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("pred")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    return out.withColumn("f1", f1).withColumn("precision", precision).withColumn("recall", recall).withColumn(
        "observed", (F.col("support") + F.col("pred")) > 0
    )


def summary_scores(stats: DataFrame, group_cols) -> DataFrame:
    """Rows, accuracy, observed/declared macro-F1 and weighted F1 per group."""
    rows = F.sum("support")
    return stats.groupBy(*group_cols).agg(
        rows.alias("rows"),
        F.try_divide(F.sum("tp").cast("double"), rows).alias("accuracy"),
        F.avg(F.when(F.col("observed"), F.col("f1"))).alias("macro_f1"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), rows).alias("weighted_f1"),
        F.count_if(F.col("observed")).cast("int").alias("n_observed"),
        F.count(F.lit(1)).cast("int").alias("n_declared"),
        F.avg("f1").alias("macro_f1_declared"),
    )


def report_rows(stats: DataFrame, group_cols, observed_only: bool = False) -> DataFrame:
    """Per-class precision/recall/F1/support, then accuracy, macro and weighted rows."""
    per_class = stats.where(F.col("observed")) if observed_only else stats
    classes = per_class.select(
        *group_cols, F.col("cls").alias("row"), "precision", "recall", "f1", "support",
        F.col("cls_idx").alias("_order"),
    )
    total = F.sum("support")
    sums = per_class.groupBy(*group_cols).agg(
        total.alias("total"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), total).alias("wp"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), total).alias("wr"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), total).alias("wf"),
    )
    null = F.lit(None).cast("double")
    summary = sums.select(
        *group_cols,
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("row"), null.alias("precision"), null.alias("recall"),
                         F.try_divide(F.col("tp").cast("double"), F.col("total")).alias("f1"), F.col("total").alias("support"),
                         F.lit(100000).alias("_order")),
                F.struct(F.lit("macro avg").alias("row"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                         F.col("mf").alias("f1"), F.col("total").alias("support"), F.lit(100001).alias("_order")),
                F.struct(F.lit("weighted avg").alias("row"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                         F.col("wf").alias("f1"), F.col("total").alias("support"), F.lit(100002).alias("_order")),
            )
        ).alias("e"),
    ).select(*group_cols, "e.*")
    return classes.unionByName(summary)


def benign_fpr(stats: DataFrame, group_cols, benign: str = BENIGN) -> DataFrame:
    """Share of truly benign entries predicted otherwise, or null with a reason."""
    agg = stats.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("k"),
        F.max(F.when(F.col("cls") == benign, F.lit(1))).alias("has_benign"),
        F.sum(F.when(F.col("cls") == benign, F.col("support"))).alias("b_rows"),
        F.sum(F.when(F.col("cls") == benign, F.col("tp"))).alias("b_tp"),
    )
    reason = (
        F.when(F.col("k") != 2, F.lit("not_binary"))
        .when(F.col("has_benign").isNull(), F.lit("no_benign_class"))
        .when(F.coalesce(F.col("b_rows"), F.lit(0)) == 0, F.lit("no_benign_rows"))
    )
    value = F.when(reason.isNull(), (F.col("b_rows") - F.col("b_tp")).cast("double") / F.col("b_rows"))
    return agg.select(*group_cols, value.alias("benign_fpr"), reason.alias("reason"))


def mean_attack_probability(df: DataFrame, group_cols, probabilities: str = "probabilities",
                            attack: str = ATTACK) -> DataFrame:
    """Entries with probabilities and the mean probability of the ATTACK class."""
    has = F.col(probabilities).isNotNull()
    return df.groupBy(*group_cols).agg(
        F.count_if(has).alias("entries"),
        F.avg(F.when(has, F.try_element_at(F.col(probabilities), F.lit(attack)))).alias("mean_attack_probability"),
    )


# --- the serving log --------------------------------------------------------

def _log_declared(log: DataFrame, declared: dict) -> DataFrame:
    models = log.select("model").distinct()
    return declared_table(log.sparkSession, declared).join(models, "model")


def log_confusion_matrix(log: DataFrame, declared: dict = SLOT_CLASSES) -> DataFrame:
    counts = confusion_counts(scored_entries(log, declared), ["model"])
    return dense_confusion(counts, _log_declared(log, declared), ["model"]).select("model", "actual", "predicted", "n")


def log_class_stats(log: DataFrame, declared: dict = SLOT_CLASSES) -> DataFrame:
    counts = confusion_counts(scored_entries(log, declared), ["model"])
    return class_stats(counts, _log_declared(log, declared), ["model"])


def log_split_scores(log: DataFrame, declared: dict = SLOT_CLASSES) -> DataFrame:
    s = summary_scores(log_class_stats(log, declared), ["model"])
    return s.where(F.col("rows") > 0).select("model", F.col("rows").cast("long").alias("rows"), "accuracy", "macro_f1", "weighted_f1")


def log_classification_report(log: DataFrame, declared: dict = SLOT_CLASSES) -> DataFrame:
    stats = log_class_stats(log, declared)
    rep = report_rows(stats, ["model"])
    return rep.select("model", "row", "precision", "recall", "f1", F.col("support").cast("long").alias("support"))


def log_macro_f1_declared_vs_observed(log: DataFrame, declared: dict = SLOT_CLASSES) -> DataFrame:
    s = summary_scores(log_class_stats(log, declared), ["model"])
    return s.where(F.col("rows") > 0).select(
        "model", "n_observed", F.col("macro_f1").alias("macro_f1_observed"), "n_declared", "macro_f1_declared"
    )


def log_benign_fpr(log: DataFrame, declared: dict = SLOT_CLASSES) -> DataFrame:
    """One row per model in the log; a model with no declared classes is not binary."""
    stats = log_class_stats(log, declared)
    fpr = benign_fpr(stats, ["model"]).withColumn("_known", F.lit(True))
    models = log.select("model").distinct()
    return models.join(fpr, "model", "left").select(
        "model", "benign_fpr",
        F.when(F.col("_known").isNull(), F.lit("not_binary")).otherwise(F.col("reason")).alias("reason"),
    )


def log_mean_attack_probability(log: DataFrame) -> DataFrame:
    return mean_attack_probability(log, ["model"]).select(
        "model", F.col("entries").cast("long").alias("entries"), "mean_attack_probability"
    )


def _declared_sql(declared: dict = SLOT_CLASSES) -> str:
    rows = ", ".join(f"('{g}', '{c}')" for g, cs in declared.items() for c in cs)
    return f"(SELECT * FROM (VALUES {rows}) AS t(model, cls))"


def _scored_sql() -> str:
    d = _declared_sql()
    return (
        f"(SELECT l.* FROM prediction_log l WHERE l.actual IS NOT NULL "
        f"AND EXISTS (SELECT 1 FROM {d} d WHERE d.model = l.model AND d.cls = l.actual) "
        f"AND EXISTS (SELECT 1 FROM {d} d WHERE d.model = l.model AND d.cls = l.predicted))"
    )


CONFUSION_MATRIX_SQL = f"""
WITH d AS {_declared_sql()}, m AS (SELECT DISTINCT model FROM prediction_log),
     c AS (SELECT model, actual, predicted, COUNT(*) AS n FROM {_scored_sql()} GROUP BY ALL)
SELECT a.model, a.cls AS actual, p.cls AS predicted, CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM d a JOIN d p ON a.model = p.model JOIN m ON m.model = a.model
LEFT JOIN c ON c.model = a.model AND c.actual = a.cls AND c.predicted = p.cls
"""

_STATS_SQL = f"""
WITH d AS {_declared_sql()}, s AS {_scored_sql()},
st AS (
  SELECT d.model, d.cls,
         (SELECT COUNT(*) FROM s WHERE s.model = d.model AND s.actual = d.cls AND s.predicted = d.cls) AS tp,
         (SELECT COUNT(*) FROM s WHERE s.model = d.model AND s.actual = d.cls) AS support,
         (SELECT COUNT(*) FROM s WHERE s.model = d.model AND s.predicted = d.cls) AS pred
  FROM d),
f AS (SELECT *, CASE WHEN support + pred = 0 THEN 0.0 ELSE 2.0 * tp / (support + pred) END AS f1 FROM st)
"""

SPLIT_SCORES_SQL = _STATS_SQL + """
SELECT model, CAST(SUM(support) AS BIGINT) AS rows, SUM(tp) / SUM(support) AS accuracy,
       AVG(f1) FILTER (WHERE support + pred > 0) AS macro_f1, SUM(f1 * support) / SUM(support) AS weighted_f1
FROM f GROUP BY model HAVING SUM(support) > 0
"""

MACRO_F1_DECLARED_VS_OBSERVED_SQL = _STATS_SQL + """
SELECT model, CAST(COUNT(*) FILTER (WHERE support + pred > 0) AS INTEGER) AS n_observed,
       AVG(f1) FILTER (WHERE support + pred > 0) AS macro_f1_observed,
       CAST(COUNT(*) AS INTEGER) AS n_declared, AVG(f1) AS macro_f1_declared
FROM f GROUP BY model HAVING SUM(support) > 0
"""

BENIGN_FPR_SQL = _STATS_SQL + """
, b AS (SELECT model, COUNT(*) AS k, COUNT(*) FILTER (WHERE cls = 'BENIGN') AS has_b,
              SUM(support) FILTER (WHERE cls = 'BENIGN') AS b_rows, SUM(tp) FILTER (WHERE cls = 'BENIGN') AS b_tp
       FROM f GROUP BY model),
r AS (SELECT m.model, CASE WHEN b.model IS NULL OR b.k != 2 THEN 'not_binary' WHEN b.has_b = 0 THEN 'no_benign_class'
                           WHEN COALESCE(b.b_rows, 0) = 0 THEN 'no_benign_rows' END AS reason, b.b_rows, b.b_tp
      FROM (SELECT DISTINCT model FROM prediction_log) m LEFT JOIN b ON m.model = b.model)
SELECT model, CASE WHEN reason IS NULL THEN (b_rows - b_tp) / b_rows END AS benign_fpr, reason FROM r
"""

MEAN_ATTACK_PROBABILITY_SQL = """
SELECT model, COUNT(probabilities) AS entries,
       AVG(probabilities['ATTACK']) FILTER (WHERE probabilities IS NOT NULL) AS mean_attack_probability
FROM prediction_log GROUP BY model
"""
