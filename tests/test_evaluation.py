"""Metric arithmetic against recorded confusion matrices."""

import pytest
from pyspark.sql import functions as F

from flowlens.operators import evaluation as E

GROUPED = ["BENIGN", "DDoS", "DoS", "Mirai", "Rare", "Recon", "Spoofing"]
GROUPED_MATRIX = [
    [10122, 0, 0, 0, 0, 3, 11],
    [0, 6406, 1095, 0, 0, 0, 0],
    [0, 768, 1016, 0, 0, 0, 1],
    [1, 2, 1, 577, 0, 0, 0],
    [8, 0, 0, 0, 0, 0, 0],
    [127, 0, 0, 0, 0, 25, 1],
    [52, 0, 0, 0, 0, 0, 56],
]


def _stats(spark, classes, matrix):
    rows = [("m", a, p, n) for i, a in enumerate(classes) for j, p in enumerate(classes) if (n := matrix[i][j])]
    counts = spark.createDataFrame(rows, "model string, actual string, predicted string, n long")
    declared = E.declared_table(spark, {"m": classes})
    return E.class_stats(counts, declared, ["model"])


def test_grouped_scores_match_recorded_run(spark):
    s = E.summary_scores(_stats(spark, GROUPED, GROUPED_MATRIX), ["model"]).first()
    assert s["accuracy"] == pytest.approx(0.8978887134964483, abs=1e-12)
    assert s["macro_f1"] == pytest.approx(0.6128621021279084, abs=1e-12)
    assert s["weighted_f1"] == pytest.approx(0.897990071250295, abs=1e-12)


def test_binary_scores_and_benign_fpr(spark):
    stats = _stats(spark, ["ATTACK", "BENIGN"], [[1950, 50], [2, 1998]])
    s = E.summary_scores(stats, ["model"]).first()
    assert s["accuracy"] == pytest.approx(0.987, abs=1e-12)
    assert s["macro_f1"] == pytest.approx(0.9869981277303932, abs=1e-12)
    assert E.benign_fpr(stats, ["model"]).first()["benign_fpr"] == pytest.approx(0.001)


def test_benign_fpr_reasons(spark):
    three = _stats(spark, ["A", "B", "C"], [[1, 0, 0], [0, 1, 0], [0, 0, 1]])
    assert E.benign_fpr(three, ["model"]).first()["reason"] == "not_binary"
    no_benign = _stats(spark, ["A", "B"], [[1, 0], [0, 1]])
    assert E.benign_fpr(no_benign, ["model"]).first()["reason"] == "no_benign_class"
    no_rows = _stats(spark, ["ATTACK", "BENIGN"], [[3, 0], [0, 0]])
    assert E.benign_fpr(no_rows, ["model"]).first()["reason"] == "no_benign_rows"


def test_unseen_class_scores_zero_and_report_rows(spark):
    stats = _stats(spark, GROUPED, GROUPED_MATRIX)
    rare = stats.where(F.col("cls") == "Rare").first()
    assert (rare["precision"], rare["recall"], rare["f1"]) == (0.0, 0.0, 0.0)
    s = E.summary_scores(stats, ["model"]).first()
    assert s["macro_f1_declared"] * s["n_declared"] == pytest.approx(s["macro_f1"] * s["n_observed"])
    report = {r["row"]: r for r in E.report_rows(stats, ["model"]).collect()}
    assert report["accuracy"]["precision"] is None
    assert report["accuracy"]["support"] == sum(map(sum, GROUPED_MATRIX))


def test_scored_entries_need_declared_truth_and_prediction(spark):
    # made-up log rows for the test
    log = spark.createDataFrame(
        [("binary", "ATTACK", "BENIGN"), ("binary", None, "ATTACK"), ("binary", "attack", "ATTACK"), ("class33", "XSS", "DDoS")],
        "model string, actual string, predicted string",
    )
    assert E.scored_entries(log).count() == 1
