"""Metric fallbacks over messy metrics documents and champion ranking."""

import datetime as dt

import pytest

from flowlens.operators import registry as R

WHEN = dt.datetime(2026, 1, 1)


def _runs(spark, rows):
    return spark.createDataFrame([(n, f, b, WHEN) for n, f, b in rows],
                                 "run_name string, file_name string, body string, written_at timestamp")


def test_fallback_skips_text_nan_and_reads_nested(spark):
    # made-up metrics documents for the test
    runs = _runs(spark, [
        ("a_20260101_000000", "metrics.json", '{"val_macro_f1": "n/a", "macro_f1": "0.5", "accuracy": NaN}'),
        ("b_20260101_000000", "metrics.json", '{"validation": {"macro_f1": 0.7, "accuracy": 0.9}}'),
        ("c_20260101_000000", "metrics.json", '{"val_macro_f1": 0.6, "val_accur'),
    ])
    got = {r["run_name"]: r for r in R.metric_fallback(runs).collect()}
    assert got["a_20260101_000000"]["macro_f1"] == 0.5 and got["a_20260101_000000"]["macro_f1_key"] == "macro_f1"
    assert got["a_20260101_000000"]["accuracy"] is None
    assert got["b_20260101_000000"]["macro_f1_key"] == "validation.macro_f1"
    assert "c_20260101_000000" not in got
    scan = {r["run_name"]: r for r in R.scan_run_metrics(runs).collect()}
    assert scan["c_20260101_000000"]["readable"] is False
    assert scan["a_20260101_000000"]["family"] == "a"
    assert scan["a_20260101_000000"]["run_time"] == dt.datetime(2026, 1, 1)


def test_champion_ties_go_to_accuracy_then_declared_order(spark):
    runs = _runs(spark, [
        ("lr", "metrics.json", '{"val_macro_f1": 0.5, "val_accuracy": 0.8}'),
        ("rf", "metrics.json", '{"val_macro_f1": 0.5, "val_accuracy": 0.9}'),
    ])
    assert R.select_champion(runs, "s", ["lr", "rf"], exact_names=True).first()["run_name"] == "rf"
    same = _runs(spark, [("lr", "metrics.json", '{"val_macro_f1": 0.5}'), ("rf", "metrics.json", '{"val_macro_f1": 0.5}')])
    row = R.select_champion(same, "s", ["lr", "rf"], exact_names=True).first()
    assert row["run_name"] == "lr" and row["selected_accuracy"] == 0.0
    assert [c["model_name"] for c in row["candidates"]] == ["lr", "rf"]


def test_pinned_run_needs_its_whole_bundle(spark, data_dir, tmp_path):
    import os

    from flowlens.plans import runs, training

    with pytest.raises(training.BundleError):
        runs.pin_grouped_mlp(spark, os.path.join(data_dir, "sf0.001"), runs_dir=str(tmp_path))


def test_champion_fails_without_score_or_readable_file(spark):
    runs = _runs(spark, [("lr", "metrics.json", '{"val_accuracy": 0.8}'), ("rf", "metrics.json", "{")])
    with pytest.raises(R.PromotionError):
        R.select_champion(runs, "s", ["lr", "rf"], exact_names=True)
    with pytest.raises(R.PromotionError):
        R.select_champion(runs, "s", [], exact_names=True)


def test_latest_run_needs_readable_metrics(spark):
    runs = _runs(spark, [
        ("random_forest_binary_20260101_000000", "metrics.json", "{}"),
        ("random_forest_binary_20260301_000000", "metrics.json", "{broken"),
    ])
    got = {r["prefix"]: r for r in R.latest_run_per_family(runs).collect()}
    assert got["random_forest_binary_"]["run_name"] == "random_forest_binary_20260101_000000"
    assert got["logistic_regression_binary_"]["n_runs"] == 0


def test_run_history_orders_runs_and_measures_change(spark, data_dir):
    import os

    from flowlens.plans import runs

    rows = runs.run_history(spark, os.path.join(data_dir, "sf0.01")).collect()
    by_family = {}
    for r in rows:
        by_family.setdefault(r["family"], []).append(r)
    for family, items in by_family.items():
        items.sort(key=lambda r: r["run_number"])
        assert [r["run_number"] for r in items] == list(range(1, len(items) + 1))
        assert items[0]["change"] is None
        for prev, cur in zip(items, items[1:]):
            assert cur["run_time"] >= prev["run_time"]
            if cur["macro_f1"] is not None and prev["macro_f1"] is not None:
                assert cur["change"] == pytest.approx(cur["macro_f1"] - prev["macro_f1"])
