"""Monitor thresholds, empty logs and running statistics."""

import math

import pytest
from pyspark.sql import functions as F

from flowlens.operators import monitoring as M

SCHEMA = "seq long, features array<double>, prediction string, confidence double"


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _baseline(spark, value=0.5):
    return spark.createDataFrame([tuple([value] * 39)], ", ".join(f"b{i} double" for i in range(1, 40)))


def test_single_event_against_half_baseline(spark):
    ev = M.valid_events(_events(spark, [(1, [0.0] * 39, "ATTACK", 0.85)]))
    rate = M.alert_rate(ev).first()
    assert rate["alert_rate"] == 1.0 and rate["status"] == "HIGH_ALERT_RATE"
    drift = M.feature_drift(ev, _baseline(spark)).collect()
    assert len(drift) == 39 and all(r["drift"] == 0.5 and r["drifted"] for r in drift)
    assert M.risk_level(ev).first()["risk"] == "HIGH"


def test_thresholds_are_strict(spark):
    rows = [(i, [0.0] * 39, "ATTACK" if i < 2 else "BENIGN", 0.5) for i in range(5)]
    assert M.alert_rate(_events(spark, rows)).first()["status"] == "NORMAL"
    half = [(i, [0.0] * 39, "ATTACK" if i < 2 else "BENIGN", 0.5) for i in range(4)]
    assert M.attack_spike(_events(spark, half)).first()["status"] == "NORMAL"
    drift = M.feature_drift(_events(spark, [(1, [0.7] * 39, "BENIGN", 0.5)]), _baseline(spark)).collect()
    assert not any(r["drifted"] for r in drift)


def test_risk_threshold_moves_with_alert_rate(spark):
    df = spark.createDataFrame([("ATTACK", 0.7, 0.4), ("ATTACK", 0.7, 0.41), ("BENIGN", 0.99, 0.9), ("X", None, 0.1)],
                               "p string, c double, r double")
    got = [r[0] for r in df.select(M.risk(F.col("p"), F.col("c"), F.col("r"))).collect()]
    assert got == ["MEDIUM", "HIGH", "LOW", None]


def test_empty_log(spark):
    ev = M.valid_events(_events(spark, []))
    assert M.alert_rate(ev).first()["alert_rate"] == 0.0
    assert M.attack_spike(ev).first()["status"] == "NO_DATA"
    assert M.feature_drift(ev, _baseline(spark)).count() == 0
    assert M.prediction_distribution(ev).count() == 0


def test_invalid_and_repeated_events_take_no_part(spark):
    rows = [(1, [0.0] * 39, "ATTACK", 0.9), (1, [0.0] * 39, "ATTACK", 0.9), (2, [0.0] * 38, "ATTACK", 0.9),
            (3, [], "BENIGN", 0.9)]
    assert M.valid_events(_events(spark, rows)).count() == 1


def test_running_monitor_equals_brute_force(spark):
    # made-up events for the test, including NaN and infinite values
    rows = []
    for s in range(60):
        feats = [float((s * 7 + i) % 11) for i in range(39)]
        if s % 9 == 0:
            feats[0] = float("nan")
        if s % 13 == 0:
            feats[2] = float("inf")
        rows.append((s * 3, feats, "ATTACK" if s % 3 else "BENIGN", (s % 10) / 10))
    base = _baseline(spark, 1.0)
    got = {r["seq"]: r for r in M.running_monitor(_events(spark, rows), base, block_size=8).collect()}
    n = alerts = 0
    sums, cnts = [0.0] * 5, [0] * 5
    for seq, feats, pred, conf in sorted(rows):
        n += 1
        alerts += pred == "ATTACK"
        for i in range(5):
            if math.isfinite(feats[i]):
                sums[i] += feats[i]
                cnts[i] += 1
        r = got[seq]
        assert (r["n_events"], r["n_alerts"]) == (n, alerts)
        assert r["alert_rate"] == pytest.approx(alerts / n)
        for i in range(5):
            want = abs(sums[i] / cnts[i] - 1.0) if cnts[i] else None
            assert r[f"drift_{i + 1}"] == (pytest.approx(want) if want is not None else None)
