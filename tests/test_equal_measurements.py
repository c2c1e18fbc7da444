"""Rows with equal measurements, on made-up flow rows with nulls, NaN and signed zeros."""

import os

from pyspark.sql import functions as F

from flowlens.functions.frames import join_facts
from flowlens.operators import thresholds
from flowlens.plans import audit

NAN = float("nan")


def test_facts_reach_every_row_of_a_common_key(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(-1).alias("k"))
    facts = rows.groupBy("k").count()
    got = join_facts(rows, facts, ["k"], ["id"])
    assert got.count() == 3000 and got.where("k = -1").select("count").distinct().collect() == [(2000,)]


def test_threshold_curve_adds_up_over_ranges(spark):
    # made-up log entries: (probability, truth)
    entries = [(k % 50 / 50, "ATTACK" if k % 3 else "BENIGN") for k in range(600)] + [(None, "ATTACK"), (NAN, "BENIGN"), (0.5, None)]
    log = spark.createDataFrame([("binary", a, {"ATTACK": p}) for p, a in entries] + [("class33", "ATTACK", {"ATTACK": 2.0}), ("binary", "ATTACK", None)],
                                "model string, actual string, probabilities map<string,double>")
    used = entries[:600]
    got = {r["threshold"]: tuple(r)[1:] for r in thresholds.detection_threshold_curve(log).collect()}
    assert got == {t: (d, f, d / 400, f / 200) for t in {p for p, _ in used}
                   for d in [sum(p >= t and a == "ATTACK" for p, a in used)] for f in [sum(p >= t and a == "BENIGN" for p, a in used)]}
    only = thresholds.detection_threshold_curve(log.where("actual = 'ATTACK'")).orderBy("threshold").first()
    assert only["detection_rate"] == 1.0 and only["false_alarm_rate"] is None


def test_audit_writes_every_failing_row(spark, data_dir, tmp_path):
    report = audit.audit(spark, os.path.join(data_dir, "odd"), str(tmp_path / "quarantine")).collect()
    kept = spark.read.parquet(str(tmp_path / "quarantine"))
    assert {r["check"]: r["failed"] for r in report if r["failed"]} == {r["check"]: r["count"] for r in kept.groupBy("check").count().collect()}
    assert kept.distinct().count() == kept.count() > 0 and len(report) == 6
    assert kept.where("check = 'null_label'").select(F.get_json_object("key", "$.source_file")).first()[0].startswith("capture")
