"""Streams equal their batch twins across micro-batches and a restart."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from flowlens.operators import monitoring, serving_log
from flowlens.sources import tables
from flowlens.streaming import events, hourly, recent
from tests.conftest import assert_same, duck


def _land(df, folder, parts):
    for i, part in enumerate(parts):
        df.where(part).coalesce(1).write.mode("append").parquet(folder)


def test_recent_log_and_monitor_match_batch_after_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="stream-")
    log = tables.prediction_log(spark, root)
    landing = os.path.join(work, "log_landing")
    state, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    cut = log.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY entry_id)")).first()[0]
    _land(log, landing, [F.col("entry_id") > cut])
    recent.keep_recent(spark, landing, log.schema, state, ckpt)
    _land(log, landing, [F.col("entry_id") <= cut])
    got = recent.keep_recent(spark, landing, log.schema, state, ckpt).toPandas()
    want = serving_log.recent_predictions(log).toPandas()
    key = ["model", "recency"]
    pd.testing.assert_frame_equal(got.sort_values(key).reset_index(drop=True), want.sort_values(key).reset_index(drop=True),
                                  check_dtype=False)

    ev = tables.monitor_events(spark, root)
    ev_landing = os.path.join(work, "ev_landing")
    mid = ev.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq)")).first()[0]
    base = monitoring.baseline_means(tables.flow_lines(spark, root))
    _land(ev, ev_landing, [F.col("seq") > mid])
    events.monitor_events_stream(spark, ev_landing, base, os.path.join(work, "mon"), os.path.join(work, "mon_ckpt"))
    _land(ev, ev_landing, [F.col("seq") <= mid])
    got = events.monitor_events_stream(spark, ev_landing, base, os.path.join(work, "mon"), os.path.join(work, "mon_ckpt"))
    want = monitoring.running_monitor(monitoring.valid_events(ev), base)
    g = got.toPandas().sort_values("seq").reset_index(drop=True)
    w = want.toPandas().sort_values("seq").reset_index(drop=True)
    pd.testing.assert_frame_equal(g[w.columns], w)


def test_monitor_status_from_totals_matches_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="status-")
    ev = tables.monitor_events(spark, root)
    landing = os.path.join(work, "landing")
    ev.coalesce(1).write.parquet(landing)
    base = monitoring.baseline_means(tables.flow_lines(spark, root))
    events.monitor_events_stream(spark, landing, base, os.path.join(work, "w"), os.path.join(work, "c"))
    got = events.latest_status(spark, os.path.join(work, "w")).first()
    valid = monitoring.valid_events(ev)
    rate = monitoring.alert_rate(valid).first()
    spike = monitoring.attack_spike(valid).first()
    drift = monitoring.drift_status(monitoring.feature_drift(valid, base)).first()
    assert (got["events"], got["alerts"], got["alert_status"]) == (rate["events"], rate["alerts"], rate["status"])
    assert got["alert_rate"] == rate["alert_rate"]
    assert got["spike_status"] == spike["status"] and got["drift_status"] == drift["status"]


def test_recent_log_reset_keeps_only_later_entries(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    log = tables.prediction_log(spark, root)
    work = tempfile.mkdtemp(prefix="reset-")
    before, after = os.path.join(work, "before"), os.path.join(work, "after")
    cut = log.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY entry_id)")).first()[0]
    _land(log, before, [F.col("entry_id") <= cut])
    state, ckpt = recent.reset(spark)
    recent.keep_recent(spark, before, log.schema, state, ckpt)
    state, ckpt = recent.reset(spark)
    assert recent.current_recent(spark, state).count() == 0
    _land(log, after, [F.col("entry_id") > cut])
    got = recent.keep_recent(spark, after, log.schema, state, ckpt)
    assert got.where(F.col("entry_id") <= cut).count() == 0
    want = serving_log.recent_predictions(log.where(F.col("entry_id") > cut))
    assert got.count() == want.count()


def test_hourly_alerts_correct_published_hours(spark, data_dir, monkeypatch):
    monkeypatch.setattr(hourly, "ROLL_UP", 3)
    monkeypatch.setattr(hourly, "SEQ_BLOCK", 50)
    root = os.path.join(data_dir, "sf0.01")
    work = tempfile.mkdtemp(prefix="hourly-")
    landing = os.path.join(work, "landing")
    events_ = tables.monitor_events(spark, root)
    assert hourly.hourly_alerts(spark, work).collect() == []
    seen_counts = []
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # half an hour off full hours
    try:
        for k in [4, 0, 2, 2, 1, 3, 0]:  # out of order, and some delivered again
            _land(events_, landing, [F.pmod(F.xxhash64("event_time"), F.lit(5)) == k])
            got = hourly.keep_hourly_alerts(spark, landing, os.path.join(work, "w"), os.path.join(work, "c"))
            seen_counts.append(got.agg(F.sum("events")).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seen_counts == sorted(seen_counts) and seen_counts[2] == seen_counts[3] and seen_counts[5] == seen_counts[6]
    assert_same(hourly.hourly_alerts(spark, os.path.join(work, "w")), duck(root).execute(hourly.HOURLY_ALERTS_SQL).df(), ["hour_start"])
