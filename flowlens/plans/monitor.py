"""Monitoring jobs over the monitor's event log and the flow-table baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.functions.frames import with_single_row
from flowlens.operators import monitoring
from flowlens.operators import slot_drift as drift
from flowlens.plans.sql_fragments import VALID_EVENTS, BASELINE, element
from flowlens.schema import FEATURES
from flowlens.sources import tables


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.valid_events(tables.monitor_events(spark, root))


def _baseline(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.baseline_means(tables.flow_lines(spark, root))


def alert_rate(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.alert_rate(_valid(spark, root))


def prediction_distribution(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.prediction_distribution(_valid(spark, root))


def attack_spike(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.attack_spike(_valid(spark, root))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.feature_drift(_valid(spark, root), _baseline(spark, root))


def risk_level(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.risk_level(_valid(spark, root))


def running_monitor(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.running_monitor(_valid(spark, root), _baseline(spark, root))


def slot_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.slot_drift(tables.prediction_log(spark, root), tables.flow_lines(spark, root), tables.split_assignments(spark, root))


def monitor_status(spark: SparkSession, root: str) -> DataFrame:
    """The monitor's three statuses in one row: alert rate, attack spike and feature drift."""
    valid = _valid(spark, root)
    rate = monitoring.alert_rate(valid).withColumnRenamed("status", "alert_status")
    spike = monitoring.attack_spike(valid).withColumnRenamed("status", "spike_status")
    drifted = monitoring.drift_status(monitoring.feature_drift(valid, _baseline(spark, root))).withColumnRenamed(
        "status", "drift_status"
    )
    return with_single_row(with_single_row(rate, spike), drifted)


FEATURE_DRIFT_SQL = f"""
WITH cur AS (SELECT COUNT(*) AS n, {", ".join(f"AVG({element(i + 1)}) AS c{i + 1}" for i in range(len(FEATURES)))} FROM {VALID_EVENTS}),
base AS {BASELINE},
rows AS ({" UNION ALL ".join(f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS feature, b{i + 1} AS baseline_mean, c{i + 1} AS current_mean FROM cur, base WHERE n > 0" for i, c in enumerate(FEATURES))})
SELECT *, abs(current_mean - baseline_mean) AS drift, COALESCE(abs(current_mean - baseline_mean) > 0.2, false) AS drifted FROM rows
"""

RUNNING_MONITOR_SQL = f"""
WITH v AS (SELECT seq, prediction, confidence, {", ".join(f"{element(i)} AS x{i}" for i in range(1, 6))} FROM {VALID_EVENTS}),
w AS (SELECT seq, prediction, confidence,
             COUNT(*) OVER o AS n_events,
             COUNT(*) FILTER (WHERE prediction = 'ATTACK') OVER o AS n_alerts,
             {", ".join(f"SUM(x{i}) OVER o AS s{i}, COUNT(x{i}) OVER o AS k{i}" for i in range(1, 6))}
      FROM v WINDOW o AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
base AS {BASELINE}
SELECT seq, CAST(n_events AS BIGINT) AS n_events, CAST(n_alerts AS BIGINT) AS n_alerts,
       n_alerts / n_events AS alert_rate,
       {", ".join(f"abs(s{i} / NULLIF(k{i}, 0) - b{i}) AS drift_{i}" for i in range(1, 6))},
       CASE WHEN prediction = 'BENIGN' THEN 'LOW' WHEN confidence IS NULL OR isnan(confidence) THEN NULL
            WHEN confidence >= CASE WHEN n_alerts / n_events > 0.4 THEN 0.7 ELSE 0.9 END THEN 'HIGH'
            WHEN confidence >= 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS risk
FROM w, base
"""
