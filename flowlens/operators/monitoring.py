"""Monitoring of scored events: alert rate, prediction mix, drift and risk.

Events are keyed by an arrival sequence number.  A redelivered event carries
the same ``seq`` and is counted once; events whose feature list has the wrong
length take no part.  Running ("as of this event") statistics use blocked
prefix sums: totals per block of sequence numbers are accumulated over the
small block table, and only a block's own events are ordered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.frames import with_single_row
from flowlens.functions.values import finite_or_null
from flowlens.schema import ATTACK, BENIGN, FEATURES

ALERT_RATE_THRESHOLD = 0.4
SPIKE_THRESHOLD = 0.5
DRIFT_THRESHOLD = 0.2


def valid_events(events: DataFrame, n_features: int = len(FEATURES)) -> DataFrame:
    """Each seq once, and only events with exactly ``n_features`` values.

    The length is checked before the shuffle, which then leaves the values out unless they are used.
    """
    return events.where(F.size("features") == n_features).dropDuplicates(["seq"])


def is_alert(prediction: Column, alert_label: str = ATTACK) -> Column:
    return F.coalesce(prediction == F.lit(alert_label), F.lit(False))


def alert_rate(valid: DataFrame, threshold: float = ALERT_RATE_THRESHOLD) -> DataFrame:
    """Events, alerts, alert rate (0 when empty) and a HIGH_ALERT_RATE status."""
    agg = valid.agg(F.count(F.lit(1)).alias("events"), F.count_if(is_alert(F.col("prediction"))).alias("alerts"))
    rate = F.coalesce(F.try_divide(F.col("alerts").cast("double"), F.col("events")), F.lit(0.0))
    return agg.select(
        "events", "alerts", rate.alias("alert_rate"),
        F.when(rate > threshold, F.lit("HIGH_ALERT_RATE")).otherwise(F.lit("NORMAL")).alias("status"),
    )


ALERT_RATE_SQL = """
WITH v AS (SELECT DISTINCT ON (seq) * FROM monitor_events WHERE len(features) = 39)
SELECT COUNT(*) AS events, COUNT(*) FILTER (WHERE prediction = 'ATTACK') AS alerts,
       COALESCE(COUNT(*) FILTER (WHERE prediction = 'ATTACK') / NULLIF(COUNT(*), 0), 0.0) AS alert_rate,
       CASE WHEN COALESCE(COUNT(*) FILTER (WHERE prediction = 'ATTACK') / NULLIF(COUNT(*), 0), 0.0) > 0.4
            THEN 'HIGH_ALERT_RATE' ELSE 'NORMAL' END AS status
FROM v
"""


def prediction_distribution(valid: DataFrame) -> DataFrame:
    """Events per predicted class (null its own row) and their share."""
    counts = valid.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("prediction", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


PREDICTION_DISTRIBUTION_SQL = """
WITH v AS (SELECT DISTINCT ON (seq) * FROM monitor_events WHERE len(features) = 39)
SELECT prediction, COUNT(*) AS n, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM v GROUP BY prediction
"""


def attack_spike(valid: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Attack share (null when no events) and NO_DATA / SPIKE / NORMAL."""
    agg = valid.agg(F.count(F.lit(1)).alias("events"), F.count_if(is_alert(F.col("prediction"))).alias("alerts"))
    share = F.try_divide(F.col("alerts").cast("double"), F.col("events"))
    status = (
        F.when(F.col("events") == 0, F.lit("NO_DATA")).when(share > threshold, F.lit("SPIKE")).otherwise(F.lit("NORMAL"))
    )
    return agg.select(share.alias("attack_share"), status.alias("status"))


ATTACK_SPIKE_SQL = """
WITH v AS (SELECT DISTINCT ON (seq) * FROM monitor_events WHERE len(features) = 39),
a AS (SELECT COUNT(*) AS events, COUNT(*) FILTER (WHERE prediction = 'ATTACK') AS alerts FROM v)
SELECT alerts / NULLIF(events, 0) AS attack_share,
       CASE WHEN events = 0 THEN 'NO_DATA' WHEN alerts / events > 0.5 THEN 'SPIKE' ELSE 'NORMAL' END AS status
FROM a
"""


def baseline_means(flows: DataFrame, features=FEATURES) -> DataFrame:
    """One row: the mean of each feature over finite values (b1 .. b39)."""
    return flows.agg(*[F.avg(finite_or_null(c)).alias(f"b{i + 1}") for i, c in enumerate(features)])


def feature_value(i: int) -> Column:
    """Finite value at 1-based position i of the features array, else null."""
    return finite_or_null(F.try_element_at(F.col("features"), F.lit(i)))


def feature_drift(valid: DataFrame, baseline: DataFrame, features=FEATURES,
                  threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Per feature: baseline mean, monitored mean, |gap| and whether it exceeds the threshold."""
    current = valid.agg(
        F.count(F.lit(1)).alias("_n"), *[F.avg(feature_value(i + 1)).alias(f"c{i + 1}") for i in range(len(features))]
    )
    both = with_single_row(current, baseline)
    rows = both.where(F.col("_n") > 0).select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"), F.lit(c).alias("feature"),
                        F.col(f"b{i + 1}").alias("baseline_mean"), F.col(f"c{i + 1}").alias("current_mean"),
                    )
                    for i, c in enumerate(features)
                ]
            )
        ).alias("e")
    ).select("e.*")
    drift = F.abs(F.col("current_mean") - F.col("baseline_mean"))
    return rows.withColumn("drift", drift).withColumn("drifted", F.coalesce(F.col("drift") > threshold, F.lit(False)))


def drift_status(drift: DataFrame) -> DataFrame:
    """DRIFT if any feature drifted, else NO_DRIFT."""
    return drift.agg(F.coalesce(F.bool_or("drifted"), F.lit(False)).alias("any_drift")).select(
        "any_drift", F.when(F.col("any_drift"), F.lit("DRIFT")).otherwise(F.lit("NO_DRIFT")).alias("status")
    )


def risk(prediction: Column, confidence: Column, rate: Column, alert_threshold: float = ALERT_RATE_THRESHOLD) -> Column:
    """LOW for BENIGN; else HIGH at >= 0.9 (0.7 under a high alert rate), MEDIUM at >= 0.5."""
    conf = F.when(~F.isnan(confidence), confidence)
    high = F.when(rate > alert_threshold, F.lit(0.7)).otherwise(F.lit(0.9))
    return (
        F.when(F.coalesce(prediction == F.lit(BENIGN), F.lit(False)), F.lit("LOW"))
        .when(conf.isNull(), F.lit(None).cast("string"))
        .when(conf >= high, F.lit("HIGH"))
        .when(conf >= F.lit(0.5), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def risk_level(valid: DataFrame) -> DataFrame:
    """Risk of every valid event under the whole log's alert rate."""
    rate = alert_rate(valid).select(F.col("alert_rate").alias("_rate"))
    scored = with_single_row(valid.select("seq", "prediction", "confidence"), rate)
    return scored.select("seq", "prediction", "confidence", risk(F.col("prediction"), F.col("confidence"), F.col("_rate")).alias("risk"))


RISK_LEVEL_SQL = """
WITH v AS (SELECT DISTINCT ON (seq) * FROM monitor_events WHERE len(features) = 39),
r AS (SELECT COALESCE(COUNT(*) FILTER (WHERE prediction = 'ATTACK') / NULLIF(COUNT(*), 0), 0.0) AS rate FROM v)
SELECT seq, prediction, confidence,
  CASE WHEN prediction = 'BENIGN' THEN 'LOW'
       WHEN confidence IS NULL THEN NULL
       WHEN confidence >= (CASE WHEN r.rate > 0.4 THEN 0.7 ELSE 0.9 END) THEN 'HIGH'
       WHEN confidence >= 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS risk
FROM v, r
"""


def _running_names(n_drift: int) -> list[str]:
    return ["n", "a", *[f"s{i}" for i in range(1, n_drift + 1)], *[f"c{i}" for i in range(1, n_drift + 1)]]


def _measured(valid: DataFrame, n_drift: int, block_size: int) -> DataFrame:
    """What each event adds to the running values, with its block of sequence numbers."""
    values = [feature_value(i) for i in range(1, n_drift + 1)]
    return valid.select(
        F.floor(F.col("seq") / F.lit(block_size)).cast("long").alias("block"), "seq", "prediction", "confidence",
        F.lit(1).cast("long").alias("n"), is_alert(F.col("prediction")).cast("long").alias("a"),
        *[F.coalesce(v, F.lit(0.0)).alias(f"s{i}") for i, v in enumerate(values, 1)],
        *[v.isNotNull().cast("long").alias(f"c{i}") for i, v in enumerate(values, 1)])


def running_in_blocks(valid: DataFrame, n_drift: int = 5, block_size: int = 65536) -> DataFrame:
    """Counts and sums of each event and those before it in its own block: n, a (alerts), s1.. (sums), c1.. (counts)."""
    upto = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _measured(valid, n_drift, block_size).select(
        "block", "seq", "prediction", "confidence", *[F.sum(m).over(upto).alias(m) for m in _running_names(n_drift)])


def after_earlier_blocks(running: DataFrame, totals: DataFrame, baseline: DataFrame, n_drift: int = 5) -> DataFrame:
    """The monitor's rows from running values within blocks and each block's totals (``block, n, a, s1.., c1..``)."""
    names = _running_names(n_drift)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("block").alias("_of"), *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"_{m}") for m in names])
    summed = running.join(offsets, F.col("block") == F.col("_of")).select(
        "seq", "prediction", "confidence", *[(F.col(f"_{m}") + F.col(m)).alias(m) for m in names])
    summed = with_single_row(summed, baseline.select(*[f"b{i}" for i in range(1, n_drift + 1)]))
    rate = F.col("a").cast("double") / F.col("n")
    drifts = [F.abs(F.try_divide(F.col(f"s{i}"), F.col(f"c{i}")) - F.col(f"b{i}")).alias(f"drift_{i}") for i in range(1, n_drift + 1)]
    return summed.select(
        "seq", F.col("n").cast("long").alias("n_events"), F.col("a").cast("long").alias("n_alerts"), rate.alias("alert_rate"), *drifts,
        risk(F.col("prediction"), F.col("confidence"), rate).alias("risk"))


def running_monitor(valid: DataFrame, baseline: DataFrame, n_drift: int = 5, block_size: int = 65536) -> DataFrame:
    """For each event, counts, alert rate, first drift scores and risk over all events up to it.

    Blocked prefix sums: totals per block of ``block_size`` sequence numbers
    are accumulated over the block table, then a window inside each block
    adds the event's own running sums.  No step orders the whole log in one task.
    """
    totals = _measured(valid, n_drift, block_size).groupBy("block").agg(*[F.sum(m).alias(m) for m in _running_names(n_drift)])
    return after_earlier_blocks(running_in_blocks(valid, n_drift, block_size), totals, baseline, n_drift)
