"""Alert rate and attack spikes of every hour, current while events stream in, however late they come."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.monitoring import ALERT_RATE_THRESHOLD, SPIKE_THRESHOLD, is_alert
from flowlens.schema import FEATURES
from flowlens.streaming import batches
from flowlens.streaming.events import ROLL_UP, SEQ_BLOCK, event_schema
from flowlens.streaming.seen import run_batches, write_new


def keep_hourly_alerts(spark: SparkSession, landing: str, work: str, checkpoint: str, n_features: int = len(FEATURES),
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Count the landed events per hour and return the hours as they are now.

    A batch stores what its new events add to each hour.  An hour is the sum of these
    additions, so a late event corrects it whenever it comes, and no watermark drops one.
    Events with a wrong number of features take no part.
    """
    store, hours = os.path.join(work, "events"), os.path.join(work, "hours")

    def process(batch: DataFrame, batch_id: int) -> None:
        # Seconds since 1970 are the same in every time zone.
        hour = F.floor(F.unix_seconds("event_time") / 3600)
        valid = batch.where(F.size("features") == n_features).select(
            "seq", hour.alias("hour"), is_alert(F.col("prediction")).alias("alert"), F.floor(F.col("seq") / SEQ_BLOCK).alias("block"))
        new = write_new(valid, store, batch_id, ["seq"], "block")
        added = new.groupBy("hour").agg(F.count(F.lit(1)).alias("events"), F.count_if("alert").alias("alerts"))
        if batch_id and batch_id % ROLL_UP == 0:  # from here on, this batch stands for all before it
            earlier = batches.read(batch.sparkSession, hours, batch_id - ROLL_UP, batch_id - 1).drop("batch_id")
            added = added.unionByName(earlier).groupBy("hour").agg(F.sum("events").alias("events"), F.sum("alerts").alias("alerts"))
        batches.write(added, hours, batch_id)

    stream = spark.readStream.schema(event_schema()).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    run_batches(stream, process, checkpoint)
    return hourly_alerts(spark, work)


def hourly_alerts(spark: SparkSession, work: str, high_alert: float = ALERT_RATE_THRESHOLD, spike: float = SPIKE_THRESHOLD) -> DataFrame:
    """Every hour with events: ``hour_start, events, alerts, alert_rate, high_alert, attack_spike``."""
    hours = os.path.join(work, "hours")
    last = max(batches.finished(spark, hours), default=0)
    added = batches.read(spark, hours, first=last - last % ROLL_UP, schema=None) if batches.finished(spark, hours) else spark.createDataFrame(
        [], "hour long, events long, alerts long")
    counts = added.groupBy("hour").agg(F.sum("events").alias("events"), F.sum("alerts").alias("alerts"))
    rate = F.col("alerts") / F.col("events")
    return counts.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "events", "alerts", rate.alias("alert_rate"),
                         (rate > high_alert).alias("high_alert"), (rate > spike).alias("attack_spike"))


HOURLY_ALERTS_SQL = """
WITH v AS (SELECT DISTINCT ON (seq) * FROM monitor_events WHERE len(features) = 39)
SELECT date_trunc('hour', event_time) AS hour_start, COUNT(*) AS events, COUNT(*) FILTER (WHERE prediction = 'ATTACK') AS alerts,
       COUNT(*) FILTER (WHERE prediction = 'ATTACK') / COUNT(*) AS alert_rate,
       COUNT(*) FILTER (WHERE prediction = 'ATTACK') / COUNT(*) > 0.4 AS high_alert,
       COUNT(*) FILTER (WHERE prediction = 'ATTACK') / COUNT(*) > 0.5 AS attack_spike
FROM v GROUP BY 1
"""
