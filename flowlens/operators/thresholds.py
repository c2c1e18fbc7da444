"""Detected attacks against false alarms at every possible alert threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.frames import with_single_row
from flowlens.functions.values import normalized
from flowlens.schema import ATTACK, BENIGN
from flowlens.session import materialize


def detection_threshold_curve(log: DataFrame, model: str = "binary") -> DataFrame:
    """For each ATTACK probability in a model's log, what alerts from that probability on would catch.

    ``detected`` counts the attacks with at least this probability, ``false_alarms`` the
    benign entries; the rates are shares of all attacks and of all benign entries, null
    where there are none.  Entries without a known truth or a probability take no part.

    Thresholds are dealt over tasks in ranges.  Each range adds the totals of the ranges
    above it to its own running counts, so no task orders them all.
    """
    probability = normalized(F.try_element_at("probabilities", F.lit(ATTACK)))
    entries = log.where((F.col("model") == model) & F.col("actual").isin(ATTACK, BENIGN)).select("actual", probability.alias("threshold"))
    counts = entries.where(F.col("threshold").isNotNull() & ~F.isnan("threshold")).groupBy("threshold").agg(
        F.count_if(F.col("actual") == ATTACK).alias("attacks"), F.count_if(F.col("actual") == BENIGN).alias("benign"))
    # Written once, as a second run may cut the ranges elsewhere.
    counts = materialize(counts.repartitionByRange("threshold").withColumn("range", F.spark_partition_id()), "thresholds")
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("range").agg(F.sum("attacks").alias("a"), F.sum("benign").alias("b"))
    offsets = ranges.select("range", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in "ab"])
    totals = counts.agg(F.sum("attacks").alias("all_attacks"), F.sum("benign").alias("all_benign"))
    so_far = Window.partitionBy("range").orderBy(F.desc("threshold"))
    flagged = with_single_row(counts.join(offsets, "range"), totals).withColumns({
        "detected": F.sum("attacks").over(so_far) + F.col("a_above"), "false_alarms": F.sum("benign").over(so_far) + F.col("b_above")})
    return flagged.select("threshold", "detected", "false_alarms", F.try_divide("detected", "all_attacks").alias("detection_rate"),
                          F.try_divide("false_alarms", "all_benign").alias("false_alarm_rate"))


DETECTION_THRESHOLD_CURVE_SQL = """
WITH e AS (SELECT actual, probabilities['ATTACK'] + 0.0 AS threshold FROM prediction_log WHERE model = 'binary' AND actual IN ('ATTACK', 'BENIGN')),
c AS (SELECT threshold, COUNT(*) FILTER (WHERE actual = 'ATTACK') AS a, COUNT(*) FILTER (WHERE actual = 'BENIGN') AS b
      FROM e WHERE threshold IS NOT NULL AND NOT isnan(threshold) GROUP BY threshold)
SELECT threshold, CAST(SUM(a) OVER w AS BIGINT) AS detected, CAST(SUM(b) OVER w AS BIGINT) AS false_alarms,
       SUM(a) OVER w / NULLIF(SUM(a) OVER (), 0) AS detection_rate, SUM(b) OVER w / NULLIF(SUM(b) OVER (), 0) AS false_alarm_rate
FROM c WINDOW w AS (ORDER BY threshold DESC)
"""
