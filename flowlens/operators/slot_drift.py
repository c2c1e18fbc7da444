"""Drift of the flow rows that each serving slot scored from the rows its model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.frames import with_single_row
from flowlens.functions.values import finite_or_null
from flowlens.operators.monitoring import DRIFT_THRESHOLD, baseline_means
from flowlens.schema import FEATURES, IDENTITY


def slot_drift(log: DataFrame, lines: DataFrame, listings: DataFrame, features=FEATURES, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """For every slot in the log and every feature, the gap between its mean over scored and over training rows.

    A row that a slot scored n times counts n times; entries without a flow row take no
    part.  Means are over finite values.  Every slot has a row for every feature, with
    ``n`` 0 and null means where nothing is left.
    """
    train = listings.where(F.col("split") == "train").select(*IDENTITY).distinct()
    baseline = baseline_means(lines.join(train, IDENTITY, "left_semi"), features)
    # Entries are counted first, so that no flow row meets more than one row of a slot.
    scored = log.groupBy("model", *IDENTITY).agg(F.count(F.lit(1)).alias("times")).join(lines.select(*IDENTITY, *features), IDENTITY, "left")
    sums = scored.groupBy("model").agg(*[
        total.alias(f"{name}{i}") for i, c in enumerate(features, 1) for value in [finite_or_null(c)]
        for name, total in (("n", F.sum(F.when(value.isNotNull(), F.col("times")))), ("s", F.sum(value * F.col("times"))))])
    rows = with_single_row(sums, baseline).select("model", F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"), F.coalesce(f"n{i}", F.lit(0)).alias("n"), F.col(f"b{i}").alias("baseline_mean"),
                 F.try_divide(f"s{i}", f"n{i}").alias("current_mean"))
        for i, c in enumerate(features, 1)])).alias("e")).select("model", "e.*")
    drift = F.abs(F.col("current_mean") - F.col("baseline_mean"))
    return rows.withColumn("drift", drift).withColumn("drifted", F.coalesce(F.col("drift") > threshold, F.lit(False)))


_LINES = "(SELECT DISTINCT ON (source_file, line_no) * FROM flow_records)"
_LONG = " UNION ALL ".join(
    f"""SELECT model, {i} AS position, '{c}' AS feature, CASE WHEN isfinite("{c}") THEN "{c}" END AS x FROM r""" for i, c in enumerate(FEATURES, 1))
SLOT_DRIFT_SQL = f"""
WITH r AS (SELECT l.model, f.* FROM prediction_log l LEFT JOIN {_LINES} f USING (source_file, line_no)
           UNION ALL
           SELECT NULL, f.* FROM {_LINES} f SEMI JOIN (SELECT * FROM split_assignments WHERE split = 'train') s USING (source_file, line_no)),
m AS (SELECT model, position, feature, COUNT(x) AS n, AVG(x) AS mean FROM ({_LONG}) GROUP BY ALL)
SELECT c.model, c.position, c.feature, c.n, b.mean AS baseline_mean, c.mean AS current_mean, abs(c.mean - b.mean) AS drift,
       COALESCE(abs(c.mean - b.mean) > 0.2, false) AS drifted
FROM m c LEFT JOIN m b ON b.model IS NULL AND b.position = c.position WHERE c.model IS NOT NULL
"""
