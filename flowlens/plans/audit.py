"""Audit of all tables before datasets are built: rows that no build can use, and references that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.labels import known_label
from flowlens.operators import registry
from flowlens.schema import FEATURES, IDENTITY, TARGET, TAXONOMY
from flowlens.session import new_work_dir
from flowlens.sources import tables


def _failing(rows: DataFrame, check: str, *key: str) -> DataFrame:
    return rows.select(F.lit(check).alias("check"), F.to_json(F.struct(*key)).alias("key"))


def audit(spark: SparkSession, root: str, quarantine: str) -> DataFrame:
    """One row per check with the rows ``checked`` and ``failed``.

    Every failing row's check and key, as JSON, are written to the ``quarantine`` folder;
    the counts of failures are read from there.  Repeated deliveries count once.

    * ``null_label``, ``unknown_label``: flow lines without a label, or with one that the taxonomy lacks
    * ``split_without_flow``, ``log_without_flow``: listings and log entries whose flow line is missing
    * ``event_length``: monitor events with a wrong number of features
    * ``unreadable_metrics``: metrics files that are not one whole JSON object
    """
    lines = tables.read_table(spark, root, "flow_records").select(*IDENTITY, TARGET).dropDuplicates(IDENTITY)
    listings = tables.split_assignments(spark, root).select("split", *IDENTITY).distinct()
    log = tables.prediction_log(spark, root).select("entry_id", *IDENTITY)
    events = tables.monitor_events(spark, root).select("seq", F.size("features").alias("n")).dropDuplicates(["seq"])
    metrics = tables.run_metrics(spark, root)
    label = F.col(TARGET)
    # Both kinds of references look up the flow lines in one join.
    references = listings.select(F.lit("split_without_flow").alias("check"), F.to_json(F.struct("split", *IDENTITY)).alias("key"), *IDENTITY).union(
        log.select(F.lit("log_without_flow"), F.to_json(F.struct("entry_id", *IDENTITY)), *IDENTITY))
    bad_labels = lines.where(label.isNull() | ~known_label(label)).select(
        F.when(label.isNull(), "null_label").otherwise("unknown_label").alias("check"), F.to_json(F.struct(*IDENTITY, TARGET)).alias("key"))
    failing = [
        bad_labels,
        references.join(lines, IDENTITY, "left_anti").select("check", "key"),
        _failing(events.where(F.col("n") != len(FEATURES)), "event_length", "seq"),
        _failing(metrics.where(registry.parsed(F.col("body")).isNull()), "unreadable_metrics", "run_name", "file_name"),
    ]
    reduce(DataFrame.union, failing).write.mode("append").parquet(quarantine)
    failed = spark.read.parquet(quarantine).groupBy("check").agg(F.count(F.lit(1)).alias("failed"))
    labelled = lines.agg(F.count(F.lit(1)).alias("all"), F.count(TARGET).alias("labelled")).select(
        F.explode(F.array(F.struct(F.lit("null_label").alias("check"), F.col("all").alias("checked")),
                          F.struct(F.lit("unknown_label").alias("check"), F.col("labelled").alias("checked")))).alias("c")).select("c.*")
    others = {"split_without_flow": listings, "log_without_flow": log, "event_length": events, "unreadable_metrics": metrics}
    checked = reduce(DataFrame.union, [df.agg(F.lit(name).alias("check"), F.count(F.lit(1)).alias("checked")) for name, df in others.items()], labelled)
    failures = F.coalesce("failed", F.lit(0))
    return checked.join(failed, "check", "left").select("check", "checked", failures.alias("failed"), (failures == 0).alias("ok"))


def audit_inputs(spark: SparkSession, root: str) -> DataFrame:
    """The audit's report; the failing rows are in a new ``quarantine`` folder under the shared folder."""
    return audit(spark, root, new_work_dir(spark, "quarantine"))


AUDIT_INPUTS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, label FROM flow_records),
s AS (SELECT DISTINCT split, source_file, line_no FROM split_assignments), e AS (SELECT DISTINCT ON (seq) * FROM monitor_events),
r AS (
  SELECT 'null_label' AS "check", label IS NULL AS bad FROM f
  UNION ALL SELECT 'unknown_label', label NOT IN ({", ".join(f"'{k}'" for k in TAXONOMY)}) FROM f WHERE label IS NOT NULL
  UNION ALL SELECT 'split_without_flow', f.line_no IS NULL FROM s LEFT JOIN f USING (source_file, line_no)
  UNION ALL SELECT 'log_without_flow', f.line_no IS NULL FROM prediction_log l LEFT JOIN f USING (source_file, line_no)
  UNION ALL SELECT 'event_length', len(features) <> 39 FROM e
  UNION ALL SELECT 'unreadable_metrics', NOT json_valid(regexp_replace(body, ':\\s*-?(NaN|Infinity)', ':0', 'g')) FROM (SELECT DISTINCT * FROM run_metrics))
SELECT "check", COUNT(*) AS checked, COUNT(*) FILTER (WHERE bad) AS failed, COUNT(*) FILTER (WHERE bad) = 0 AS ok FROM r GROUP BY 1
"""
