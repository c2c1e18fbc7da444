"""Streaming monitor: the event log and the running monitor.

A redelivered event is ignored whichever batch it arrives in: new events are looked up
among the stored ones of their own block of sequence numbers.  The running monitor is kept by
block too: a batch appends its valid events to the event store and writes the running values of
the blocks it touches anew, counted from the start of each block.  Readers take each block's newest
version and add the totals of the blocks before it.  So a late event costs work for its own block
only, and nothing is ever deleted.  A retried batch keeps what it had finished and writes the rest anew.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.frames import with_single_row
from flowlens.operators import monitoring
from flowlens.schema import FEATURES
from flowlens.streaming import batches
from flowlens.streaming.seen import run_batches, write_new

SEQ_BLOCK = 1 << 16  # sequence numbers whose stored events are looked through together
ROLL_UP = 50  # batches after which the totals of all earlier ones are summed up


def event_schema() -> T.StructType:
    return T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("event_time", T.TimestampType()),
        T.StructField("features", T.ArrayType(T.DoubleType())), T.StructField("prediction", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
    ])


def _block(size: int) -> Column:
    return F.floor(F.col("seq") / F.lit(size)).cast("long").alias("block")


def event_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(event_schema()).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)


def log_events(spark: SparkSession, landing: str, table_path: str, checkpoint: str, n_features: int = len(FEATURES),
               max_files_per_trigger: int = 1) -> DataFrame:
    """Append each new event once, classified: accepted ones form the event log, the rest the rejects.

    ``accepted`` rows are the event log, unchanged; the others have a ``reason``.
    """
    n = F.size("features")
    ok = n == n_features

    def process(batch: DataFrame, batch_id: int) -> None:
        write_new(batch.select(
            "seq", "event_time", "features", "prediction", "confidence", n.cast("int").alias("n_features"), ok.alias("accepted"),
            F.when(~ok, F.lit("bad_feature_count")).alias("reason"), _block(SEQ_BLOCK)), table_path, batch_id, ["seq"], "block")

    run_batches(event_stream(spark, landing, max_files_per_trigger), process, checkpoint)
    return read_event_table(spark, table_path)


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    """All logged events with their acceptance flag."""
    return batches.read(spark, table_path).drop("batch_id", "block")


def accepted_events(spark: SparkSession, table_path: str) -> DataFrame:
    """The event log proper: accepted events, unchanged."""
    return read_event_table(spark, table_path).where(F.col("accepted")).select(*event_schema().fieldNames())


def rejected_events(spark: SparkSession, table_path: str) -> DataFrame:
    return read_event_table(spark, table_path).where(~F.col("accepted")).select("seq", "n_features", "reason")


def monitor_events_stream(spark: SparkSession, landing: str, baseline: DataFrame, work: str, checkpoint: str,
                          n_features: int = len(FEATURES), max_files_per_trigger: int = 1,
                          block_size: int = SEQ_BLOCK) -> DataFrame:
    """Keep the running monitor, totals and statuses current while events stream in.

    Per batch: the batch's valid events are stored partitioned by sequence
    block, with the batch's totals per block (event and alert counts, finite
    sums and counts of every feature).  Only the events of those blocks are read
    again.  Statuses come from the totals table alone.  Returns ``monitor_rows``.
    """
    store = os.path.join(work, "events")
    totals_root = os.path.join(work, "block_totals")
    base = baseline.persist()
    n_all = len(FEATURES)
    sums = [F.sum(c).alias(c) for c in _total_names(n_all)]
    stored_schema = event_schema().add("block", T.LongType()).add("batch_id", T.LongType())

    def process(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        mine = write_new(batch.where(F.size("features") == n_features).select("*", _block(block_size)), store, batch_id, ["seq"], "block")
        own_totals = mine.groupBy("block").agg(*_total_aggs(n_all))
        since = _roll_up_of(batch_id)
        if since == batch_id > 0:
            earlier = batches.read(spark_, totals_root, batch_id - ROLL_UP, batch_id - 1).drop("batch_id")
            own_totals = own_totals.unionByName(earlier).groupBy("block").agg(*sums)
        batches.write(own_totals, totals_root, batch_id)
        touched = [r[0] for r in mine.select("block").distinct().collect()]  # a batch holds few blocks
        stored = batches.read(spark_, store, last=batch_id, schema=stored_schema).where(F.col("block").isin(touched))
        batches.write(monitoring.running_in_blocks(stored, block_size=block_size), os.path.join(work, "running"), batch_id, "block")
        totals = batches.read(spark_, totals_root, since, batch_id)
        batches.write(_status_from_totals(totals.agg(*sums), base, n_all), os.path.join(work, "status"), batch_id)

    run_batches(event_stream(spark, landing, max_files_per_trigger), process, checkpoint)
    return monitor_rows(spark, work, base)


def _roll_up_of(batch_id: int) -> int:
    """The batch whose totals hold those of all batches before it."""
    return batch_id - batch_id % ROLL_UP


def _total_names(n: int) -> list[str]:
    return ["t_n", "t_a"] + [f"t_s{i}" for i in range(1, n + 1)] + [f"t_c{i}" for i in range(1, n + 1)]


def _total_aggs(n: int) -> list:
    aggs = [F.count(F.lit(1)).alias("t_n"), F.sum(monitoring.is_alert(F.col("prediction")).cast("long")).alias("t_a")]
    aggs += [F.sum(F.coalesce(monitoring.feature_value(i), F.lit(0.0))).alias(f"t_s{i}") for i in range(1, n + 1)]
    aggs += [F.count(monitoring.feature_value(i)).alias(f"t_c{i}") for i in range(1, n + 1)]
    return aggs


def _status_from_totals(totals: DataFrame, baseline: DataFrame, n: int) -> DataFrame:
    """Alert, spike and drift statuses of the whole log from its running totals."""
    events = F.coalesce(F.col("t_n"), F.lit(0))
    rate = F.coalesce(F.try_divide(F.col("t_a").cast("double"), events), F.lit(0.0))
    share = F.try_divide(F.col("t_a").cast("double"), F.when(events > 0, events))
    drifts = [
        F.abs(F.try_divide(F.col(f"t_s{i}"), F.col(f"t_c{i}")) - F.col(f"b{i}")) > monitoring.DRIFT_THRESHOLD
        for i in range(1, n + 1)
    ]
    any_drift = F.coalesce(F.greatest(*[F.coalesce(d, F.lit(False)) for d in drifts]), F.lit(False)) & (events > 0)
    return with_single_row(totals, baseline).select(
        events.alias("events"), F.coalesce(F.col("t_a"), F.lit(0)).alias("alerts"), rate.alias("alert_rate"),
        F.when(rate > monitoring.ALERT_RATE_THRESHOLD, "HIGH_ALERT_RATE").otherwise("NORMAL").alias("alert_status"),
        share.alias("attack_share"),
        F.when(events == 0, "NO_DATA").when(share > monitoring.SPIKE_THRESHOLD, "SPIKE").otherwise("NORMAL").alias("spike_status"),
        any_drift.alias("any_drift"), F.when(any_drift, "DRIFT").otherwise("NO_DRIFT").alias("drift_status"),
    )


def monitor_rows(spark: SparkSession, work: str, baseline: DataFrame) -> DataFrame:
    """The running monitor's row of every event stored so far."""
    running_root = os.path.join(work, "running")
    last = max(batches.finished(spark, running_root))
    sums = ["n long", "a long", *[f"s{i} double" for i in range(1, 6)], *[f"c{i} long" for i in range(1, 6)]]
    schema = T.StructType.fromDDL(f"seq long, prediction string, confidence double, {', '.join(sums)}, block long, batch_id long")
    versions = batches.read(spark, running_root, last=last, schema=schema)
    newest = versions.groupBy("block").agg(F.max("batch_id").alias("batch_id"))
    totals = batches.read(spark, os.path.join(work, "block_totals"), _roll_up_of(last), last).groupBy("block").agg(
        *[F.sum(f"t_{name}").alias(name) for name in (s.split()[0] for s in sums)])
    return monitoring.after_earlier_blocks(versions.join(newest, ["block", "batch_id"]), totals, baseline)


def latest_status(spark: SparkSession, work: str) -> DataFrame:
    """Alert, spike and drift statuses after the newest finished batch."""
    status = os.path.join(work, "status")
    return batches.read(spark, status, first=max(batches.finished(spark, status)))
