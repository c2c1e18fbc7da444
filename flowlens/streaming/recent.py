"""Streaming recent log: the newest entries per model as bounded state.

Each micro-batch merges its entries with the previous state (at most k rows
per model) and keeps the newest k per model; the merged state is written
under the batch id.  State therefore never exceeds k rows per model, a
retried batch recomputes the same state from the same inputs, and a reset
is a fresh checkpoint and state folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.operators.serving_log import RECENT_ENTRIES, recent_predictions, recent_summary
from flowlens.session import new_work_dir
from flowlens.streaming import batches

STATE_COLUMNS = ["model", "entry_id", "logged_at", "row_index", "actual", "predicted", "confidence"]


def newest_per_model(entries: DataFrame, k: int = RECENT_ENTRIES) -> DataFrame:
    """At most k newest entries per model (by logged_at, then entry_id)."""
    newest = Window.partitionBy("model").orderBy(F.desc("logged_at"), F.desc("entry_id"))
    return entries.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= k).drop("_r")


def keep_recent(spark: SparkSession, landing: str, schema, state_root: str, checkpoint: str, k: int = RECENT_ENTRIES,
                max_files_per_trigger: int = 1) -> DataFrame:
    """Run the stream over landed log files and return the current recent entries."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        merged = batch.select(*STATE_COLUMNS)
        previous = [b for b in batches.finished(spark_, state_root) if b < batch_id]
        if previous:
            state = batches.read(spark_, state_root, max(previous), batch_id - 1)
            merged = merged.unionByName(state.select(*STATE_COLUMNS))
        batches.write(newest_per_model(merged, k).select(*STATE_COLUMNS), state_root, batch_id)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_recent(spark, state_root, k)


def current_recent(spark: SparkSession, state_root: str, k: int = RECENT_ENTRIES) -> DataFrame:
    """The newest k entries per model from the latest finished state."""
    done = batches.finished(spark, state_root)
    if not done:
        schema = "model string, recency int, entry_id bigint, row_index bigint, actual string, predicted string, correct boolean, confidence double"
        return spark.createDataFrame([], schema)
    return recent_predictions(batches.read(spark, state_root, first=max(done)), k)


def current_summary(spark: SparkSession, state_root: str) -> DataFrame:
    return recent_summary(current_recent(spark, state_root))


def reset(spark: SparkSession, name: str = "recent_log") -> tuple[str, str]:
    """Start over: a fresh, empty state folder and checkpoint under the shared folder.

    Point the restarted stream at a landing folder that receives the entries
    arriving after the reset; nothing from before the reset is kept.
    """
    work = new_work_dir(spark, name)
    return os.path.join(work, "state"), os.path.join(work, "checkpoint")
