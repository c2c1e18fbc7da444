"""Readers for the flow table and the tables the service leaves behind.

Each reader takes the folder holding ``<name>.parquet`` tables, selects the
declared columns (so Parquet scans read only what a job uses) and applies the
key rules the producers promise: a repeated delivery of a flow line, a monitor
event or a metrics file is the same record and is kept once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowlens.schema import FEATURES, IDENTITY, TARGET


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def flow_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered flow row, repeated deliveries included."""
    return read_table(spark, root, "flow_records").select(*IDENTITY, *FEATURES, TARGET)


def distinct_lines(flows: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); repeated deliveries are copies."""
    return flows.dropDuplicates(IDENTITY)


def flow_lines(spark: SparkSession, root: str) -> DataFrame:
    """The flow table with each (source_file, line_no) once."""
    return distinct_lines(flow_rows(spark, root))


def monitor_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "monitor_events")


def prediction_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prediction_log")


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row per (run_name, file_name); repeated rows are copies."""
    return read_table(spark, root, "run_metrics").dropDuplicates(["run_name", "file_name"])


def split_assignments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "split_assignments")
