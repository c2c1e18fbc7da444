"""Spark session defaults and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "flowlens",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs expect (UTC, adaptive execution).

    The number of shuffle partitions is left to the cluster unless it is given.
    """
    builder = SparkSession.builder.master(master).appName(app).config("spark.driver.memory", driver_memory)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When the session names none (a local run or a test), a fresh local folder
    is made and registered, so that later calls and checkpoints agree.  On a
    cluster a local folder would be lost to the other machines, so that fails.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        conf_dir = tempfile.mkdtemp(prefix="flowlens-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job's outputs."""
    path = os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write a frame as a Parquet table in the shared folder and read it back.

    Cuts the lineage of inputs that several aggregates read: they are computed
    once, read back columnar, and survive the loss of an executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)
