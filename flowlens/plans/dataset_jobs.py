"""Jobs that build, describe, freeze and read dataset versions from the flow table.

Dataset versions are written under the session's shared folder.  Within one
application a version is reused by later jobs (training, manifest, loading) as long as
the files of the flow table are the same.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.plans import datasets
from flowlens.schema import FEATURES, IDENTITY, TARGET
from flowlens.session import new_work_dir
from flowlens.sources import storage, tables

_BUILT: dict = {}


def input_key(spark: SparkSession, root: str, *kind: str) -> tuple:
    """Names what is made from the flow table as it is now: its files, their sizes and times are part of the key."""
    files = storage.contents(spark, tables.table_path(root, "flow_records"))
    return (spark.sparkContext.applicationId, root, *kind, hashlib.sha256(repr(files).encode()).hexdigest())


def binary_dataset_dir(spark: SparkSession, root: str, n: int | None = None) -> str:
    """Folder of the binary dataset built from ``root`` (built once per application)."""
    key = input_key(spark, root, f"binary-{n}")
    if key not in _BUILT:
        lines = tables.flow_lines(spark, root)
        out = new_work_dir(spark, "binary_v1")
        datasets.build_binary_dataset(spark, lines, out, n=n)
        _BUILT[key] = out
    return _BUILT[key]


def grouped_dataset_dir(spark: SparkSession, root: str) -> str:
    key = input_key(spark, root, "grouped")
    if key not in _BUILT:
        out = new_work_dir(spark, "multiclass_v1")
        datasets.build_grouped_dataset(spark, tables.flow_lines(spark, root), out)
        _BUILT[key] = out
    return _BUILT[key]


def fine_dataset_dir(spark: SparkSession, root: str) -> str:
    key = input_key(spark, root, "fine")
    if key not in _BUILT:
        out = new_work_dir(spark, "multiclass_33_v1")
        datasets.build_fine_dataset(spark, tables.flow_lines(spark, root), out)
        _BUILT[key] = out
    return _BUILT[key]


def frozen_split_dir(spark: SparkSession, root: str) -> str:
    key = input_key(spark, root, "frozen")
    if key not in _BUILT:
        out = new_work_dir(spark, "binary_split")
        rows = datasets.read_rows(spark, binary_dataset_dir(spark, root))
        datasets.freeze_binary_split(spark, rows, out)
        _BUILT[key] = out
    return _BUILT[key]


def build_binary_dataset(spark: SparkSession, root: str) -> DataFrame:
    rows = datasets.read_rows(spark, binary_dataset_dir(spark, root))
    return rows.select(*FEATURES, TARGET)


def build_grouped_dataset(spark: SparkSession, root: str) -> DataFrame:
    rows = datasets.read_rows(spark, grouped_dataset_dir(spark, root))
    return rows.select(*IDENTITY, *FEATURES, TARGET, "grouped_label", "final_label", "split")


def build_fine_dataset(spark: SparkSession, root: str) -> DataFrame:
    rows = datasets.read_rows(spark, fine_dataset_dir(spark, root))
    return rows.select(*IDENTITY, *FEATURES, TARGET, "split")


def freeze_binary_split(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(frozen_split_dir(spark, root) + "/membership").select(*IDENTITY, "split", "position")


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    return datasets.dataset_manifest(spark, grouped_dataset_dir(spark, root))


def load_dataset_split(spark: SparkSession, root: str, split: str = "train") -> DataFrame:
    return datasets.load_dataset_split(spark, grouped_dataset_dir(spark, root), split)


def grouped_split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each final class in train and test of the grouped dataset built from ``root``."""
    rows = datasets.read_rows(spark, grouped_dataset_dir(spark, root))
    return rows.groupBy(F.col("final_label").alias("class")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
    )
