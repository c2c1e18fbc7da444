"""Capture shards: typed loading, schema checks and idempotent ingest.

Shard files are new files, never appended to, so a shard is the unit of
ingest: the flow table is partitioned by ``source_file``, a run appends only
the shards the table does not hold yet, and a rerun or a restart after a
stop adds nothing twice and deletes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.profiling import schema_alignment_rows
from flowlens.schema import FEATURES, IDENTITY, TARGET
from flowlens.sources import csv_records, storage

log = logging.getLogger(__name__)


class SchemaError(ValueError):
    """Raised when declared columns are missing from an input."""


def check_schema(columns: list[str], features=FEATURES, target: str = TARGET,
                 identity=IDENTITY) -> list[str]:
    """Fail on missing features or target; return (and log) the extra columns."""
    rows = schema_alignment_rows(columns, features, target)
    missing = [c for c, s in rows if s in ("missing", "missing_target")]
    if missing:
        raise SchemaError(f"missing declared columns: {missing}")
    extras = [c for c, s in rows if s == "extra" and c not in identity]
    if extras:
        log.warning("extra columns left out: %s", extras)
    return extras


def typed_rows(rows: DataFrame, features=FEATURES, target: str = TARGET) -> DataFrame:
    """Identity, the declared features as double and the label as text, in order."""
    check_schema(rows.columns, features, target)
    return rows.select(
        F.col("source_file").cast("string").alias("source_file"), F.col("line_no").cast("long").alias("line_no"),
        *[F.col(c).cast("double").alias(c) for c in features], F.col(target).cast("string").alias(target),
    )


def read_csv_shards(spark: SparkSession, path: str, features=FEATURES, target: str = TARGET) -> DataFrame:
    """Read a folder of headed CSV shards as typed flow rows with (source_file, line_no).

    A large file is read in pieces, and ``line_no`` counts its records from 1 whatever
    the pieces.  Columns are found by each file's header; one that a file lacks is null
    there.  'inf', '-inf' and 'nan' are values, an empty cell is null, and quoted text
    is kept as it is, line breaks included.  A folder without files fails, as does a
    declared column that no file has.
    """
    lines = csv_records.csv_lines(spark, path)
    if lines.isEmpty():
        raise SchemaError(f"no CSV shard under {path}")
    rows, missing = csv_records.columns_by_name(csv_records.csv_records(lines), [*features, target])
    if missing:
        raise SchemaError(f"missing declared columns: {missing}")
    return rows.select("source_file", "line_no", *[F.col(c).try_cast("double").alias(c) for c in features], target)


def ingest_flow_shards(spark: SparkSession, rows: DataFrame, table_path: str, features=FEATURES,
                       target: str = TARGET) -> DataFrame:
    """Append lines not yet in the flow table, one row per (source_file, line_no).

    Lines are compared one by one, so a run that stopped halfway through a shard
    is completed by the next.

    The schema is checked before anything is written.  Values are kept as
    delivered (NaN and infinities included).
    """
    typed = typed_rows(rows, features, target)
    if any(n.startswith("source_file=") for n in storage.child_names(spark, table_path)):
        present = spark.read.parquet(table_path).select(*IDENTITY)
        typed = typed.join(present, IDENTITY, "left_anti")
    typed.dropDuplicates(IDENTITY).write.mode("append").partitionBy("source_file").parquet(table_path)
    return read_flow_table(spark, table_path, features, target)


def read_flow_table(spark: SparkSession, table_path: str, features=FEATURES, target: str = TARGET) -> DataFrame:
    return spark.read.parquet(table_path).select(*IDENTITY, *features, target)
