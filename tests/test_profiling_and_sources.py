"""Profiles on hand-made rows and the CSV shard reader."""

import os
import tempfile

from pyspark.sql import functions as F

from flowlens.operators import profiling
from flowlens.sources import shards


def test_ingest_is_idempotent(spark, data_dir):
    from flowlens.sources import tables

    rows = tables.read_table(spark, os.path.join(data_dir, "sf0.001"), "flow_records")
    target = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "flows")
    first = shards.ingest_flow_shards(spark, rows, target).count()
    again = shards.ingest_flow_shards(spark, rows, target).count()
    assert first == again == rows.dropDuplicates(["source_file", "line_no"]).count()


def test_fewest_distinct_values_beyond_the_hash_buckets(spark, monkeypatch):
    monkeypatch.setattr(profiling, "HASH_BUCKETS", 4)
    names = ["a", "b", "c", "d"]
    rows = [(float(i % 9), float(i % 7), None if i else float("nan"), float(i), "x" if i % 2 else "NaN") for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, label string")
    got = [tuple(r) for r in profiling.low_cardinality_columns(df, 3, names).collect()]
    assert got == [(1, "c", 0), (2, "label", 2), (3, "b", 7)]


def test_error_leads_to_all_bad_labels(spark):
    import re

    import pytest

    from flowlens.operators import labels

    flows = spark.range(200).select(F.concat(F.lit("BAD"), "id").alias("label"))
    with pytest.raises(labels.UnmappedLabelsError, match="200 labels") as err:
        labels.check_known_labels(flows)
    assert spark.read.parquet(re.search(r"listed in (\S+):", str(err.value))[1]).count() == 200
    with pytest.raises(labels.UnmappedLabelsError, match="199 labels"):
        labels.encode_labels(flows, spark.createDataFrame([("BAD7", 0)], "label_name string, label_idx int"), keep=[])
