"""Edge cases with expected values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from flowlens.operators import registry, sampling, serving_log
from flowlens.plans import draws, labelling
from flowlens.sources import tables


def test_ranks_do_not_depend_on_the_bucket_count(spark):
    rows = spark.range(3000).select(F.col("id").alias("line_no"), F.lit("f").alias("source_file"), (F.col("id") % 2).alias("g"))
    ranks = [{(r["line_no"], r["_rank"]) for r in sampling.ranked(rows, ["g"], n_buckets=n).collect()} for n in (1, 64, 65, 128)]
    assert ranks[0] == ranks[1] == ranks[2] == ranks[3]
    assert {r for _, r in ranks[0]} == set(range(1500))


@pytest.mark.parametrize("body,readable", [
    ('{"macro_f1": 0.5}', True), (' {"a": {"b": 1}}\n', True), ("{'macro_f1': 0.5}", False), ('{"macro_f1": 0.5} junk', False),
    ('{"a": 1}, {"b": 2}', False), ('{"macro_f1": 0.', False), ("[1]", False), ("", False)])
def test_only_whole_json_objects_are_readable(spark, body, readable):
    found = spark.createDataFrame([(body,)], "body string").select(registry.parsed(F.col("body")).isNotNull()).first()[0]
    assert bool(found) == readable


@pytest.mark.parametrize("text,value", [("0.5", 0.5), ("1e-1", 0.1), (" 2 ", 2.0), (".5", 0.5), ("0.5d", None), ("1f", None), ("NaN", None), ("", None), ("1e999", None)])
def test_numbers_are_plain_decimals(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(registry.number(F.col("t"))).first()[0] == value


def test_empty_probability_map(spark):
    log = spark.createDataFrame([(1, "ATTACK", 0.9, {}), (2, "ATTACK", 0.9, {"ATTACK": 0.9, "BENIGN": 0.1})],
                                "entry_id long, predicted string, confidence double, probabilities map<string,double>")
    got = {r["entry_id"]: (r["top_class"], r["consistent"]) for r in serving_log.class_probabilities(log).collect()}
    assert got == {1: (None, False), 2: ("ATTACK", True)}


def test_balanced_sample_takes_the_whole_smaller_class(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    benign = tables.flow_lines(spark, root).where("label = 'BENIGN'").count()
    counts = {r["binary_label"]: r["count"] for r in draws.balanced_sample(spark, root).groupBy("binary_label").count().collect()}
    rest = tables.flow_lines(spark, root).count() - benign
    assert counts == {"BENIGN": min(benign, rest), "ATTACK": min(benign, rest)}


def test_rows_without_a_label_are_left_out_of_the_taxonomy(spark, data_dir):
    for folder in ("sf0.001", "sf0.01"):
        root = f"{data_dir}/{folder}"
        got = labelling.map_label_taxonomy(spark, root)
        assert got.count() == tables.flow_lines(spark, root).where("label is not null").count()
        assert got.where("grouped_label is null or final_label is null").count() == 0
