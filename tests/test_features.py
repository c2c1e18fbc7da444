"""Fitted preprocessing statistics."""

import pytest

from flowlens.operators import features


def test_median_deviation_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, None), (3.0, 5.0, None), (4.0, 5.0, None)],
                               "a double, b double, c double")
    med = {r["feature"]: r["median"] for r in features.exact_medians(df, ["a", "b", "c"]).collect()}
    assert med == {"a": 2.5, "b": 5.0, "c": 0.0}
    sc = {r["feature"]: (r["mean"], r["scale"]) for r in features.standard_scale(df, med, ["a", "b", "c"]).collect()}
    assert sc["a"][1] == pytest.approx(1.118034, abs=1e-6)
    assert sc["b"] == (5.0, 1.0) and sc["c"] == (0.0, 1.0)


def test_medians_ignore_nan_and_infinity(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (3.0,), (None,)], "a double")
    assert features.exact_medians(df, ["a"]).first()["median"] == 2.0
    assert features.median_impute(df, ["a"]).first()["filled"] == 3


def test_class_weights_sum_to_rows(spark):
    df = spark.createDataFrame([("x",)] * 6 + [("y",)] * 2, "c string")
    rows = features.class_weights(df, "c").collect()
    assert sum(r["rows"] * r["weight"] for r in rows) == pytest.approx(8)


def test_order_bucket_is_monotone(spark):
    from pyspark.sql import functions as F

    values = sorted({0.0, -0.0, 1.0, -1.0, 2.0, 1.9999999999999998, 3e-308, 5e-324, -5e-324, 1e308, -1e308, 0.5,
                     0.49999999999999994, 7.0, 1024.0, 1023.9999999, -3.5, -3.4999999})
    df = spark.createDataFrame([(v,) for v in values], "v double")
    keys = [r["k"] for r in df.select("v", features.order_bucket(F.col("v")).alias("k")).orderBy("v").collect()]
    assert keys == sorted(keys)


def test_exact_median_matches_python(spark):
    import random
    import statistics

    rng = random.Random(7)
    vals = [rng.choice([0.0, 0.0, 1.0]) * rng.uniform(-1e6, 1e6) for _ in range(999)] + [rng.uniform(-5, 5) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in vals], "a double")
    assert features.exact_medians(df, ["a"]).first()["median"] == pytest.approx(statistics.median(vals), abs=0)
    even = vals[:1000]
    df2 = spark.createDataFrame([(v,) for v in even], "a double")
    assert features.exact_medians(df2, ["a"]).first()["median"] == pytest.approx(statistics.median(even), rel=1e-15)
