"""Quota rules, exact draws and repeatable ranks."""

import pytest

from flowlens.operators import sampling


def test_holdout_quotas_reproduce_recorded_grouped_split():
    # class sizes and supports of a recorded 80/20 then 20% split
    all_rows = {"BENIGN": 50678, "DDoS": 37502, "DoS": 8926, "Mirai": 2903, "Rare": 41, "Recon": 765, "Spoofing": 541}
    n_test = sampling.holdout_size(sum(all_rows.values()), 0.2)
    keep = sampling.holdout_keep_counts(all_rows, n_test)
    test = {c: all_rows[c] - keep[c] for c in all_rows}
    assert test == {"BENIGN": 10136, "DDoS": 7501, "DoS": 1785, "Mirai": 581, "Rare": 8, "Recon": 153, "Spoofing": 108}
    n_val = sampling.holdout_size(sum(keep.values()), 0.2)
    keep2 = sampling.holdout_keep_counts(keep, n_val)
    val = {c: keep[c] - keep2[c] for c in keep}
    assert val == {"BENIGN": 8109, "DDoS": 6000, "DoS": 1428, "Mirai": 464, "Rare": 7, "Recon": 122, "Spoofing": 87}


def test_proportional_quotas_round_half_even_and_keep_one():
    assert sampling.proportional_quotas({"BENIGN": 5, "A": 10, "B": 10}) == {"BENIGN": 5, "A": 2, "B": 2}
    assert sampling.proportional_quotas({"BENIGN": 5, "A": 1000, "B": 1})["B"] == 1


def test_one_row_class_is_allowed_in_a_holdout():
    keep = sampling.holdout_keep_counts({"a": 1, "b": 9}, 2)
    assert sum(keep.values()) == 8 and keep["a"] in (0, 1)


def _frame(spark, n_per_class):
    rows = [(f"f{i % 3}", i, c) for c, n in n_per_class.items() for i in range(n)]
    return spark.createDataFrame(rows, "source_file string, line_no long, label string")


def test_rank_is_dense_and_partitioning_independent(spark):
    df = _frame(spark, {"x": 500, "y": 37, "z": 1})
    a = sampling.ranked(df, ["label"], n_buckets=16).select("source_file", "line_no", "label", "_rank")
    b = sampling.ranked(df.repartition(7), ["label"], n_buckets=16).select("source_file", "line_no", "label", "_rank")
    pa = a.toPandas().sort_values(["label", "source_file", "line_no"]).reset_index(drop=True)
    pb = b.toPandas().sort_values(["label", "source_file", "line_no"]).reset_index(drop=True)
    assert pa.equals(pb)
    for label, g in pa.groupby("label"):
        assert sorted(g["_rank"]) == list(range(len(g)))


def test_balanced_sample_is_exact_and_fails_when_short(spark):
    df = _frame(spark, {"x": 50, "y": 20})
    out = sampling.balanced_sample(df, "label", 15, n_buckets=4)
    assert {r["label"]: r["count"] for r in out.groupBy("label").count().collect()} == {"x": 15, "y": 15}
    with pytest.raises(sampling.QuotaError):
        sampling.balanced_sample(df, "label", 30)


def test_stratified_holdout_counts_and_kfold_sizes(spark):
    df = _frame(spark, {"x": 101, "y": 10, "z": 2})
    assigned, counts, keep = sampling.stratified_holdout(df, "label", 0.2, n_buckets=8)
    got = {(r["label"], r["split"]): r["count"] for r in assigned.groupBy("label", "split").count().collect()}
    assert sum(v for (c, s), v in got.items() if s == "test") == sampling.holdout_size(113, 0.2)
    for c, k in keep.items():
        assert got.get((c, "train"), 0) == k
    folds = sampling.stratified_kfold(df, "label", 3, n_buckets=8)
    sizes = {(r["label"], r["fold"]): r["count"] for r in folds.groupBy("label", "fold").count().collect()}
    assert sizes[("x", 0)] == 34 and sizes[("x", 1)] == 34 and sizes[("x", 2)] == 33
    assert sizes[("z", 0)] == 1 and sizes[("z", 1)] == 1 and ("z", 2) not in sizes


def test_seeded_shuffle_is_a_permutation(spark):
    df = _frame(spark, {"x": 300})
    pos = [r["position"] for r in sampling.seeded_shuffle(df, n_buckets=8).select("position").collect()]
    assert sorted(pos) == list(range(300))


def test_key_positions_follow_file_then_line(spark):
    rows = [("b", 2, "s"), ("a", 9, "s"), ("a", 1, "s"), ("b", 1, "t")]
    df = spark.createDataFrame(rows, "source_file string, line_no long, split string")
    got = {(r["source_file"], r["line_no"]): r["position"] for r in sampling.key_positions(df, "split", lines_per_bucket=2).collect()}
    assert got == {("a", 1): 0, ("a", 9): 1, ("b", 2): 2, ("b", 1): 0}


def test_bucket_count_grows_with_the_largest_class():
    assert sampling.buckets_for(10) == sampling.MIN_BUCKETS
    assert sampling.buckets_for(3_000_000_000) == 3000


def test_quotas_of_very_many_classes(spark):
    # Every class but one has a single row; half the table is benign.
    df = spark.range(240_000).selectExpr("'f' as source_file", "id as line_no", "if(id < 120000, 'BENIGN', concat('attack', id)) as label")
    sample, counts, quotas = sampling.proportional_downsample(df, "label", n_buckets=4)
    assert len(counts) == len(quotas) == 120_001 and sample.count() == 240_000
    assert sampling.draw_quota(df, "label", {"BENIGN": 7, "attack130000": 1}, n_buckets=4).count() == 8


def test_quota_takes_the_first_ranks_without_moving_rows(spark, capsys):
    df = _frame(spark, {"x": 500, "y": 37, "z": 1})
    quotas = {"x": 123, "y": 40, "z": 0}
    drawn = sampling.draw_quota(df, "label", quotas, purpose="test")
    ranks = sampling.ranked(df, ["label"], purpose="test").collect()
    assert {(r["source_file"], r["line_no"], r["label"]) for r in drawn.collect()} == {
        (r["source_file"], r["line_no"], r["label"]) for r in ranks if r["_rank"] < quotas[r["label"]]}
    drawn.explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and "hashpartitioning" not in plan


def test_quota_is_exact_among_equal_keys(spark):
    df = spark.createDataFrame([("f", None, c) for c in "xxxxxyyy"], "source_file string, line_no long, label string")
    drawn = sampling.draw_quota(df, "label", {"x": 2, "y": 3})
    assert {r["label"]: r["count"] for r in drawn.groupBy("label").count().collect()} == {"x": 2, "y": 3}


def test_shuffled_rows_are_written_in_their_order(spark, tmp_path):
    sampling.seeded_shuffle(_frame(spark, {"x": 500, "y": 37})).write.parquet(str(tmp_path / "rows"))
    files = sorted((tmp_path / "rows").glob("*.parquet"))
    assert [r["position"] for f in files for r in spark.read.parquet(str(f)).collect()] == list(range(537))
