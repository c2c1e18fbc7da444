"""Split audits on hand-made memberships."""

from flowlens.operators import splits


def _listings(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no long, split string, position long")


def test_overlap_repeats_and_coverage(spark):
    rows = [("a", 1, "train", 0), ("a", 2, "train", 1), ("a", 2, "test", 0), ("a", 3, "val", 0), ("a", 3, "val", 0),
            ("a", 4, "other", 0)]
    checks = {r["check"]: r["n"] for r in splits.check_split_sanity(_listings(spark, rows)).collect()}
    assert checks == {"overlap_train_val": 0, "overlap_train_test": 1, "overlap_val_test": 0, "repeated_listings": 1,
                      "uncovered": 1, "val_equals_test": 0}
    cov = splits.split_coverage(_listings(spark, rows)).first()
    assert (cov["listed"], cov["sum_split_sizes"], cov["distinct_rows"], cov["ok"]) == (6, 5, 4, False)


def test_identical_validation_and_test(spark):
    rows = [("a", 1, "val", 0), ("a", 2, "val", 1), ("a", 2, "test", 0), ("a", 1, "test", 1)]
    checks = {r["check"]: r["n"] for r in splits.check_split_sanity(_listings(spark, rows)).collect()}
    assert checks["val_equals_test"] == 1 and checks["overlap_val_test"] == 2
    eq = splits.split_equality(_listings(spark, rows)).first()
    assert eq["same_multiset"] is True and eq["same_order"] is False and eq["first_diff"] == [0, 1]
    same = [("a", 1, "val", 0), ("a", 1, "test", 0)]
    eq = splits.split_equality(_listings(spark, same)).first()
    assert (eq["same_multiset"], eq["same_order"], eq["first_diff"]) == (True, True, [])
