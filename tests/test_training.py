"""Models on a learnable table: quality floor, probability laws, save and load."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from flowlens.plans import dataset_jobs, datasets, models, runs, training
from flowlens.sources import tables


@pytest.fixture(scope="module")
def grouped(spark, data_dir):
    lines = tables.flow_lines(spark, os.path.join(data_dir, "sf0.01"))
    out = os.path.join(tempfile.mkdtemp(prefix="grouped-"), "ds")
    rows = datasets.build_grouped_dataset(spark, lines, out)
    classes = [r["label_name"] for r in datasets.read_label_index(spark, out).orderBy("label_idx").collect()]
    return rows, classes


def test_preprocessing_uses_training_rows_only(spark):
    train = spark.createDataFrame([(1.0,), (3.0,)], "a double")
    medians, scaling = training.fit_preprocessing(train, True, ["a"])
    assert medians == {"a": 2.0} and scaling["a"] == (2.0, 1.0)
    stmt = training.preprocessing_statement(medians, scaling, ["a"])
    from pyspark.ml.feature import SQLTransformer

    out = SQLTransformer(statement=stmt).transform(
        spark.createDataFrame([(float("inf"),), (None,), (5.0,)], "a double")
    )
    assert [r["_p_a"] for r in out.collect()] == [0.0, 0.0, 3.0]


def test_new_rows_in_the_same_folder_change_the_dataset(spark, data_dir, tmp_path):
    flows = tables.flow_rows(spark, os.path.join(data_dir, "sf0.001"))
    table = str(tmp_path / "flow_records.parquet")
    flows.where("line_no % 2 = 0").write.parquet(table)
    before = dataset_jobs.build_grouped_dataset(spark, str(tmp_path)).count()
    assert dataset_jobs.grouped_dataset_dir(spark, str(tmp_path)) == dataset_jobs.grouped_dataset_dir(spark, str(tmp_path))
    flows.where("line_no % 2 = 1").write.mode("append").parquet(table)
    after = dataset_jobs.build_grouped_dataset(spark, str(tmp_path))
    fresh = datasets.build_grouped_dataset(spark, tables.flow_lines(spark, str(tmp_path)), str(tmp_path / "fresh"))
    assert after.count() > before and after.exceptAll(fresh.select(*after.columns)).isEmpty() and after.count() == fresh.count()


def test_families_of_a_task_share_its_rows_and_preprocessing(spark, data_dir, monkeypatch):
    monkeypatch.setattr(models, "spec_for", lambda family, task: training.logistic_regression(max_iter=5) if family == "logistic_regression"
                        else training.random_forest(num_trees=3, max_depth=4))
    for name in ("_RUNS", "_ROWS"):
        monkeypatch.setattr(models, name, {})
    calls, task_data, medians = [], models.task_data, training.feats.exact_medians
    monkeypatch.setattr(models, "task_data", lambda *given: calls.append("rows") or task_data(*given))
    monkeypatch.setattr(training.feats, "exact_medians", lambda *given: calls.append("medians") or medians(*given))
    for family in ("logistic_regression", "random_forest"):
        assert models.trained_run(spark, os.path.join(data_dir, "sf0.001"), family, "multiclass").scores.count() == 3
    assert calls == ["rows", "medians"]


def test_each_row_is_scored_once(spark, grouped, monkeypatch):
    rows, classes = grouped
    scored, predict = spark.sparkContext.accumulator(0), training.predict

    @F.udf("string")
    def counted(name):
        scored.add(1)
        return name

    monkeypatch.setattr(training, "predict", lambda *given: predict(*given).withColumn("predicted", counted("predicted")))
    training.train_and_record(spark, rows, training.logistic_regression(max_iter=3), "multiclass", "multiclass_v1", "final_label",
                              classes, tempfile.mkdtemp(prefix="runs-"), "logistic_regression_multiclass")
    assert scored.value == rows.count()


def test_forest_depends_on_rows_not_on_their_layout(spark, grouped, tmp_path, monkeypatch):
    rows, classes = grouped
    monkeypatch.setattr(training, "TREES_PER_GROUP", 4)
    spec = training.random_forest(num_trees=10, max_depth=6)
    train = rows.where(F.col("split") == "train")
    models_ = [training.fit_model(t, spec, "final_label", classes)[0] for t in (train.repartition(7), train.repartition(2, "rate"))]
    forests = [m.stages[-1] for m in models_]
    assert [t.toDebugString.split("\n", 1)[1] for t in forests[0].trees] == [t.toDebugString.split("\n", 1)[1] for t in forests[1].trees]
    assert forests[0].getNumTrees == 10 and len({t.toDebugString.split("\n", 1)[1] for t in forests[0].trees}) == 10
    models_[0].write().save(str(tmp_path / "model"))
    again = training.PipelineModel.load(str(tmp_path / "model"))
    votes = [[r["probability"] for r in m.transform(train).orderBy("source_file", "line_no").select("probability").collect()]
             for m in (models_[0], again)]
    assert votes[0] == votes[1]
