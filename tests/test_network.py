"""The network's epochs: one job each, and weights that the served model takes as they are."""

import os

import numpy as np

from flowlens.plans import models, training


def test_search_prepares_each_fold_once(spark, data_dir, monkeypatch):
    prepare, calls = training.fit_preprocessing, []
    monkeypatch.setattr(training, "fit_preprocessing", lambda *given, **named: calls.append(1) or prepare(*given, **named))
    table = models.search_mlp_grouped(spark, os.path.join(data_dir, "sf0.001"), folds=2, iterations=2, layouts=[[3], [4]])
    assert table.count() == 4 and len(calls) == 2 + 1  # the folds, and all training rows for the best setting
