"""The two-class forest whose trees stay off the driver, on made-up rows."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from chartlens.operators import classifier


@pytest.fixture(scope="module")
def rows(spark):
    """Rows of class 1 where ``a`` is large, with every fifth label left to chance; ``b`` tells nothing."""
    rng = np.random.default_rng(4)
    x = np.round(rng.random((2000, 2)), 3)
    y = np.where(rng.random(2000) < 0.2, rng.random(2000) < 0.5, x[:, 0] > 0.6)
    return spark.createDataFrame([(i, *map(float, row), float(v)) for i, (row, v) in enumerate(zip(x, y))], "id long, a double, b double, y double").persist()


def scores(forest, rows):
    return {r.id: (r.raw[1], r.prediction) for r in forest.transform(rows).collect()}


@pytest.fixture(scope="module")
def forest(rows):
    return classifier.fit_classifier(rows, ["a", "b"], "y", 4, 12, 42)


def test_the_driver_holds_first_splits_only(spark, forest):
    assert [top[0] for top in forest.getOrDefault("tops")] == [[-1]] * 4
    trees = forest.subtrees(spark).collect()
    assert sorted(t.tree for t in trees) == [0, 1, 2, 3] and min(len(t.cut) for t in trees) > 100


def test_a_loaded_forest_gives_the_same_votes(forest, rows, tmp_path):
    PipelineModel([forest]).save(str(tmp_path / "model"))
    assert scores(PipelineModel.load(str(tmp_path / "model")), rows) == scores(forest, rows)


def test_importances_follow_what_tells_the_classes_apart(forest):
    a, b = forest.featureImportances.toArray()
    assert a > b > 0 and a + b == pytest.approx(1)
