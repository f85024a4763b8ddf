"""The global-hit forest when its trees are too many for one fit."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from chartlens.plans import tracks

SMALL = dict(trees=3, depth=3)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def parts(spark, folder):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tracks, "FITTED_ROWS", 1)
        path, _ = tracks.saved_global_hit(spark, folder, **SMALL)
    return tracks.saved_parts(spark, path)


def test_no_fit_holds_more_trees_than_it_may(spark, folder, parts):
    assert [PipelineModel.load(p).stages[-1].getNumTrees for p in parts] == [1, 1, 1]
    report = {r["class"]: r for r in tracks.hit_classification_report(spark, folder, **SMALL).collect()}
    scored = tracks.global_hit_classifier(spark, folder, **SMALL).toPandas()
    assert report["accuracy"].precision == pytest.approx((scored.label == scored.prediction).mean())


def test_all_parts_vote(spark, folder, parts):
    scored = {r.track_id: r for r in tracks.global_hit_classifier(spark, folder, **SMALL).collect()}
    rows = spark.read.parquet(f"{parts[0]}-tracks").where("is_validation")
    votes = [{r.track_id: r.probability[1] for r in PipelineModel.load(p).transform(rows).collect()} for p in parts]
    assert scored.keys() == votes[0].keys()
    for track, row in scored.items():
        assert row.probability == pytest.approx(sum(v[track] for v in votes) / 3)
        assert row.prediction == (row.probability > 0.5)


def test_batch_scores_equal_the_classifier_to_the_last_digit(spark, folder, parts):
    columns = ["track_id", "prediction", "probability"]
    batch = tracks.saved_model_batch_scoring(spark, folder, **SMALL).select(*columns)
    held = tracks.global_hit_classifier(spark, folder, **SMALL).select(*columns)
    assert held.count() > 0 and held.exceptAll(batch).count() == 0


def test_confusion_matrix_counts_every_validation_track(spark, folder, parts):
    cells = tracks.hit_confusion_matrix(spark, folder, **SMALL)
    assert cells.count() == 4
    assert cells.agg(F.sum("tracks")).first()[0] == tracks.global_hit_classifier(spark, folder, **SMALL).count()


def test_importances_are_the_mean_over_all_parts(spark, folder, parts):
    got = {r.feature: r.importance for r in tracks.hit_feature_importances(spark, folder, **SMALL).collect()}
    each = [PipelineModel.load(p).stages[-1].featureImportances.toArray() for p in parts]
    assert got == pytest.approx(dict(zip(tracks.CLASSIFIER_FEATURES, sum(each) / 3))) and sum(got.values()) == pytest.approx(1)
