"""Streaming restarts, the cleaned table, and model consistency on the small tables."""

import numpy as np
import pandas as pd
import pytest

from chartlens.operators import models as ml
from chartlens.plans import  tracks


def _deliver(chart, folder, name, where):
    chart.where(where).coalesce(1).write.parquet(str(folder / f"{name}.tmp"))
    part = next((folder / f"{name}.tmp").glob("part-*.parquet"))
    part.rename(folder / f"{name}.parquet")


def test_hit_classifier_saved_model_and_report_agree(spark, sf001, tmp_path):
    model, table, path = tracks.fit_global_hit(spark, sf001, trees=20, depth=10, model_path=str(tmp_path / "m"))
    val = tracks._scored(model, table.where("is_validation")).toPandas().set_index("track_id")
    again = tracks.saved_model_batch_scoring(spark, sf001, model_path=path).toPandas().set_index("track_id")
    joined = val.join(again, rsuffix="_saved")
    assert len(joined) == len(val) and joined.prediction_saved.notna().all()
    assert (joined.prediction == joined.prediction_saved).all()
    assert np.allclose(joined.probability, joined.probability_saved)
    majority = max(val.label.mean(), 1 - val.label.mean())
    assert (val.label == val.prediction).mean() >= majority
    report = {r["class"]: r for r in tracks.classification_report(spark.createDataFrame(val.reset_index())).collect()}
    tp = ((val.label == 1) & (val.prediction == 1)).sum()
    assert report["1"].precision == pytest.approx(tp / max(1, (val.prediction == 1).sum()))
    assert report["accuracy"].support == len(val)


def test_feature_transform_uses_training_statistics(spark, sf001):
    out = tracks.hit_feature_transform(spark, sf001).toPandas()
    train = out[~out.is_validation]
    assert train.popularity_z.mean() == pytest.approx(0.0, abs=1e-9)
    assert train.popularity_z.std(ddof=0) == pytest.approx(1.0, abs=1e-9)
    assert train.release_year_scaled.min() == pytest.approx(0.0) and train.release_year_scaled.max() == pytest.approx(1.0)
    assert train.energy_loudness_pc.mean() == pytest.approx(0.0, abs=1e-9)


def test_a_forest_grows_in_groups_and_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    """Made-up rows: the label follows ``a``, a little ``b``, and never ``c``."""
    rng = np.random.default_rng(5)
    x = rng.random((800, 3))
    train = spark.createDataFrame([(float(a), float(b), float(c), float(10 * a + b)) for a, b, c in x], "a double, b double, c double, y double").persist()
    fits, fit = [], ml.forest_regressor_fit

    def stopping(*args, **kwargs):
        fits.append(kwargs["seed"])
        if len(fits) == 2:
            raise RuntimeError("made up for the test")
        return fit(*args, **kwargs)

    monkeypatch.setattr(ml, "forest_regressor_fit", stopping)
    grow = lambda: dict(ml.grown_importances(train, ["a", "b", "c"], "y", 7, 5, str(tmp_path / "forest"), group=3))
    with pytest.raises(RuntimeError):
        grow()
    found = grow()
    assert fits == [42, 45, 45, 48] and found == grow() and len(fits) == 4
    assert sum(found.values()) == pytest.approx(1) and found["a"] > 0.9 and found["a"] > found["b"] > found["c"]


def test_forest_memory_follows_heap_and_cores(spark):
    assert [ml.megabytes(x) for x in ("3g", "1800m", "512", "2048k", "1T")] == [3072, 1800, 512, 2, 1048576]
    assert 16 <= ml.forest_tuning(spark)["maxMemoryInMB"] <= ml.MOST_PASS_MEMORY_MB
