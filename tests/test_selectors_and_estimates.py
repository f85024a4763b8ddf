"""Feature selectors with a known best feature, tables of the hit model, and approximate figures against exact ones."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from chartlens.plans import profile, tracks
from chartlens.sources.tables import chart_entries


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def telling_chart(spark, folder):
    """The chart table with popularity and energy replaced, so that the two decide the daily rank."""
    chart = chart_entries(spark, folder)
    return chart.withColumns({"popularity": 3 * (F.col("daily_rank") % 10), "energy": F.floor(F.col("daily_rank") / 10).cast("double")})


def test_tables_of_the_hit_model(spark, folder):
    small = dict(trees=5, depth=4)
    scored = tracks.global_hit_classifier(spark, folder, **small).toPandas()
    cells = {(r.actual, r.predicted): r.tracks for r in tracks.hit_confusion_matrix(spark, folder, **small).collect()}
    assert cells == {(a, p): int(((scored.label == a) & (scored.prediction == p)).sum()) for a in (0, 1) for p in (0, 1)}
    ranked = tracks.hit_feature_importances(spark, folder, **small).orderBy("rank").collect()
    path, _ = tracks.saved_global_hit(spark, folder, **small)
    weights = PipelineModel.load(path).stages[-1].featureImportances.toArray()
    expected = sorted(zip(tracks.CLASSIFIER_FEATURES, weights), key=lambda pair: (-pair[1], pair[0]))
    assert [(r["rank"], r.feature) for r in ranked] == [(i + 1, name) for i, (name, _) in enumerate(expected)]
    assert [r.importance for r in ranked] == pytest.approx([w / weights.sum() for _, w in expected])


def test_estimated_quantiles_have_nearly_the_right_rank(spark, sf001):
    chart = chart_entries(spark, sf001)
    doubles = [name for name, kind in chart.dtypes if kind == "double"]
    table = chart.select(*doubles).toPandas()
    got = {(r.column_name, r.q): r.value for r in profile.approx_feature_quartiles(spark, sf001).collect()}
    assert got.keys() == {(name, q) for name in doubles for q in (0.1, 0.25, 0.5, 0.75, 0.9)}
    for (name, q), value in got.items():
        values = table[name][table[name].abs() < float("inf")]
        low, high = (values < value).sum(), (values <= value).sum()
        assert low < high and low - 1 <= (q + 0.001) * len(values) and high + 1 >= (q - 0.001) * len(values)
