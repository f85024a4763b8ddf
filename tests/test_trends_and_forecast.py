"""Song versions, feature tests, the early forecast and the world chart against known answers."""

import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from chartlens.plans.forecast import early_hit_forecast, launches
from chartlens.plans.trends import feature_tests
from chartlens.plans.versions import song_versions
from chartlens.plans.worldchart import incremental_world_chart
from chartlens.sources.tables import chart_entries


def test_song_versions(spark, tmp_path):
    names = [("a", "Sun", "Ann, Bo"), ("b", "  SUN (Feat. Cy) - Live", " ann"), ("c", "Sun  - Remix", ", Ann,Di"), ("d", "Sün", "Ann"),
             ("e", "nan", "Ann"), ("f", "Sun", None), ("g", "(feat. X)", "Ann"), ("h", "Sun", "Bo"), ("e", None, "Ann"), ("A", "sun (feat. x", "Ann"),
             ("i", " ", "Bo"), ("i", "Sun ", " "), ("i", "Moon", "Bo")]
    rows = [(i, *row) for i, row in enumerate(names)]
    spark.createDataFrame(rows, "row_id long, track_id string, name string, artists string").write.parquet(str(tmp_path / "chart_entries.parquet"))
    got = {r.track_id: (r.song_id, r.versions) for r in song_versions(spark, str(tmp_path)).collect()}
    alone = {t: (t, 1) for t in "Adefg"}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "h": ("h", 2), "i": ("h", 2)} | alone


def test_feature_tests_match_refitted_models(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3)) * [1, 50, 0.01] + [0, 1000, 5]
    y = 3 * x[:, 0] - 0.1 * x[:, 1] + rng.normal(size=300)
    table = spark.createDataFrame([(float(b), *map(float, a), 7.0) for a, b in zip(x, y)], "y double, a double, b double, c double, same double")

    def r2(columns):
        design = np.column_stack([np.ones(300), x[:, columns]])
        weights = np.linalg.lstsq(design, y, rcond=None)[0]
        return 1 - ((y - design @ weights) ** 2).sum() / ((y - y.mean()) ** 2).sum(), weights[1:]

    full, weights = r2([0, 1, 2])
    got = feature_tests(table, "y", ["a", "b", "c", "same"]).collect()
    assert [r.feature for r in got] == ["a", "b", "c"]
    for i, r in enumerate(got):
        without = r2([j for j in range(3) if j != i])[0]
        assert r[1:5] == pytest.approx((weights[i], full, without, 296 * (full - without) / (1 - full)), rel=1e-6, abs=1e-9)
    assert got[0].p < 1e-9 and 0.01 < got[2].p <= 1
    assert feature_tests(table.limit(4), "y", ["a", "b", "c"]).count() == 0
    assert feature_tests(table.withColumn("y", F.lit(1.0)), "y", ["a"]).count() == 0


def test_launches(spark):
    day = lambda n: datetime.date(2024, 1, 1) + datetime.timedelta(n)
    rows = [("in time", "US", 0), ("in time", None, 14), ("last day", "US", 0), ("last day", None, 103), ("too late", "US", 0), ("too late", None, 104),
            ("at launch", "US", 0), ("at launch", None, 13), ("never", "US", 5), ("later", "US", 6), ("not over", "US", 97), ("end", "US", 199)]
    table = spark.createDataFrame([(t, c, day(n)) for t, c, n in rows], "track_id string, country string, snapshot_date date").where("track_id != 'end'")
    end = spark.createDataFrame([("not over", "US", day(109))], table.schema)
    got = {r.track_id: (r.label, r.early) for r in launches(table.union(end)).collect()}
    assert got == {"in time": (1, True), "last day": (1, True), "too late": (0, True), "never": (0, True), "later": (0, False)}


def test_forecast_orders_tracks(spark, data_root, tmp_path):
    path = str(tmp_path / "model")
    scored = early_hit_forecast(spark, f"{data_root}/sf0.1", path).toPandas()
    assert scored.track_id.is_unique and scored.probability.between(0, 1).all()
    hits, others = (scored.probability[scored.label == label].to_numpy() for label in (1, 0))
    pairs = np.sign(hits[:, None] - others[None, :])
    print("ordered pairs", len(hits), len(others), (pairs.mean() + 1) / 2)
    assert (pairs.mean() + 1) / 2 >= 0.65
    assert PipelineModel.load(path).stages


def test_world_chart_revises_past_weeks(spark, sf001, tmp_path):
    chart = chart_entries(spark, sf001)
    late = F.pmod(F.xxhash64("row_id"), F.lit(10)) == 0
    parts = tmp_path / "parts"
    chart.where(~late).write.parquet(str(parts / "chart_entries.parquet"))
    first = incremental_world_chart(spark, str(parts), str(tmp_path / "out")).toPandas()
    chart.where(late).write.parquet(str(parts / "chart_entries_late.parquet"))
    second = incremental_world_chart(spark, str(parts), str(tmp_path / "out")).toPandas()
    want = incremental_world_chart(spark, sf001, str(tmp_path / "whole")).toPandas()
    order = ["week", "position"]
    assert second.sort_values(order).reset_index(drop=True).equals(want.sort_values(order).reset_index(drop=True))
    assert not first.sort_values(order).reset_index(drop=True).equals(want.sort_values(order).reset_index(drop=True))
    saved = len(list((tmp_path / "out").rglob("positions-*")))
    assert incremental_world_chart(spark, str(parts), str(tmp_path / "out")).count() == len(want)
    assert len(list((tmp_path / "out").rglob("positions-*"))) == saved
