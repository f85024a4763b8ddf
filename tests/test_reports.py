"""Report jobs: skip-when-unchanged batch runs and per-request report sections."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chartlens.operators import filters as flt
from chartlens.plans import  reports
from chartlens.sources.tables import chart_entries, filter_requests


def test_filtered_report_market_activity_matches_brute_force(spark, sf001):
    report = reports.filtered_report(spark, sf001).where("section = 'country_activity' AND metric = 'tracks'")
    got = report.toPandas()
    parsed = flt.parse_requests(filter_requests(spark, sf001)).toPandas()
    chart = chart_entries(spark, sf001).toPandas()
    rows = flt.matching_rows(chart_entries(spark, sf001), flt.parse_requests(filter_requests(spark, sf001)),
                             ["row_id", "track_id", "country"]).toPandas()
    for rid in parsed.request_id:
        sub = rows[(rows.request_id == rid) & rows.country.notna()]
        top = (sub.groupby("country").track_id.nunique().reset_index()
                  .sort_values(["track_id", "country"], ascending=[False, True]).head(10))
        mine = got[got.request_id == rid].sort_values("value", ascending=False)
        assert sorted(mine.value.astype(int)) == sorted(top.track_id.astype(int))
    assert len(chart) > 0


def test_filtered_report_cell_sections_match_brute_force_over_rows(spark, odd):
    report = reports.filtered_report(spark, odd).toPandas()
    feats = ["danceability", "energy", "valence", "acousticness", "speechiness", "liveness", "instrumentalness"]
    rows = flt.matching_rows(chart_entries(spark, odd), flt.parse_requests(filter_requests(spark, odd)),
                             ["row_id", "popularity", "is_explicit", "album_release_date", *feats]).toPandas()
    assert len(rows) > 0
    for rid, sub in rows.groupby("request_id"):
        mine = report[report.request_id == rid].set_index(["section", "label", "metric"])["value"]
        for c in feats:
            vals = pd.to_numeric(sub[c], errors="coerce").astype(float)
            vals = vals[np.isfinite(vals)]
            if len(vals):
                assert mine[("feature_stats", c, "mean")] == pytest.approx(round(vals.mean(), 3), abs=1e-9)
                assert mine[("feature_stats", c, "min")] == pytest.approx(round(vals.min(), 3), abs=1e-9)
                std = round(vals.std(ddof=1), 3) if len(vals) > 1 else 0.0
                assert mine[("feature_stats", c, "std")] == pytest.approx(std, abs=1e-9)
        pop = sub[sub.popularity.notna() & sub.is_explicit.notna()]
        for flag, label in ((True, "explicit"), (False, "clean")):
            part = pop[pop.is_explicit == flag].popularity.astype(float)
            if len(part):
                assert mine[("explicit_comparison", label, "rows")] == len(part)
                assert mine[("explicit_comparison", label, "median")] == pytest.approx(round(part.median(), 1))
                assert mine[("explicit_comparison", label, "mean")] == pytest.approx(round(part.mean(), 1))
        months = pd.to_datetime(sub.album_release_date, format="%Y-%m-%d", errors="coerce").dropna()
        counts = months.dt.strftime("%Y-%m").value_counts().sort_index(ascending=False).head(24)
        for month, n in counts.items():
            assert mine[("recent_release_months", month, "rows")] == n


def test_features_that_never_vary_have_no_correlation(spark, sf001, tmp_path):
    """One made-up chart table with a single track per market, repeated on several days."""
    chart = spark.read.parquet(f"{sf001}/chart_entries.parquet")
    one = chart.where("country is not null").groupBy("country").agg(F.min("track_id").alias("track_id"))
    first = chart.join(one, ["country", "track_id"]).groupBy("country", "track_id").agg(*[F.first(c).alias(c) for c in chart.columns if c not in ("country", "track_id")])
    copies = first.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(7)))).drop("copy").select(chart.columns)
    copies.write.parquet(f"{tmp_path}/chart_entries.parquet")
    spark.read.parquet(f"{sf001}/country_names.parquet").write.parquet(f"{tmp_path}/country_names.parquet")
    rows = [(i, f"country={r.country}") for i, r in enumerate(one.collect())]
    spark.createDataFrame(rows, "request_id long, query string").withColumn("requested_at", F.current_timestamp()).write.parquet(f"{tmp_path}/filter_requests.parquet")
    report = reports.filtered_report(spark, str(tmp_path))
    assert report.where("section = 'correlation_network'").count() == 0 and report.count() > 0


def test_a_failed_batch_run_goes_on_where_it_stopped(spark, odd, tmp_path, monkeypatch):
    calls = []

    def job(name, fails=False):
        def run(spark_, tables):
            calls.append(name)
            if fails and calls.count(name) == 1:
                raise RuntimeError("made up for the test")
            return spark_.range(3)
        return name, run

    monkeypatch.setattr(reports, "BATCH_ANALYSES", [job("a"), job("b", fails=True), job("c")])
    with pytest.raises(RuntimeError):
        reports.batch_analysis_run(spark, odd, str(tmp_path))
    assert reports.batch_analysis_run(spark, odd, str(tmp_path)).count() == 4 and calls == ["a", "b", "b", "c"]
    assert reports.batch_analysis_run(spark, odd, str(tmp_path), skip_unchanged=False).count() == 4 and calls[4:] == ["a", "b", "c"]
