"""Report jobs: the dashboard's unfiltered overview, per-request filtered reports, the batch run.

Reports are long tables ``(section, label, metric, value)`` so many small results of different
shapes can be stored, unioned and served together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.functions.columns import round_half_even
from chartlens.operators import filters as flt
from chartlens.operators.clean import preprocess
from chartlens.operators.lookup import with_country_name
from chartlens.operators.matched import asked_ranges, matched_counts, matched_moments, matched_tracks
from chartlens.operators.quantiles import exact_median
from chartlens.plans import artists, calendar, dashboard, flag_tests, ingest, markets, profile, samples, selection
from chartlens.session import job_path, written
from chartlens.sources.saved import appended
from chartlens.sources.tables import chart_entries, country_names, filter_requests

REPORT_COLUMNS = ["section", "label", "metric", "value"]


def _long(df: DataFrame, section: str, label, metrics: list[str]) -> DataFrame:
    """Melt ``metrics`` of ``df`` into (section, label, metric, value) rows."""
    lab = F.col(label).cast("string") if isinstance(label, str) else label
    staged = df.select(lab.alias("label"), *[F.col(m).cast("double").alias(m) for m in metrics])
    return (staged.unpivot(["label"], metrics, "metric", "value")
                  .select(F.lit(section).alias("section"), "label", "metric", "value"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overview_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's unfiltered view: strongest correlations, top markets, seasonal extremes,
    top artists, audio feature statistics and the explicit/clean comparison."""
    strongest = profile.strongest_correlations(spark, tables_dir)
    parts = [
        _long(strongest, "strongest_correlations", F.concat_ws(" / ", "feature1", "feature2"), ["rank", "r"]),
        _long(markets.top_countries(spark, tables_dir), "top_countries", "country_name", ["rank", "rows"]),
        _long(calendar.seasonal_extremes(spark, tables_dir), "seasonal_extremes", F.lit("months"),
              ["peak_month", "peak_rows", "low_month", "low_rows"]),
        _long(artists.top_artists(spark, tables_dir), "top_artists", "label", ["rank", "rows"]),
        _long(dashboard.audio_feature_stats(spark, tables_dir), "feature_stats", "feature",
              ["mean", "std", "min", "max"]),
        _long(flag_tests.explicit_rank_stats(spark, tables_dir), "explicit_comparison",
              F.when(F.col("is_explicit"), "explicit").otherwise("clean"), ["mean", "median", "std", "rows"]),
    ]
    return _union(parts)


def _per_request_long(df: DataFrame, section: str, label, metrics: list[str]) -> DataFrame:
    lab = F.col(label).cast("string") if isinstance(label, str) else label
    staged = df.select("request_id", lab.alias("label"), *[F.col(m).cast("double").alias(m) for m in metrics])
    return (staged.unpivot(["request_id", "label"], metrics, "metric", "value")
                  .select("request_id", F.lit(section).alias("section"), "label", "metric", "value"))


def _top_per_request(df: DataFrame, order: list, k: int) -> DataFrame:
    w = Window.partitionBy("request_id").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def filtered_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dashboard request, over its matching rows: market activity, recent release months,
    audio feature statistics, the explicit comparison and the correlation network.

    Requests read totals of ranges of popularity and release date (``operators.matched``), so
    neither chart rows nor their cells are joined with requests.
    """
    parsed = written(flt.parse_requests(filter_requests(spark, tables_dir)), "requests")
    chart = chart_entries(spark, tables_dir)
    feats = dashboard.AUDIO7
    asked = asked_ranges(parsed)
    moments, shifts = matched_moments(chart, asked, feats)
    counted = matched_counts(chart, asked)

    activity = with_country_name(_top_per_request(matched_tracks(chart, parsed), [F.desc("tracks"), F.asc("country")], 10),
                                 country_names(spark, tables_dir))

    months = counted.where(F.col("month").isNotNull()).groupBy("request_id", "month").agg(F.sum("n").alias("rows"))
    months = _top_per_request(months, [F.desc("month")], 24)

    has = {c: F.col("present").bitwiseAND(1 << i) != 0 for i, c in enumerate(feats)}
    sums = moments.groupBy("request_id").agg(*[
        e for c in feats for e in (
            F.sum(F.when(has[c], F.col("n"))).alias(f"{c}__n"), F.sum(F.when(has[c], F.col(f"{c}_s1"))).alias(f"{c}__s1"),
            F.sum(F.when(has[c], F.col(f"{c}_s2"))).alias(f"{c}__s2"), F.min(F.when(has[c], F.col(f"{c}_min"))).alias(f"{c}__min"),
            F.max(F.when(has[c], F.col(f"{c}_max"))).alias(f"{c}__max"))])
    stat_exprs = []
    for c in feats:
        n, s1, s2 = F.col(f"{c}__n"), F.col(f"{c}__s1"), F.col(f"{c}__s2")
        var = F.try_divide(s2 - F.try_divide(s1 * s1, n), n - 1)
        stat_exprs += [
            round_half_even(F.lit(shifts[c]) + F.try_divide(s1, n), 3).alias(f"{c}:mean"),
            round_half_even(F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).otherwise(F.lit(0.0)), 3)
            .alias(f"{c}:std"),
            round_half_even(F.col(f"{c}__min"), 3).alias(f"{c}:min"),
            round_half_even(F.col(f"{c}__max"), 3).alias(f"{c}:max")]
    stats = sums.select("request_id", *stat_exprs)
    stat_cols = [f"{c}:{m}" for c in feats for m in ("mean", "std", "min", "max")]
    stats_long = (stats.unpivot(["request_id"], stat_cols, "key", "value")
                       .where(F.col("value").isNotNull())
                       .select("request_id", F.lit("feature_stats").alias("section"),
                               F.split("key", ":")[0].alias("label"), F.split("key", ":")[1].alias("metric"),
                               "value"))

    pop = counted.where(F.col("popularity").isNotNull())
    flag = (pop.groupBy("request_id", "is_explicit")
               .agg(F.sum("n").alias("rows"), (F.sum(F.col("n") * F.col("popularity")) / F.sum("n")).alias("mean"))
               .join(exact_median(pop, "popularity", ["request_id", "is_explicit"], weight="n"),
                     ["request_id", "is_explicit"])
               .withColumn("share", 100.0 * F.col("rows") / F.sum("rows").over(Window.partitionBy("request_id"))))
    flag = flag.select("request_id", F.when(F.col("is_explicit"), "explicit").otherwise("clean").alias("group"),
                       "rows", round_half_even(F.col("share"), 1).alias("share"),
                       round_half_even(F.col("mean"), 1).alias("mean"),
                       round_half_even(F.col("median"), 1).alias("median"))

    pairs = F.array(*[F.when(has[a] & has[b], F.struct(
        F.lit(a).alias("f1"), F.lit(b).alias("f2"), F.col("n").alias("n"), F.col(f"{a}_s1").alias("sx"), F.col(f"{b}_s1").alias("sy"),
        F.col(f"{a}_s2").alias("sxx"), F.col(f"{b}_s2").alias("syy"), F.col(f"{a}_x_{b}").alias("sxy"),
        F.col(f"{a}_min").alias("x_min"), F.col(f"{a}_max").alias("x_max"), F.col(f"{b}_min").alias("y_min"), F.col(f"{b}_max").alias("y_max")))
        for i, a in enumerate(feats) for b in feats[i + 1:]])
    mom = (moments.select("request_id", F.explode(pairs).alias("pair")).where(F.col("pair").isNotNull())
                  .select("request_id", "pair.*").groupBy("request_id", "f1", "f2")
              .agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")],
                   ((F.min("x_min") < F.max("x_max")) & (F.min("y_min") < F.max("y_max"))).alias("varies")))
    n = F.col("n")
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    edges = (mom.select("request_id", "f1", "f2",
                        F.when(F.col("varies") & (cxx > 0) & (cyy > 0), cxy / F.sqrt(cxx * cyy)).alias("r"))
                .where(F.abs("r") >= 0.3))
    edges = _top_per_request(edges, [F.desc(F.abs("r")), F.asc("f1"), F.asc("f2")], 15).withColumn(
        "correlation", round_half_even(F.col("r"), 3)).withColumn(
        "strong", F.when(F.abs("r") >= 0.6, 1.0).otherwise(0.0))

    return _union([
        _per_request_long(activity, "country_activity", "country_name", ["rank", "tracks"]),
        _per_request_long(months, "recent_release_months", "month", ["rows"]),
        stats_long,
        _per_request_long(flag, "explicit_comparison", "group", ["rows", "share", "mean", "median"]),
        _per_request_long(edges, "correlation_network", F.concat_ws(" / ", "f1", "f2"),
                          ["rank", "correlation", "strong"]),
    ])


#: Analyses of the batch run, in run order: (result name, job).
BATCH_ANALYSES = [
    ("table_overview", profile.table_overview), ("missing_profile", profile.missing_profile),
    ("top_missing_columns", profile.top_missing_columns), ("top_track_titles", profile.top_track_titles),
    ("describe_numeric", profile.describe_numeric), ("feature_histograms", profile.feature_histograms),
    ("daily_counts", calendar.daily_counts), ("weekly_counts", calendar.weekly_counts),
    ("monthly_counts", calendar.monthly_counts), ("yearly_counts", calendar.yearly_counts),
    ("temporal_summary", calendar.temporal_summary), ("top_countries", markets.top_countries),
    ("market_summary", markets.market_summary), ("countries_by_artists", markets.countries_by_artists),
    ("top_countries_with_others", markets.top_countries_with_others),
    ("market_size_histogram", markets.market_size_histogram),
    ("audio_correlation_matrix", profile.audio_correlation_matrix),
    ("strongest_correlations", profile.strongest_correlations),
    ("correlation_summary", profile.correlation_summary),
    ("audio_scatter_points", samples.audio_scatter_points),
    ("select_k_best_f", selection.select_k_best_f), ("select_by_correlation", selection.select_by_correlation),
    ("select_rfe", selection.select_rfe),
    ("rank_model_comparison", selection.rank_model_comparison),
    ("rank_prediction_table", selection.rank_prediction_table),
    ("top_artists", artists.top_artists), ("artist_diversity", artists.artist_diversity),
    ("top_tracks", artists.top_tracks), ("explicit_share", profile.explicit_share),
    ("explicit_rank_stats", flag_tests.explicit_rank_stats), ("explicit_rank_box", flag_tests.explicit_rank_box),
    ("explicit_rank_t_test", flag_tests.explicit_rank_t_test),
    ("explicit_rank_mann_whitney", flag_tests.explicit_rank_mann_whitney),
    ("overview_report", overview_report),
    ("select_by_forest", selection.select_by_forest),  # last: it needs by far the most time and memory
]


JOURNAL = "analysis string, fingerprint string, path string, rows bigint, finished_at timestamp"


def finished_analyses(spark: SparkSession, journal: str, fingerprint: str) -> dict[str, tuple[str, int]]:
    """(path, rows) of each analysis whose latest result was made of the data with this fingerprint."""
    latest = appended(spark, journal, JOURNAL).groupBy("analysis").agg(F.max_by(F.struct("fingerprint", "path", "rows"), "finished_at").alias("last"))
    return {r.analysis: (r.path, r["rows"]) for r in latest.select("analysis", "last.*").where(F.col("fingerprint") == fingerprint).collect()}


def batch_analysis_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       skip_unchanged: bool = True) -> DataFrame:
    """Clean, profile, time, market, audio, selection, model, artist and flag analyses, each
    written as a Parquet table under ``out_dir``; returns the manifest (analysis, path, rows).

    A journal records every analysis when it has ended, with the fingerprint of the chart table. A later run
    over the same data runs only what the journal lacks, so a failure costs no more than the analysis it stopped.
    """
    out = out_dir or job_path(spark, "batch-analysis", tables_dir)
    manifest_path, journal = os.path.join(out, "_manifest"), os.path.join(out, "_journal")
    fingerprint = ingest.dataset_fingerprint(spark, tables_dir).first()["fingerprint"]
    done = finished_analyses(spark, journal, fingerprint) if skip_unchanged else {}

    def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
        return preprocess(chart_entries(spark, tables_dir))

    analyses = [("chart_clean", clean), *BATCH_ANALYSES]
    waiting = [(name, job) for name, job in analyses if name not in done]
    for name, job in waiting:
        path = os.path.join(out, name)
        job(spark, tables_dir).write.mode("overwrite").parquet(path)
        done[name] = path, spark.read.parquet(path).count()
        entry = spark.createDataFrame([(name, fingerprint, *done[name])], "analysis string, fingerprint string, path string, rows bigint")
        entry.withColumn("finished_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(journal)
    if waiting:
        rows = [(name, *done[name]) for name, _ in analyses]
        spark.createDataFrame(rows, "analysis string, path string, rows bigint").coalesce(1).write.mode("overwrite").parquet(manifest_path)
    return spark.read.parquet(manifest_path)
