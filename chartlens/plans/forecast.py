"""Forecast early which tracks will reach the global chart."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.operators.models import class1_probability, stable_order
from chartlens.session import scratch_path, written
from chartlens.sources.tables import chart_entries

#: Days of a track's launch, and the days after it in which it may reach the global chart.
LAUNCH, HORIZON = 14, 90

#: What a track's launch rows tell, as SQL aggregates.
LAUNCH_FEATURES = {
    "markets": "log1p(count(distinct country))",
    "days": "log1p(count(distinct snapshot_date))",
    "entries": "log1p(count(distinct country, snapshot_date))",
    "best_rank": "ln(cast(min(daily_rank) as double))",
    "mean_rank": "avg(daily_rank)",
    "mean_popularity": "coalesce(avg(popularity), 50D)",
    "last_day": "cast(max(date_diff(snapshot_date, start_date)) as double)",
}


def launches(chart: DataFrame) -> DataFrame:
    """(track_id, start_date, label, early): tracks that were not global at launch and whose horizon the table covers.

    ``early`` tracks started by the earliest day on which at least 80% of these tracks had.
    """
    starts = written(chart.groupBy("track_id").agg(
        F.min("snapshot_date").alias("start_date"), F.min(F.when(F.col("country").isNull(), F.col("snapshot_date"))).alias("first_global")), "track-starts")
    last = chart.agg(F.max("snapshot_date")).first()[0]
    after = lambda days: F.date_add("start_date", days)
    eligible = starts.where((F.col("first_global").isNull() | (F.col("first_global") >= after(LAUNCH))) & (after(LAUNCH + HORIZON - 1) <= F.lit(last)))
    by_day = eligible.groupBy("start_date").count().orderBy("start_date").collect()  # a row for each calendar day
    total, seen, cutoff = sum(day["count"] for day in by_day), 0, None
    for day in by_day:
        seen += day["count"]
        if seen * 5 >= total * 4:
            cutoff = day.start_date
            break
    label = F.coalesce(F.col("first_global") < after(LAUNCH + HORIZON), F.lit(False)).cast("int")
    return eligible.select("track_id", "start_date", label.alias("label"), (F.col("start_date") <= F.lit(cutoff).cast("date")).alias("early"))


def launch_features(chart: DataFrame, tracks: DataFrame) -> DataFrame:
    """The tracks with what their first ``LAUNCH`` days on chart show; later rows have no part in it."""
    rows = chart.join(tracks, "track_id").where(F.col("snapshot_date") < F.date_add("start_date", LAUNCH))
    return rows.groupBy(*tracks.columns).agg(*[F.expr(feature).alias(name) for name, feature in LAUNCH_FEATURES.items()])


def fit_forecast(tracks: DataFrame) -> PipelineModel:
    """Logistic regression of ``label`` on the launch features."""
    assembler = VectorAssembler(inputCols=list(LAUNCH_FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, LogisticRegression(regParam=0.001, maxIter=200)]).fit(stable_order(tracks, "track_id"))


def early_hit_forecast(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Probability that each late-starting track reaches the global chart within 90 days of its launch.

    Earlier tracks train the model. It is saved, and scores the ``launch_features`` of new tracks once loaded.
    """
    chart = chart_entries(spark, tables_dir).select("track_id", "country", "snapshot_date", "daily_rank", "popularity")
    tracks = written(launch_features(chart, launches(chart)), "launches")
    late = tracks.where("not early")
    if late.limit(1).count() == 0:
        return late.select("track_id", "start_date", "label", F.lit(0.0).alias("probability"))
    model = fit_forecast(tracks.where("early"))
    model.save(model_path or scratch_path(spark, "early-hit-model"))
    return model.transform(late).select("track_id", "start_date", "label", class1_probability().alias("probability"))
