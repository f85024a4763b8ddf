"""Markets with similar taste in genres."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.operators.models import stable_order
from chartlens.plans.genres import country_genre_preferences
from chartlens.session import written


def segments(tastes: DataFrame, k: int = 5, starts: int = 10) -> DataFrame:
    """(country, segment): the best of ``starts`` k-means fits; with ``k`` or fewer different tastes each is a segment.

    ``tastes`` has a row (country, genre, percent) for every market and every genre.
    """
    parts = F.array_sort(F.collect_list(F.struct("genre", "percent")))
    markets = written(tastes.groupBy("country").agg(F.transform(parts, lambda part: part["percent"]).alias("taste")), "market-tastes")
    different = markets.select("taste").distinct()
    if different.limit(k + 1).count() <= k:
        numbered = different.withColumn("segment", F.row_number().over(Window.orderBy("taste")) - 1)  # at most k rows
        return markets.join(F.broadcast(numbered), "taste").select("country", "segment")
    rows = stable_order(markets.withColumn("features", array_to_vector("taste")), "country").persist()
    fits = [KMeans(k=k, seed=seed, maxIter=200, tol=1e-9, predictionCol="segment").fit(rows) for seed in range(starts)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    placed = written(best.transform(rows).select("country", "segment"), "market-segments")
    rows.unpersist()
    return placed


def market_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five segments of markets by taste, each market's distance to its segment's mean taste, and the segment's leading genre.

    That is the genre whose mean share exceeds its mean over all markets the most; every market weighs the same.
    """
    tastes = written(country_genre_preferences(spark, tables_dir).select("country", "genre", "percent"), "tastes")
    placed = tastes.join(segments(tastes), "country")
    means = placed.groupBy("segment", "genre").agg(F.avg("percent").alias("mean"))
    usual = tastes.groupBy("genre").agg(F.avg("percent").alias("usual"))
    lead = F.col("mean") - F.col("usual")
    leads = means.join(usual, "genre").withColumn("behind", F.max(lead).over(Window.partitionBy("segment")) - lead)
    leading = leads.where("behind <= 1e-9").groupBy("segment").agg(F.min("genre").alias("leading_genre"))
    distance = F.sqrt(F.sum(F.pow(F.col("percent") - F.col("mean"), 2)))
    return (placed.join(means, ["segment", "genre"]).groupBy("country", "segment").agg(distance.alias("distance"))
            .join(leading, "segment").select("country", F.col("segment").cast("int").alias("segment"), "distance", "leading_genre"))
