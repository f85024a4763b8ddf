"""Genres of the charts, from the tags of charting tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.functions.columns import finite, utrim
from chartlens.plans.sqlparts import finite_sql, trim_sql
from chartlens.sources.tables import chart_entries, read_table


def track_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(track_id, genre): each track's distinct genres, trimmed and in lower case; missing ones left out."""
    tags = read_table(spark, tables_dir, "track_genres")
    return (tags.select("track_id", F.lower(utrim("genre")).alias("genre"))
            .where("genre not in ('', 'nan')").distinct())


def top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten genres with the most chart rows, and each one's share of those ten.

    Rows are counted per track before genres are joined, so a track that fills the charts is one row.
    """
    per_track = chart_entries(spark, tables_dir).groupBy("track_id").agg(F.count(F.lit(1)).alias("rows"))
    order = [F.desc("rows"), F.asc("genre")]
    top = (per_track.join(track_genres(spark, tables_dir), "track_id").groupBy("genre").agg(F.sum("rows").alias("rows"))
           .orderBy(*order).limit(10))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "genre", "rows",
                      (100.0 * F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"))


def country_genre_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a market's chart rows spread over genres, with a row for every market and every genre."""
    chart = chart_entries(spark, tables_dir).where(F.col("country").isNotNull())
    counts = (chart.groupBy("track_id", "country").agg(F.count(F.lit(1)).alias("rows"))
              .join(track_genres(spark, tables_dir), "track_id").groupBy("country", "genre").agg(F.sum("rows").alias("rows")))
    # Markets and genres are short lists, so one array of genres can accompany each market.
    genres = counts.agg(F.collect_set("genre")).scalar()
    cells = counts.select("country").distinct().withColumn("genres", genres).select("country", F.explode("genres").alias("genre"))
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    return (cells.join(counts, ["country", "genre"], "left").withColumn("rows", rows)
            .withColumn("percent", 100.0 * F.col("rows") / F.sum("rows").over(Window.partitionBy("country"))))


#: Audio features in a genre's profile.
PROFILE = ["danceability", "energy", "valence", "acousticness", "speechiness", "instrumentalness", "liveness"]


def genre_audio_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each genre sounds and how popular it is, over the chart rows of its tracks.

    Rows become counts and sums per track before genres are joined. Popularity is a whole number, so its
    sums are exact.
    """
    popularity = F.col("popularity")
    sums = {"rows": F.count(F.lit(1)), "_n": F.count(popularity), "_sum": F.sum(popularity), "_squares": F.sum(popularity * popularity)}
    for name in PROFILE:
        sums |= {f"_n_{name}": F.count(finite(name)), f"_sum_{name}": F.sum(finite(name))}
    per_track = chart_entries(spark, tables_dir).groupBy("track_id").agg(*[value.alias(name) for name, value in sums.items()])
    genres = (per_track.join(track_genres(spark, tables_dir), "track_id")
              .groupBy("genre").agg(F.count(F.lit(1)).alias("tracks"), *[F.sum(name).alias(name) for name in sums]))
    n, total = F.col("_n"), F.col("_sum").cast("double")
    spread = F.when(n > 1, F.sqrt(F.greatest(F.lit(0.0), F.try_divide(F.col("_squares") - total * total / n, n - 1))))
    return genres.select("genre", "tracks", "rows", F.try_divide(total, n).alias("popularity_mean"), spread.alias("popularity_std"),
                         *[F.try_divide(f"_sum_{name}", f"_n_{name}").alias(name) for name in PROFILE])


GENRES_SQL = f"""SELECT DISTINCT track_id, lower({trim_sql("genre")}) AS genre FROM track_genres
WHERE lower({trim_sql("genre")}) NOT IN ('', 'nan')"""

COUNTRY_GENRE_PREFERENCES_SQL = f"""
WITH c AS (SELECT country, genre, count(*) AS rows FROM chart_entries JOIN ({GENRES_SQL}) USING (track_id)
           WHERE country IS NOT NULL GROUP BY 1, 2)
SELECT country, genre, coalesce(rows, 0) AS rows, 100.0 * coalesce(rows, 0) / sum(rows) OVER (PARTITION BY country) AS percent
FROM (SELECT DISTINCT country FROM c) CROSS JOIN (SELECT DISTINCT genre FROM c) LEFT JOIN c USING (country, genre)
"""

GENRE_AUDIO_PROFILES_SQL = f"""
SELECT genre, count(DISTINCT track_id) AS tracks, count(*) AS rows, avg(popularity) AS popularity_mean, stddev_samp(popularity) AS popularity_std,
  {", ".join(f"avg({finite_sql(name)}) AS {name}" for name in PROFILE)}
FROM chart_entries JOIN ({GENRES_SQL}) USING (track_id) GROUP BY genre
"""
