"""One row per track: its chart career and the derived features of the global-hit model.

The roll-up is a single ``groupBy(track_id)``. Every aggregate is algebraic or a bounded
``max_by``/``min_by``, so Spark combines map-side before the shuffle and a hot track (one that
holds a large share of all rows) costs one partial row per task, not a huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.functions.columns import finite, num_artists, release_date


def _first_non_null(c: str, order: str = "row_id"):
    """First non-NULL value of ``c`` in ``order``: the ordering key is nulled where c is NULL."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def track_rollup(df: DataFrame, key: str = "track_id") -> DataFrame:
    mean_cols = ["popularity", "danceability", "energy", "loudness", "valence", "tempo"]
    wm = F.col("weekly_movement")
    return df.groupBy(key).agg(
        *[_first_non_null(c).alias(c) for c in ["name", "artists", "is_explicit", "album_release_date"]],
        *[F.avg(finite(F.col(c).cast("double"))).alias(c) for c in mean_cols],
        F.count_distinct("country").alias("num_countries"),
        F.bool_or(F.col("country").isNull()).alias("global_hit"),
        F.avg(F.col("daily_rank").cast("double")).alias("avg_rank"),
        F.min("daily_rank").alias("best_rank"), F.max("daily_rank").alias("worst_rank"),
        F.avg(wm.cast("double")).alias("avg_movement"),
        F.max(wm).alias("max_movement"), F.min(wm).alias("min_movement"),
        F.count_if(wm > 0).alias("positive_weeks"), F.count_if(wm < 0).alias("negative_weeks"))


def track_feature_columns() -> list:
    """Artist count, release year, cyclical release month and day, and the flag as 0/1,
    as expressions over a roll-up row."""
    rd = release_date("album_release_date")
    two_pi = 2.0 * 3.141592653589793
    m = F.month(rd).cast("double")
    d = F.dayofmonth(rd).cast("double")
    return [
        num_artists("artists").alias("num_artists"),
        F.year(rd).cast("int").alias("release_year"),
        F.sin(F.lit(two_pi) * m / 12.0).alias("month_sin"),
        F.cos(F.lit(two_pi) * m / 12.0).alias("month_cos"),
        F.sin(F.lit(two_pi) * d / 31.0).alias("day_sin"),
        F.cos(F.lit(two_pi) * d / 31.0).alias("day_cos"),
        F.when(F.col("is_explicit"), 1).otherwise(0).cast("int").alias("explicit")]


def track_features(tracks: DataFrame) -> DataFrame:
    """Artist count, release year, cyclical release month and day, and the flag as 0/1."""
    return tracks.select("track_id", *track_feature_columns())


def with_track_features(tracks: DataFrame) -> DataFrame:
    """The roll-up rows with the derived features beside them (one projection, no join)."""
    return tracks.select("*", *track_feature_columns())
