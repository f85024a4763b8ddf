"""Songs that sound alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.operators.models import stable_order
from chartlens.operators.neighbours import nearest_rows
from chartlens.operators.tracks import track_rollup
from chartlens.session import written
from chartlens.sources.tables import chart_entries

SOUND = ["danceability", "energy", "loudness", "valence", "tempo"]


def standardised(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns as distances from their mean in population standard deviations; 0 if there is no spread."""
    stats = rows.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    spread = {c: stats[f"stddev_pop_{c}"] if stats[f"min_{c}"] != stats[f"max_{c}"] else None for c in columns}
    return rows.withColumns({c: (F.col(c) - stats[f"avg_{c}"]) / spread[c] if spread[c] else F.lit(0.0) for c in columns})


def track_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each track's standardised mean sound. Tracks without one of the features are left out."""
    tracks = track_rollup(chart_entries(spark, tables_dir)).select("track_id", *SOUND).na.drop(subset=SOUND)
    return written(standardised(written(tracks, "track-sounds"), SOUND), "track-points")


def song_clusters(spark: SparkSession, tables_dir: str, k: int = 8, starts: int = 5) -> DataFrame:
    """Group tracks into ``k`` clusters by their mean sound, with each one's distance to its cluster's mean.

    The best of ``starts`` k-means fits counts. With ``k`` or fewer different sounds each is a cluster.
    Tracks without one of the features are left out.
    """
    points = track_points(spark, tables_dir)
    sounds = points.select(*SOUND).distinct()
    if sounds.limit(k + 1).count() <= k:
        number = F.row_number().over(Window.orderBy(*SOUND)) - 1
        placed = points.join(F.broadcast(sounds.withColumn("cluster", number)), SOUND)
    else:
        rows = stable_order(VectorAssembler(inputCols=SOUND, outputCol="sound").transform(points), "track_id").persist()
        fits = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="sound", predictionCol="cluster").fit(rows)
                for seed in range(starts)]
        placed = min(fits, key=lambda fit: fit.summary.trainingCost).transform(rows)
    placed = written(placed.select("track_id", "cluster", *SOUND), "track-clusters")
    means = placed.groupBy("cluster").agg(*[F.avg(c).alias(f"mean_{c}") for c in SOUND])
    squares = sum((F.pow(F.col(c) - F.col(f"mean_{c}"), 2) for c in SOUND), F.lit(0.0))
    return placed.join(F.broadcast(means), "cluster").select("track_id", F.col("cluster").cast("int").alias("cluster"), F.sqrt(squares).alias("distance"))


def similar_songs(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For each track, the ``n`` others that sound most like it, nearest first; ties go to the smaller track id."""
    return similar_tracks(track_points(spark, tables_dir), SOUND, n)


def similar_tracks(points: DataFrame, features: list[str], n: int) -> DataFrame:
    """``similar_songs`` for tracks whose features are given.

    The search runs over different sounds, each with its first n + 1 tracks: no list needs more of them, however many
    tracks share a sound.
    """
    same_sound = Window.partitionBy(*features).orderBy("track_id")
    firsts = (points.withColumn("place", F.row_number().over(same_sound)).where(F.col("place") <= n + 1)
              .groupBy(*features).agg(F.sort_array(F.collect_list("track_id")).alias("tracks")))
    sounds = written(firsts.withColumn("sound", F.col("tracks")[0]), "different-sounds")
    near = nearest_rows(sounds, "sound", features, n + 1)
    tracks = sounds.select(F.col("sound").alias("found"), F.explode("tracks").alias("similar_track_id"))
    ranked = F.slice(F.sort_array(F.collect_list(F.struct("distance", "similar_track_id"))), 1, n + 1)
    lists = near.join(tracks, "found").groupBy("sound").agg(ranked.alias("similar"))
    others = F.slice(F.filter("similar", lambda song: song.similar_track_id != F.col("track_id")), 1, n)
    return (points.join(sounds.select("sound", *features), features).join(lists, "sound")
            .select("track_id", F.posexplode(others).alias("place", "song"))
            .select("track_id", (F.col("place") + 1).alias("rank"), "song.similar_track_id", "song.distance"))
