"""The network of artists that are credited together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.functions.columns import utrim
from chartlens.plans.sqlparts import trim_sql
from chartlens.session import written
from chartlens.sources.tables import chart_entries

#: Share of an artist's score that comes from partners.
DAMPING = 0.85


def credited(credit: str) -> Column:
    """The distinct artists of a comma-joined credit, in binary order."""
    names = F.transform(F.split(credit, ","), utrim)
    return F.array_sort(F.array_distinct(F.filter(names, lambda name: ~name.isin("", "nan"))))


def track_credits(chart: DataFrame) -> DataFrame:
    """(track_id, names) for every different credit of a track."""
    return chart.where(F.col("artists").isNotNull()).select("track_id", "artists").distinct().select("track_id", credited("artists").alias("names"))


def collaborations(credits: DataFrame) -> DataFrame:
    """(artist1, artist2, tracks) of every two artists that one credit names together."""
    return (credits.select("track_id", "names", F.explode("names").alias("artist1"))
            .select("track_id", "artist1", F.explode(F.filter("names", lambda name: name > F.col("artist1"))).alias("artist2"))
            .distinct().groupBy("artist1", "artist2").agg(F.count(F.lit(1)).alias("tracks")))


def artist_collaborations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which artists are credited together, and on how many tracks."""
    return collaborations(track_credits(chart_entries(spark, tables_dir)))


def artist_centrality(spark: SparkSession, tables_dir: str, tolerance: float = 1e-5, rounds: int = 100) -> DataFrame:
    """PageRank of artists in the collaboration network, weighted by shared tracks.

    Artists without a partner all have the same score, known in advance. For the others each round passes
    scores along the links. As links go both ways, Chebyshev steps apply: they mix in the round before last and need about a third
    of the plain rounds. Rounds end when no score changes by more than ``tolerance`` of itself.
    """
    credits = written(track_credits(chart_entries(spark, tables_dir)), "credits")
    pairs = written(collaborations(credits), "collaborations")
    both = pairs.select(F.col("artist1").alias("artist"), F.col("artist2").alias("partner"), "tracks").union(
        pairs.select("artist2", "artist1", "tracks"))
    own = both.groupBy("artist").agg(F.sum("tracks").alias("weight"), F.count(F.lit(1)).alias("partners"))
    artists = written(credits.select("track_id", F.explode("names").alias("artist")).distinct()
                      .groupBy("artist").agg(F.count(F.lit(1)).alias("tracks")).join(own, "artist", "left"), "artists")
    n, linked, total = artists.agg(F.count(F.lit(1)), F.count("weight"), F.sum("weight")).first()
    base = (1 - DAMPING) / max(n - DAMPING * (n - linked), 1e-9)
    links = written(both.join(own.select(F.col("artist").alias("partner"), "weight"), "partner")
                    .select("artist", "partner", (DAMPING * F.col("tracks") / F.col("weight")).alias("share")), "links")
    start = F.col("weight") * (1 - base * (n - linked)) / (total or 1)
    scores = written(artists.where("weight is not null").select(F.col("artist").alias("partner"), start.alias("score"), start.alias("last")), "scores")
    step = 1.0
    for i in range(rounds if linked else 0):
        passed = links.join(scores, "partner").groupBy(F.col("artist").alias("partner")).agg(F.sum(F.col("share") * F.col("score")).alias("passed"))
        score = step * (base + F.col("passed") - F.col("last")) + F.col("last")
        scores = written(scores.join(passed, "partner").select("partner", score.alias("score"), F.col("score").alias("last")), "scores")
        step = 1 / (1 - DAMPING ** 2 * step / (4 if i else 2))
        if scores.agg(F.max(F.abs(F.col("score") - F.col("last")) / F.col("score"))).first()[0] < tolerance:
            break
    return (artists.join(scores.withColumnRenamed("partner", "artist"), "artist", "left")
            .select("artist", "tracks", F.coalesce("partners", F.lit(0)).cast("bigint").alias("partners"),
                    F.coalesce("score", F.lit(base)).alias("score")))


ARTIST_COLLABORATIONS_SQL = f"""
WITH c AS (SELECT DISTINCT track_id, artists FROM chart_entries),
a AS (SELECT DISTINCT track_id, artists, {trim_sql("part")} AS artist
      FROM (SELECT *, unnest(string_split(artists, ',')) AS part FROM c) WHERE {trim_sql("part")} NOT IN ('', 'nan'))
SELECT x.artist AS artist1, y.artist AS artist2, count(DISTINCT x.track_id) AS tracks
FROM a x JOIN a y ON x.track_id = y.track_id AND x.artists = y.artists AND x.artist < y.artist GROUP BY 1, 2
"""
