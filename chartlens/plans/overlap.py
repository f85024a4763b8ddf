"""How much the charts of markets have in common, and what a market could take over from similar ones.

Markets are two-letter codes, so tables with a row for each pair of markets stay small at any number of
chart rows or tracks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.session import written
from chartlens.sources.tables import chart_entries


def markets_of_tracks(chart: DataFrame) -> DataFrame:
    """(track_id, markets): the sorted markets that each track has charted in, the global chart left out."""
    return (chart.where(F.col("country").isNotNull())
            .groupBy("track_id").agg(F.array_sort(F.collect_set("country")).alias("markets")))


def overlaps(tracks: DataFrame) -> DataFrame:
    """(country1, country2, tracks1, tracks2, shared, similarity) of every two markets of ``markets_of_tracks``.

    Tracks that charted in the same markets are counted together before pairs are formed.
    """
    later = lambda of: F.transform(of, lambda a, i: F.transform(F.slice(of, i + 2, F.size(of)), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    alike = tracks.groupBy("markets").agg(F.count(F.lit(1)).alias("n"))
    sizes = alike.select("n", F.explode("markets").alias("country")).groupBy("country").agg(F.sum("n").alias("tracks"))
    shared = (alike.select("n", F.explode(F.flatten(later(F.col("markets")))).alias("pair"))
              .groupBy(F.col("pair.a").alias("country1"), F.col("pair.b").alias("country2")).agg(F.sum("n").alias("shared")))
    market = F.struct("country", "tracks")
    pairs = (sizes.agg(F.array_sort(F.collect_list(market)).alias("all"))
             .select(F.explode(F.flatten(later(F.col("all")))).alias("pair"))
             .select(F.col("pair.a.country").alias("country1"), F.col("pair.b.country").alias("country2"),
                     F.col("pair.a.tracks").alias("tracks1"), F.col("pair.b.tracks").alias("tracks2")))
    both = F.coalesce("shared", F.lit(0)).cast("bigint")
    return (pairs.join(shared, ["country1", "country2"], "left")
            .select("country1", "country2", "tracks1", "tracks2", both.alias("shared"),
                    (both / F.sqrt(F.col("tracks1").cast("double") * F.col("tracks2"))).alias("similarity")))


def market_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How similar every two markets are, by the tracks that both have charted."""
    return overlaps(written(markets_of_tracks(chart_entries(spark, tables_dir)), "track-markets"))


def market_track_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` tracks that each market has not charted and that the markets most similar to it have.

    A track's score is the summed similarity of the markets that charted it. Each batch of tracks keeps its
    best ``k`` for every market, and only those are ranked against each other.
    """
    tracks = written(markets_of_tracks(chart_entries(spark, tables_dir)), "track-markets")
    pairs = overlaps(tracks).toPandas()
    names = sorted({*pairs.country1, *pairs.country2})
    place = {name: i for i, name in enumerate(names)}
    similar = np.zeros((len(names), len(names)))
    for a, b, value in zip(pairs.country1.map(place), pairs.country2.map(place), pairs.similarity):
        similar[a, b] = similar[b, a] = value

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("track_id", ignore_index=True)
            charted = np.zeros((len(batch), len(names)))
            for row, markets in enumerate(batch.markets):
                charted[row, [place[m] for m in markets if m in place]] = 1
            scores = np.where(charted == 1, 0, np.round(charted @ similar, 9))
            for name, column in zip(names, scores.T):
                top = np.argsort(-column, kind="stable")[:k]
                top = top[column[top] > 0]
                yield pd.DataFrame({"country": name, "track_id": batch.track_id[top], "score": column[top]})

    rank = F.row_number().over(Window.partitionBy("country").orderBy(F.desc("score"), "track_id"))
    return (tracks.mapInPandas(best, "country string, track_id string, score double")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("country", "rank", "track_id", "score"))


MARKET_OVERLAP_SQL = """
WITH t AS (SELECT DISTINCT country, track_id FROM chart_entries WHERE country IS NOT NULL),
n AS (SELECT country, count(*) AS tracks FROM t GROUP BY 1),
s AS (SELECT a.country AS country1, b.country AS country2, count(*) AS shared
      FROM t a JOIN t b ON a.track_id = b.track_id AND a.country < b.country GROUP BY 1, 2)
SELECT a.country AS country1, b.country AS country2, a.tracks AS tracks1, b.tracks AS tracks2, coalesce(shared, 0) AS shared,
       coalesce(shared, 0) / sqrt(a.tracks * b.tracks) AS similarity
FROM n a JOIN n b ON a.country < b.country LEFT JOIN s ON s.country1 = a.country AND s.country2 = b.country
"""

MARKET_TRACK_RECOMMENDATIONS_SQL = f"""
WITH o AS ({MARKET_OVERLAP_SQL}),
sim AS (SELECT country1 AS market, country2 AS other, similarity FROM o UNION ALL SELECT country2, country1, similarity FROM o),
t AS (SELECT DISTINCT country, track_id FROM chart_entries WHERE country IS NOT NULL),
s AS (SELECT market, track_id, round(sum(similarity), 9) AS score FROM sim JOIN t ON t.country = sim.other GROUP BY 1, 2)
SELECT market AS country, row_number() OVER (PARTITION BY market ORDER BY score DESC, s.track_id) AS rank, s.track_id, score
FROM s ANTI JOIN t ON t.country = s.market AND t.track_id = s.track_id WHERE score > 0 QUALIFY rank <= 10
"""
