"""How tracks move through the charts: from one chart day to the next, and from markets to the global chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.sources.tables import chart_entries


def chart_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tracks enter, leave and stay in each market's chart from one chart day to the next.

    The global chart (NULL market) is a market too. A track stays if its own previous chart day in the market
    is the market's previous chart day, so no day's chart is joined to another.
    """
    days = (chart_entries(spark, tables_dir)
            .select("track_id", "country", F.col("snapshot_date").alias("day")).distinct())
    by_market = Window.partitionBy("country").orderBy("day")
    sizes = (days.groupBy("country", "day").agg(F.count(F.lit(1)).alias("size"))
             .withColumn("previous_day", F.lag("day").over(by_market))
             .withColumn("previous_size", F.lag("size").over(by_market)))
    own_previous = F.lag("day").over(Window.partitionBy("track_id", "country").orderBy("day"))
    returns = (days.withColumn("previous", own_previous)
               .groupBy(F.col("country").alias("market"), F.col("day").alias("on"), "previous").agg(F.count(F.lit(1)).alias("tracks")))
    same = (sizes["country"].eqNullSafe(returns["market"]) & (sizes["day"] == returns["on"])
            & (sizes["previous_day"] == returns["previous"]))
    stayed = F.coalesce("tracks", F.lit(0))
    return (sizes.where(F.col("previous_day").isNotNull()).join(returns, same, "left")
            .select("country", "day", "previous_day", (F.col("size") - stayed).alias("entered"),
                    (F.col("previous_size") - stayed).alias("left_chart"), stayed.cast("bigint").alias("stayed")))


def early_hit_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which markets chart global hits before the global chart does, and how many days ahead."""
    firsts = chart_entries(spark, tables_dir).groupBy("track_id", "country").agg(F.min("snapshot_date").alias("first_day"))
    global_day = F.min(F.when(F.col("country").isNull(), F.col("first_day"))).over(Window.partitionBy("track_id"))
    lead = F.date_diff("global_day", "first_day")
    return (firsts.withColumn("global_day", global_day).where(F.col("country").isNotNull())
            .groupBy("country").agg(F.count("global_day").alias("hits"), F.count_if(lead > 0).alias("early_hits"),
                                    F.avg(F.when(lead > 0, lead)).alias("mean_lead_days"))
            .select("country", "hits", "early_hits", F.try_divide(100.0 * F.col("early_hits"), "hits").alias("early_percent"),
                    "mean_lead_days"))


CHART_TURNOVER_SQL = """
WITH d AS (SELECT DISTINCT coalesce(country, '(global)') AS market, snapshot_date AS day, track_id FROM chart_entries),
p AS (SELECT market, day, lag(day) OVER (PARTITION BY market ORDER BY day) AS previous_day FROM (SELECT DISTINCT market, day FROM d)),
now AS (SELECT p.*, d.track_id FROM p JOIN d USING (market, day)),
before AS (SELECT p.*, d.track_id FROM p JOIN d ON d.market = p.market AND d.day = p.previous_day)
SELECT nullif(market, '(global)') AS country, day, previous_day, count(*) FILTER (b.track_id IS NULL) AS entered,
       count(*) FILTER (n.track_id IS NULL) AS left_chart, count(*) FILTER (n.track_id = b.track_id) AS stayed
FROM now n FULL JOIN before b USING (market, day, previous_day, track_id) WHERE previous_day IS NOT NULL GROUP BY ALL
"""

EARLY_HIT_MARKETS_SQL = """
WITH g AS (SELECT track_id, min(snapshot_date) AS global_day FROM chart_entries WHERE country IS NULL GROUP BY 1),
m AS (SELECT country, track_id, min(snapshot_date) AS day FROM chart_entries WHERE country IS NOT NULL GROUP BY 1, 2)
SELECT country, count(global_day) AS hits, count(*) FILTER (day < global_day) AS early_hits,
       100.0 * count(*) FILTER (day < global_day) / nullif(count(global_day), 0) AS early_percent,
       avg(global_day - day) FILTER (day < global_day) AS mean_lead_days
FROM m LEFT JOIN g USING (track_id) GROUP BY country
"""
