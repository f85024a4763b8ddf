"""A weekly world chart from all markets' daily charts, kept current as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.plans.arrivals import DELIVERIES, job_paths
from chartlens.sources.saved import save_results, saved_tables
from chartlens.streaming.incremental import current_rows, keep_current

#: Positions of a chart; a row's rank gives its track points down to this one.
POSITIONS = 50


def weekly_positions(current: DataFrame) -> DataFrame:
    """(week, position, track_id, points) of each week's tracks with the most points, from current chart rows."""
    ranked = current.where(F.col("country").isNotNull() & F.col("daily_rank").between(1, POSITIONS))
    points = (ranked.groupBy(F.trunc("snapshot_date", "week").alias("week"), "track_id")
              .agg(F.sum(POSITIONS + 1 - F.col("daily_rank")).alias("points")))
    position = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("points"), "track_id"))
    return points.withColumn("position", position).where(F.col("position") <= POSITIONS).select("week", "position", "track_id", "points")


def with_history(positions: DataFrame) -> DataFrame:
    """The charts with each track's position a week before, its best one so far and its number of charts so far."""
    track = Window.partitionBy("track_id").orderBy("week")
    so_far = track.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week_before = F.lag("week").over(track) == F.date_sub("week", 7)
    return positions.select("week", "position", "track_id", "points", F.when(week_before, F.lag("position").over(track)).alias("previous_position"),
                            F.min("position").over(so_far).alias("peak"), F.count(F.lit(1)).over(so_far).cast("int").alias("weeks_on_chart"))


def incremental_world_chart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 50 tracks with the most points of each week; only weeks that new or corrected rows touch are charted again.

    The positions are saved with the last micro-batch that they include, so a stopped run goes on from there and a run without new
    rows only reads them.
    """
    table, progress = job_paths(spark, tables_dir, out_dir, "world_chart")
    keep_current(spark, tables_dir, table, progress, DELIVERIES)
    folder = f"{table}-weeks"
    saved = saved_tables(spark, folder).get("positions")
    done = -1 if saved is None else saved.agg(F.max("batch")).first()[0]
    batches = spark.read.parquet(table)
    fresh = batches.where(F.col("batch") > (-1 if done is None else done))
    last = fresh.agg(F.max("batch")).first()[0]
    if last is not None:
        changed = fresh.select(F.trunc("newest.snapshot_date", "week").alias("week")).distinct()
        current = current_rows(spark, table).withColumn("week", F.trunc("snapshot_date", "week"))
        positions = weekly_positions(current.join(F.broadcast(changed), "week", "left_semi"))
        if saved is not None:
            positions = positions.unionByName(saved.drop("batch").join(F.broadcast(changed), "week", "left_anti"))
        save_results(spark, {"positions": positions.withColumn("batch", F.lit(last))}, folder)
        saved = saved_tables(spark, folder)["positions"]
    return with_history(saved.drop("batch"))


INCREMENTAL_WORLD_CHART_SQL = """
WITH current AS (
  SELECT * FROM chart_entries
  QUALIFY row_number() OVER (PARTITION BY track_id, country, snapshot_date ORDER BY loaded_at DESC, row_id DESC) = 1
), points AS (
  SELECT CAST(date_trunc('week', snapshot_date) AS DATE) AS week, track_id, CAST(sum(51 - daily_rank) AS BIGINT) AS points
  FROM current WHERE country IS NOT NULL AND daily_rank BETWEEN 1 AND 50 GROUP BY ALL
), chart AS (
  SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY points DESC, track_id) AS INTEGER) AS position, track_id, points
  FROM points QUALIFY position <= 50
)
SELECT c.week, c.position, c.track_id, c.points, p.position AS previous_position,
       min(c.position) OVER so_far AS peak, CAST(count(*) OVER so_far AS INTEGER) AS weeks_on_chart
FROM chart c LEFT JOIN chart p ON p.track_id = c.track_id AND p.week = c.week - 7
WINDOW so_far AS (PARTITION BY c.track_id ORDER BY c.week)
"""
