"""Structured Streaming jobs that keep chart data current as new Parquet deliveries arrive.

All jobs run with ``trigger(availableNow=True)``: each run processes every file that arrived
since the last run and then stops, and a run that finds nothing new does nothing. Progress
lives in a checkpoint folder, so a stopped run resumes where it left off without losing or
doubling rows.

* ``load_incrementally`` appends newly arrived rows, cleaned, to the canonical table through
  the file sink, whose commit log makes each micro-batch land exactly once.
* ``count_incrementally`` keeps row counts per (grain, period) in the streaming state store and
  overwrites the published counts after each micro-batch.
* ``keep_current`` keeps the newest delivery of each (track, market, chart day) in the state store and
  writes only the keys that a micro-batch changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.operators.clean import nonfinite_to_null, normalise_text
from chartlens.sources.saved import appended
from chartlens.sources.tables import CHART_SCHEMA

#: Calendar grains of the period counts and the period label of each.
GRAINS = {
    "day": "date_format(snapshot_date, 'yyyy-MM-dd')",
    "week": "cast(weekofyear(snapshot_date) as string)",
    "month": "cast(month(snapshot_date) as string)",
    "year": "date_format(snapshot_date, 'yyyy')",
    "year_month": "date_format(snapshot_date, 'yyyy-MM')",
}


def chart_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Chart rows of the Parquet files in ``source_dir`` as a stream, oldest files first.

    ``glob`` may match files or folders of part files.
    """
    reader = spark.readStream.schema(CHART_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir}/{glob}")


def clean_arrivals(rows: DataFrame) -> DataFrame:
    """Row-local cleaning only (no imputation): non-finite doubles to NULL, text normalised."""
    return normalise_text(nonfinite_to_null(rows))


def load_incrementally(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                       glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Append every newly arrived row, cleaned, to the canonical table at ``table_path``."""
    rows = clean_arrivals(chart_stream(spark, source_dir, glob, max_files_per_trigger))
    query = (rows.writeStream.format("parquet").option("path", table_path)
             .option("checkpointLocation", checkpoint_path).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def period_rows(rows: DataFrame) -> DataFrame:
    """One (grain, period) row per chart row and grain."""
    pairs = F.array(*[F.struct(F.lit(g).alias("grain"), F.expr(e).alias("period")) for g, e in GRAINS.items()])
    return rows.select(F.inline(pairs)).where(F.col("period").isNotNull())


def count_incrementally(spark: SparkSession, source_dir: str, counts_path: str, checkpoint_path: str,
                        glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Keep chart-row counts per (grain, period) current; publish them after each micro-batch."""
    counts = (period_rows(chart_stream(spark, source_dir, glob, max_files_per_trigger))
              .groupBy("grain", "period").agg(F.count(F.lit(1)).alias("rows")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # complete output mode: the batch holds every current count; replace the published copy
        batch.write.mode("overwrite").parquet(counts_path)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()


#: What makes chart rows deliveries of the same chart position.
ENTRY_KEY = ["track_id", "country", "snapshot_date"]


def keep_current(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                 glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Write the changed keys of each micro-batch, with their newest row and number of deliveries.

    A batch that is repeated after a failure replaces its own folder. ``current_rows`` reads the table.
    """
    rest = [name for name in CHART_SCHEMA.names if name not in ("loaded_at", "row_id")]
    newest = (chart_stream(spark, source_dir, glob, max_files_per_trigger)
              .groupBy(*[F.col(name).alias(f"key_{name}") for name in ENTRY_KEY])
              .agg(F.max(F.struct("loaded_at", "row_id", *rest)).alias("newest"), F.count(F.lit(1)).alias("deliveries")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("newest", "deliveries").write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    # There is a row of state for every key ever seen: it belongs on disk, not in the executors' heap.
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (newest.writeStream.outputMode("update").foreachBatch(publish)
                 .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    finally:
        spark.conf.set(provider, before)
    query.awaitTermination()
    merge_versions(spark, table_path)


def versions(spark: SparkSession, table_path: str) -> tuple[DataFrame, DataFrame]:
    """(rows of the last merge, versions of the batches after it), each with its newest ``batch``."""
    written = spark.read.parquet(table_path)
    merged = appended(spark, f"{table_path}-merged", written.schema)
    last = merged.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
    return merged.where(F.col("batch") == last), written.where(F.col("batch") > last)


def merge_versions(spark: SparkSession, table_path: str) -> None:
    """Write one row for each key once the batches since the last merge hold as many rows as that merge.

    So readers pass over old versions, and on average a version is only rewritten a few times. Earlier files stay.
    """
    merged, later = versions(spark, table_path)
    found = later.agg(F.count(F.lit(1)).alias("rows"), F.min("batch").alias("first"), F.max("batch").alias("last")).first()
    if found["rows"] and found["first"] < found["last"] and found["rows"] >= merged.count():
        latest_versions(merged.unionByName(later)).write.mode("overwrite").parquet(f"{table_path}-merged/batch={found['last']}")


def latest_versions(rows: DataFrame) -> DataFrame:
    """Of every key's versions, the one that has seen the most deliveries."""
    key = [F.col(f"newest.{name}").alias(f"key_{name}") for name in ENTRY_KEY]
    latest = rows.groupBy(*key).agg(F.max(F.struct("deliveries", "newest")).alias("latest"))
    return latest.select("latest.newest", "latest.deliveries")


def current_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """The current row of every key, from the last merge and the batches after it."""
    merged, later = versions(spark, table_path)
    return latest_versions(merged.unionByName(later)).select(*[F.col(f"newest.{name}").alias(name) for name in CHART_SCHEMA.names], "deliveries")
