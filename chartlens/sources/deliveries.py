"""Which delivered files a job has read, so that it notices when one of them is gone or was written again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.sources.saved import appended

FILE = ["path", "modificationTime", "length"]


def file_list(spark: SparkSession, pattern: str) -> DataFrame:
    """(path, modificationTime, length) of every file that the pattern names, or that lies in a folder it names."""
    return spark.read.format("binaryFile").load(pattern).select(*FILE)


def run_folder(spark: SparkSession, pattern: str, base: str) -> str:
    """``base``, or the folder under it, in which tables made of these files go on growing.

    The files that each folder has seen are recorded. New files leave the folder as it is. If a file that was seen is
    gone or has changed, what was made of it can't be taken back, so a new folder is begun; the old one stays.
    """
    record, now = f"{base}/files", file_list(spark, pattern)
    seen = appended(spark, record, "path string, modificationTime timestamp, length long, run int")
    run = seen.agg(F.max("run")).first()[0] or 0
    known = seen.where(F.col("run") == run)
    if known.join(now, FILE, "left_anti").limit(1).count():
        run, known = run + 1, known.limit(0)
    fresh = now.join(known, FILE, "left_anti")
    if fresh.limit(1).count():
        fresh.withColumn("run", F.lit(run)).write.mode("append").parquet(record)
    return f"{base}/run-{run}" if run else base
