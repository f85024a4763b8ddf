"""Row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group that one window task numbers, on average.
ROWS_PER_TASK = 20_000


def with_rank(rows: DataFrame, group: list[str], key: list[str], rank: str,
              rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Number the rows of each group from 0, in an order fixed by the hash of ``key``.

    Every group is cut by that hash into buckets that are numbered apart; a bucket starts where the
    earlier ones of its group end. So a group that holds most rows is still numbered by many tasks.
    ``rows`` is read three times and should be a materialised table. ``group`` columns hold no null.
    """
    buckets = max(1, -(-rows.count() // rows_per_task))
    placed = rows.withColumn("_hash", F.xxhash64(*key)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    cell = [*group, "_bucket"]
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n"))
              .select(*cell, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(*cell).orderBy("_hash", *key))
    return (placed.withColumn("_inside", inside).join(starts, cell)
            .withColumn(rank, F.col("_start") + F.col("_inside") - 1)
            .drop("_hash", "_bucket", "_inside", "_start"))
