"""Operators that depend on a global row order: positions, running totals, forward fill.

A window with an ``orderBy`` but no ``partitionBy`` sends every row to one task. Instead the
order key is cut into ranges ("buckets") whose edges come from approximate quantiles, so
each bucket holds a similar number of rows. The window runs inside each bucket; a per-bucket
carry (row count, sum or last value) is prefix-scanned over the small bucket table and joined
back with a broadcast whose size is the bucket count, which we choose and bound.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows per bucket we aim for: one task sorts this many rows within its window.
ROWS_PER_BUCKET = 2_000_000
#: Upper bound on buckets; the carry table that is broadcast has at most this many rows.
MAX_BUCKETS = 20_000


def bucket_count(df: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    n = df.count()
    return max(1, min(MAX_BUCKETS, math.ceil(n / max(1, rows_per_bucket))))


def with_range_bucket(df: DataFrame, order_col: str, buckets: int | None = None,
                      bucket_col: str = "_bucket", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add a bucket index that is non-decreasing in ``order_col`` (numeric).

    Equal order values always share a bucket, so ordering by (bucket, order columns) is the
    same as ordering by the order columns. Only the bucket edges (at most ``MAX_BUCKETS``
    numbers) reach the driver.
    """
    n = buckets if buckets is not None else bucket_count(df, rows_per_bucket)
    n = max(1, min(MAX_BUCKETS, n))
    if n == 1:
        return df.withColumn(bucket_col, F.lit(0))
    probs = [i / n for i in range(1, n)]
    edges = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs,
                                       max(10_000, 10 * n)).alias("e")).first()["e"] or []
    splits = sorted({float(e) for e in edges if e is not None})
    if not splits:
        return df.withColumn(bucket_col, F.lit(0))
    tmp = "_order_as_double"
    bz = Bucketizer(splits=[-math.inf] + splits + [math.inf], inputCol=tmp, outputCol=bucket_col,
                    handleInvalid="keep")
    out = bz.transform(df.withColumn(tmp, F.col(order_col).cast("double")))
    return out.withColumn(bucket_col, F.col(bucket_col).cast("int")).drop(tmp)


def _carry(per_bucket: DataFrame, bucket_col: str, value_col: str, carry_col: str) -> DataFrame:
    """Sum of ``value_col`` over all earlier buckets (a scan over the small bucket table)."""
    w = Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.withColumn(carry_col, F.coalesce(F.sum(value_col).over(w), F.lit(0)))


def with_positions(df: DataFrame, order_cols: Sequence[str | Column], bucket_col: str = "_bucket",
                   pos_col: str = "pos") -> DataFrame:
    """0-based global position in the order given, using buckets from ``with_range_bucket``."""
    counts = df.groupBy(bucket_col).agg(F.count(F.lit(1)).alias("_n"))
    offsets = _carry(counts, bucket_col, "_n", "_offset").select(bucket_col, "_offset")
    w = Window.partitionBy(bucket_col).orderBy(*order_cols)
    return (df.join(F.broadcast(offsets), bucket_col)
              .withColumn(pos_col, (F.col("_offset") + F.row_number().over(w) - 1).cast("bigint"))
              .drop("_offset"))


def with_running_total(df: DataFrame, order_cols: Sequence[str | Column], value_col: str,
                       out_col: str, bucket_col: str = "_bucket") -> DataFrame:
    """Inclusive running total of ``value_col`` in the given order."""
    sums = df.groupBy(bucket_col).agg(F.sum(value_col).alias("_s"))
    offsets = _carry(sums, bucket_col, "_s", "_offset").select(bucket_col, "_offset")
    w = (Window.partitionBy(bucket_col).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (df.join(F.broadcast(offsets), bucket_col)
              .withColumn(out_col, F.col("_offset") + F.sum(value_col).over(w))
              .drop("_offset"))


def forward_fill(df: DataFrame, value_col: str, order_col: str, out_col: str,
                 buckets: int | None = None) -> DataFrame:
    """Carry the last non-NULL ``value_col`` forward in ``order_col`` order; leading NULLs stay.

    Inside a bucket ``last(ignorenulls)`` does the work; the value to carry into a bucket is
    the last non-NULL value of all earlier buckets, found by a scan of one row per bucket.
    """
    b = "_bucket"
    bucketed = with_range_bucket(df, order_col, buckets, b)
    last_per_bucket = (bucketed.where(F.col(value_col).isNotNull()).groupBy(b)
                       .agg(F.max_by(value_col, order_col).alias("_last")))
    all_buckets = bucketed.select(b).distinct()
    w_prev = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = (all_buckets.join(last_per_bucket, b, "left")
             .withColumn("_carry", F.last("_last", ignorenulls=True).over(w_prev))
             .select(b, "_carry"))
    w = Window.partitionBy(b).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (bucketed.join(F.broadcast(carry), b, "left")
                    .withColumn(out_col, F.coalesce(F.last(value_col, ignorenulls=True).over(w), F.col("_carry")))
                    .drop("_carry", b))


def stride_sample(df: DataFrame, order_col: str, step: int, buckets: int | None = None,
                  pos_col: str = "pos") -> DataFrame:
    """Rows at positions 0, step, 2*step, ... of the ``order_col`` order, with their position."""
    bucketed = with_range_bucket(df, order_col, buckets)
    return (with_positions(bucketed, [order_col], pos_col=pos_col)
            .where(F.col(pos_col) % step == 0).drop("_bucket"))
