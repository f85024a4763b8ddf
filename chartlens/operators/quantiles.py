"""Exact quantiles that never hold a whole column (or group) in one task.

Spark's ``percentile`` and ``median`` keep a value->count map per group and merge the maps in
one task, so that task's memory grows with the distinct values of the whole group: harmless
for ranks or 3-decimal audio features, unbounded for wide columns such as durations. Here the
values are counted per (group, column, value) with a map-side combined aggregation, a running
total in value order gives every distinct value its range of row positions, and each quantile
is read off the one or two values whose positions hold its interpolation position. Totals are first
taken over ranges of values, and only the few ranges that hold a wanted position are put in order, so
no task orders all values of a column.

Interpolation is linear at position (n - 1) * p, as in NumPy's default, DuckDB's
``quantile_cont`` and Spark's ``percentile``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Ranges of values between a power of two and the next.
RANGES = 64


def value_range(value: Column) -> Column:
    """A whole number that never falls as the value rises; it splits each doubling of the value in ``RANGES``."""
    power = F.least(F.log2(F.abs(value)), F.lit(1025.0))  # infinity and NaN come last
    size = F.floor(power * RANGES) + 1100 * RANGES  # positive for the smallest double too
    return F.when(value > 0, size).when(value < 0, -size).otherwise(0)


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = (),
                    names: Sequence[str] | None = None, column_col: str = "column_name",
                    weight: str | None = None) -> DataFrame:
    """Exact quantiles of each column, per group of ``by``.

    Returns one row per (group, column) that has at least one non-NULL value, with the columns
    ``by...``, ``column_col``, ``n`` (non-NULL values) and one double column per probability,
    named by ``names`` (default ``q0``, ``q1``, ...). Values are compared as doubles.
    ``weight`` names a non-negative integer column giving how many rows each input row stands
    for (input that is already counted per value, such as a cube of counts).
    """
    by, cols = list(by), list(cols)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    keys = by + [column_col]
    pairs = F.array(*[F.struct(F.lit(c).alias(column_col), F.col(c).cast("double").alias("_v")) for c in cols])
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    long = df.select(*by, w.alias("_w"), F.inline(pairs)).where(F.col("_v").isNotNull())
    counts = (long.groupBy(*keys, "_v").agg(F.sum("_w").alias("_c"))
                  .where(F.col("_c") > 0))
    counts = counts.withColumn("_range", value_range(F.col("_v")))
    in_order = Window.partitionBy(*[f"_key_{k}" for k in keys]).orderBy("_key__range")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = (counts.groupBy(*[F.col(k).alias(f"_key_{k}") for k in [*keys, "_range"]]).agg(F.sum("_c").alias("_size"))
                    .withColumn("_before", F.sum("_size").over(upto) - F.col("_size"))
                    .withColumn("_n", F.sum("_size").over(whole)))
    # only ranges that hold a wanted position are put in order
    wanted = [side((F.col("_n") - 1) * F.lit(float(p))) for p in probs for side in (F.floor, F.ceil)]
    held = reduce(Column.__or__, [(k >= F.col("_before")) & (k < F.col("_before") + F.col("_size")) for k in wanted])
    same = reduce(Column.__and__, [counts[k].eqNullSafe(ranges[f"_key_{k}"]) for k in [*keys, "_range"]])
    upto = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = (counts.join(ranges.where(held), same)
                    .withColumn("_end", F.col("_before") + F.sum("_c").over(upto))
                    .withColumn("_start", F.col("_end") - F.col("_c")))
    n = F.col("_n")
    picks = [F.max("_n").alias("n")]
    for i, p in enumerate(probs):
        pos = (n - 1) * F.lit(float(p))
        for side, k in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            inside = (k >= F.col("_start")) & (k < F.col("_end"))
            picks.append(F.max(F.when(inside, F.col("_v"))).alias(f"_{side}{i}"))
    picked = ranged.groupBy(*keys).agg(*picks)
    out = []
    for i, (p, nm) in enumerate(zip(probs, names)):
        pos = (F.col("n") - 1) * F.lit(float(p))
        k0, k1 = F.floor(pos), F.ceil(pos)
        v0, v1 = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append(F.when(k0 == k1, v0).otherwise((k1 - pos) * v0 + (pos - k0) * v1).alias(nm))
    return picked.select(*keys, "n", *out)


def exact_median(df: DataFrame, measure: str, by: Sequence[str], name: str = "median",
                 weight: str | None = None) -> DataFrame:
    """Exact median of one measure per group of ``by``: columns ``by...`` and ``name``."""
    return exact_quantiles(df, [measure], [0.5], by, [name], weight=weight).select(*by, name)
