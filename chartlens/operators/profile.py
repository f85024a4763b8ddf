"""Table profiling: shape, missing values, numeric summaries, histograms, shares.

Each operator is one pass over the table: per-column aggregates are fused into a single
``agg`` and reshaped with ``unpivot`` / ``inline`` afterwards, so adding columns adds expressions, not scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlens.functions.columns import finite
from chartlens.operators.quantiles import exact_quantiles

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, INTEGER_TYPES + FLOAT_TYPES) and f.name not in exclude]


def usable(df: DataFrame, c: str):
    """The column with missing values as NULL: NaN and infinities are missing for floats."""
    dt = df.schema[c].dataType
    return finite(F.col(c)) if isinstance(dt, (T.FloatType, T.DoubleType)) else F.col(c)


def type_census(df: DataFrame) -> dict[str, int]:
    """Columns by type family: integer, float, text and everything else."""
    counts = {"integer": 0, "float": 0, "text": 0, "other": 0}
    for f in df.schema.fields:
        if isinstance(f.dataType, INTEGER_TYPES):
            counts["integer"] += 1
        elif isinstance(f.dataType, FLOAT_TYPES):
            counts["float"] += 1
        elif isinstance(f.dataType, T.StringType):
            counts["text"] += 1
        else:
            counts["other"] += 1
    return counts


def missing_counts(df: DataFrame) -> DataFrame:
    """(column_name, missing, rows): NULL, or NaN in a floating column, counts as missing."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = c.isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            miss = miss | F.isnan(c)
        exprs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *exprs)
    return (wide.unpivot(["__rows"], [f.name for f in df.schema.fields], "column_name", "missing")
                .select("column_name", "missing", F.col("__rows").alias("rows")))


def missing_profile(df: DataFrame) -> DataFrame:
    m = missing_counts(df)
    w = Window.orderBy(F.desc("missing"), F.asc("column_name"))
    return (m.withColumn("percent", F.when(F.col("rows") > 0, 100.0 * F.col("missing") / F.col("rows"))
                         .otherwise(F.lit(0.0)))
             .withColumn("rank", F.row_number().over(w).cast("int"))
             .withColumn("any_missing", F.sum(F.when(F.col("missing") > 0, 1).otherwise(0))
                         .over(Window.partitionBy()).cast("int"))
             .select("column_name", "missing", "percent", "rank", "any_missing"))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column.

    Moments are one map-side combined aggregate; quartiles come from the distributed
    value-count quantiles, so memory follows neither rows nor distinct values.
    """
    cols = list(cols)
    values = df.select(*[usable(df, c).cast("double").alias(c) for c in cols])
    exprs = []
    for c in cols:
        u = F.col(c)
        exprs += [F.count(u).alias(f"count_{c}"), F.avg(u).alias(f"mean_{c}"),
                  F.stddev_samp(u).alias(f"std_{c}"), F.min(u).alias(f"min_{c}"), F.max(u).alias(f"max_{c}")]
    wide = values.agg(*exprs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"count_{c}").alias("count"),
                     F.col(f"mean_{c}").alias("mean"), F.col(f"std_{c}").alias("std"),
                     F.col(f"min_{c}").alias("min"), F.col(f"max_{c}").alias("max")) for c in cols]
    moments = wide.select(F.inline(F.array(*rows)))
    quartiles = exact_quantiles(values, cols, [0.25, 0.5, 0.75], names=["p25", "p50", "p75"]).drop("n")
    return (moments.join(quartiles, "column_name", "left")
                   .select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def feature_stats(df: DataFrame, cols: Sequence[str], digits: int = 3) -> DataFrame:
    """Mean, sample std (0.0 for one value), min and max of finite values, NumPy-rounded.

    A feature with no usable value yields no row.
    """
    from chartlens.functions.columns import round_half_even as rnd
    exprs = []
    for c in cols:
        u = finite(F.col(c)).cast("double")
        exprs += [F.count(u).alias(f"n_{c}"), F.avg(u).alias(f"mean_{c}"),
                  F.coalesce(F.stddev_samp(u), F.lit(0.0)).alias(f"std_{c}"),
                  F.min(u).alias(f"min_{c}"), F.max(u).alias(f"max_{c}")]
    wide = df.agg(*exprs)
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"n_{c}").alias("n"),
                     rnd(F.col(f"mean_{c}"), digits).alias("mean"), rnd(F.col(f"std_{c}"), digits).alias("std"),
                     rnd(F.col(f"min_{c}"), digits).alias("min"), rnd(F.col(f"max_{c}"), digits).alias("max"))
            for c in cols]
    return wide.select(F.inline(F.array(*rows))).where(F.col("n") > 0).drop("n")


def equal_width_histogram(values: DataFrame, value_col: str, bins: int, by: Sequence[str] = (),
                          count_col: str = "rows") -> DataFrame:
    """Equal-width bins over [min, max] of ``value_col`` per ``by`` group, every bin present.

    Bin b holds lo + b*w <= v < lo + (b+1)*w and the last bin also holds the maximum; a zero
    range is widened by 0.5 each way.
    """
    keys = list(by) or ["_all"]
    src = values if by else values.withColumn("_all", F.lit(0))
    vals = src.select(*keys, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    flat = F.col("_lo0") == F.col("_hi0")
    bounds = (vals.groupBy(*keys).agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"))
              .select(*keys, F.when(flat, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                      F.when(flat, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
                      F.lit(bins).alias("_nb")))
    out = binned_counts(vals, bounds, keys, count_col)
    return out if by else out.drop("_all")


def binned_counts(vals: DataFrame, bounds: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Count ``_v`` into ``_nb`` equal bins over [_lo, _hi] per key group, every bin present.

    ``bounds`` has one row per group. Values are placed by comparing with the explicit bin
    edges, so a value sitting on an edge lands in the bin the edge list says. Counting is a
    partial aggregate per (group, bin); the bin spine is generated from the small bounds table.
    """
    keys = list(keys)
    bw = bounds.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_nb").cast("double"))
    # One bounds row per group, and groups are column names or flags: a fixed, small number. Broadcasting
    # it keeps the values where they are instead of shuffling them on a few hot keys.
    joined = vals.join(F.broadcast(bw), keys, "inner")
    last = F.col("_nb") - 1
    # a one-value group has width 0: every value goes to its single bin
    guess = F.floor(F.try_divide(F.col("_v") - F.col("_lo"), F.col("_w"))).cast("int")
    g = F.least(F.greatest(F.coalesce(guess, F.lit(0)), F.lit(0)), last)

    def lower_of(b):
        return F.col("_lo") + b.cast("double") * F.col("_w")

    b1 = F.when((g > 0) & (F.col("_v") < lower_of(g)), g - 1).otherwise(g)
    b2 = F.when((b1 < last) & (F.col("_v") >= lower_of(b1 + 1)), b1 + 1).otherwise(b1)
    counted = joined.withColumn("bin", b2).groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias(count_col))
    spine = bw.select(*keys, "_lo", "_hi", "_w", "_nb",
                      F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("bin"))
    upper = F.when(F.col("bin") == F.col("_nb") - 1, F.col("_hi")).otherwise(
        F.col("_lo") + (F.col("bin") + 1) * F.col("_w"))
    return (spine.join(counted, keys + ["bin"], "left")
            .select(*keys, F.col("bin").cast("int").alias("bin"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"), upper.alias("upper"),
                    F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias(count_col)))


def value_shares(df: DataFrame, key: str, count_col: str = "rows", pct_col: str = "percent") -> DataFrame:
    """Rows per value (NULL included as its own value) and its percentage of all rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return counts.withColumn(pct_col, 100.0 * F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))


def top_values(df: DataFrame, cols: Sequence[str], k: int) -> DataFrame:
    """Most frequent exact finite values per column: (column_name, rank, value, rows).

    The columns are unpivoted so one scan and one partial aggregation count every column's
    values at once; ranks are then taken per column over the value-domain sized counts.
    """
    frame = df.select(*[usable(df, c).cast("double").alias(c) for c in cols])
    counts = (frame.unpivot([], list(cols), "column_name", "value")
                   .where(F.col("value").isNotNull())
                   .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
                  .select("column_name", "rank", "value", "rows"))
