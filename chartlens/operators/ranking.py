"""Counting and top-k ranking.

Ranking follows one rule everywhere: metric descending, then key ascending. Top-k uses
``orderBy().limit()``, which Spark runs as a per-partition top-k followed by a k-row merge
(``TakeOrderedAndProject``), so no task ever sorts the full key set; ranks are then numbered
over the k surviving rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, key, count_col: str = "rows", non_null: bool = True) -> DataFrame:
    """Rows per key value (map-side partial aggregation absorbs hot keys)."""
    k = F.col(key) if isinstance(key, str) else key
    src = df.where(k.isNotNull()) if non_null else df
    return src.groupBy(k).agg(F.count(F.lit(1)).alias(count_col))


def distinct_by(df: DataFrame, key: str, value, count_col: str) -> DataFrame:
    """Distinct non-null ``value`` per non-null ``key``."""
    v = F.col(value) if isinstance(value, str) else value
    return (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count_distinct(v).alias(count_col)))


def top_k(df: DataFrame, metric: str, key: str, k: int, rank_col: str = "rank",
          key_order: Column | None = None) -> DataFrame:
    """Keep the k rows with the largest ``metric`` (ties: ``key`` ascending) and number them.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k and a k-row merge, so the numbering
    window only ever sees k rows.
    """
    order = [F.desc(metric), key_order if key_order is not None else F.asc(key)]
    kept = df.orderBy(*order).limit(int(k))
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_with_others(counts: DataFrame, metric: str, key: str, k: int, others_label: str = "Others",
                    rank_col: str = "rank") -> DataFrame:
    """The top k keys plus one row holding the total of every other key (present even when 0)."""
    top = top_k(counts, metric, key, k, rank_col)
    rest = counts.join(top.select(key), key, "left_anti")
    others = rest.agg(F.coalesce(F.sum(metric), F.lit(0)).cast("bigint").alias(metric)).select(
        F.lit(k + 1).cast("int").alias(rank_col), F.lit(others_label).alias(key), metric)
    return top.select(rank_col, key, metric).unionByName(others)


def shares_of(df: DataFrame, metric: str, share_col: str = "share", scale: float = 100.0) -> DataFrame:
    """Each row's share of the metric total, the total attached as a scalar subquery."""
    total = df.agg(F.sum(metric)).scalar()
    return df.withColumn(share_col, F.lit(scale) * F.col(metric) / total)
