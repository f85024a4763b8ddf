"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension (rows) we hand to a broadcast hash join; larger ones shuffle instead.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``dim`` if it has at most ``max_rows`` rows, else leave the join to the planner.

    The count runs once on the (small) dimension; a dimension that outgrows the bound
    silently falls back to a shuffled join instead of exhausting executor memory.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def with_country_name(df: DataFrame, names: DataFrame, code_col: str = "country",
                      name_col: str = "country_name") -> DataFrame:
    """Attach the display name of each market code, falling back to the code itself."""
    dim = names.select(F.col("code").alias("_code"), F.col("country_name").alias("_name"))
    joined = df.join(bounded_broadcast(dim), F.col(code_col) == F.col("_code"), "left")
    return joined.withColumn(name_col, F.coalesce(F.col("_name"), F.col(code_col))).drop("_code", "_name")
