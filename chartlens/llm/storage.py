"""Tables that an operator writes for its own later steps."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chartlens.session import checkpoint_dir


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path in the session's shared checkpoint folder that nothing uses yet."""
    return f"{checkpoint_dir(spark)}/{name}-{os.urandom(6).hex()}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` once and go on from the written copy, which survives lost executors.

    Unlike a checkpoint, the write runs the plan only once.
    """
    path = fresh_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
