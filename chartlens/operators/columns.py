"""Small column operators: type-driven projection, numeric coercion, flag casts, stacking, segments."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlens.operators.profile import FLOAT_TYPES, INTEGER_TYPES

_KINDS = {
    "numeric": INTEGER_TYPES + FLOAT_TYPES,
    "string": (T.StringType,),
    "date": (T.DateType, T.TimestampType, T.TimestampNTZType),
}


def project(df: DataFrame, kind: str | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep the numeric, string or date columns (all when ``kind`` is None), minus ``drop``."""
    keep = [f.name for f in df.schema.fields
            if (kind is None or isinstance(f.dataType, _KINDS[kind])) and f.name not in drop]
    return df.select(*keep)


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Convert columns to double; text that is not a number becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in cols})


def cast_flag(df: DataFrame, col: str, to: str = "int") -> DataFrame:
    """A boolean flag as 0/1 (``to='int'``) or a 0/1 column back to boolean (``to='boolean'``)."""
    return df.withColumn(col, F.col(col).cast(to))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no NULL in any of ``cols``."""
    return df.na.drop(how="any", subset=list(cols))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates; absent columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def segment(df: DataFrame, key: str, value, measure: str, keep: Sequence[str] = ()) -> DataFrame:
    """The non-NULL measure of the rows whose key equals ``value``, behind the columns of ``keep``.

    If the table is partitioned by ``key``, no other partition is opened.
    """
    return df.where((F.col(key) == F.lit(value)) & F.col(measure).isNotNull()).select(*keep, measure)
