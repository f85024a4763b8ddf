"""Typed readers for the chart tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The canonical chart table: one loaded row per (track, chart, day).
CHART_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("artists", T.StringType()),
    T.StructField("daily_rank", T.LongType()),
    T.StructField("daily_movement", T.LongType()),
    T.StructField("weekly_movement", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("is_explicit", T.BooleanType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("album_release_date", T.StringType()),
    T.StructField("danceability", T.DoubleType()),
    T.StructField("energy", T.DoubleType()),
    T.StructField("key", T.LongType()),
    T.StructField("loudness", T.DoubleType()),
    T.StructField("mode", T.LongType()),
    T.StructField("speechiness", T.DoubleType()),
    T.StructField("acousticness", T.DoubleType()),
    T.StructField("instrumentalness", T.DoubleType()),
    T.StructField("liveness", T.DoubleType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("time_signature", T.LongType()),
])

CHART_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

FILTER_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("query", T.StringType()),
])

COUNTRY_NAMES_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("country_name", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by name from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def chart_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chart_entries")


def chart_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chart_lines")


def filter_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "filter_requests")


def country_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_names")
