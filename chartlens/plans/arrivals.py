"""Incremental jobs over arriving chart deliveries (Structured Streaming, run until caught up).

Deliveries are Parquet files, or folders of them, named ``chart_entries*.parquet`` in the tables folder;
each run picks up the files that arrived since the previous run. Table and progress lie in ``out_dir``, by
default in a folder of the shared checkpoint folder that belongs to the job and its tables folder, so a
later session goes on from there. When files that were read are gone or were written again, a job starts anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chartlens.session import job_path
from chartlens.sources.deliveries import run_folder
from chartlens.sources.tables import CHART_SCHEMA
from chartlens.streaming.incremental import count_incrementally, current_rows, keep_current, load_incrementally

DELIVERIES = "chart_entries*.parquet"


def job_paths(spark: SparkSession, tables_dir: str, out_dir: str | None, name: str) -> tuple[str, str]:
    """(table, checkpoint) of a job in the folder that belongs to the deliveries as they are now."""
    base = os.path.join(out_dir, name) if out_dir else job_path(spark, name, tables_dir)
    base = run_folder(spark, f"{tables_dir}/{DELIVERIES}", base)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def incremental_chart_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append newly arrived chart rows, cleaned, to the canonical table; return the table."""
    table, ckpt = job_paths(spark, tables_dir, out_dir, "chart_canonical")
    load_incrementally(spark, tables_dir, table, ckpt, DELIVERIES)
    return spark.read.schema(CHART_SCHEMA).parquet(table)


def incremental_period_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chart-row counts per day, ISO week, month, year and year-month, kept current as rows arrive."""
    counts, ckpt = job_paths(spark, tables_dir, out_dir, "period_counts")
    count_incrementally(spark, tables_dir, counts, ckpt, DELIVERIES)
    return spark.read.parquet(counts).select("grain", "period", "rows")


def incremental_current_charts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current row per track, market and chart day, whatever the order in which corrections arrive."""
    table, ckpt = job_paths(spark, tables_dir, out_dir, "current_charts")
    keep_current(spark, tables_dir, table, ckpt, DELIVERIES)
    return current_rows(spark, table)


def _canonical_sql() -> str:
    from chartlens.plans.sqlparts import clean_text_sql, finite_sql
    cols = []
    for f in CHART_SCHEMA.fields:
        kind = f.dataType.typeName()
        if kind == "double":
            cols.append(f"{finite_sql(f.name)} AS {f.name}")
        elif kind == "string":
            cols.append(f"{clean_text_sql(f.name)} AS {f.name}")
        else:
            cols.append(f.name)
    return "SELECT " + ", ".join(cols) + " FROM chart_entries"


INCREMENTAL_CHART_LOAD_SQL = _canonical_sql()

INCREMENTAL_PERIOD_COUNTS_SQL = """
SELECT 'day' AS grain, strftime(snapshot_date, '%Y-%m-%d') AS period, count(*) AS rows FROM chart_entries GROUP BY 2
UNION ALL SELECT 'week', CAST(weekofyear(snapshot_date) AS VARCHAR), count(*) FROM chart_entries GROUP BY 2
UNION ALL SELECT 'month', CAST(month(snapshot_date) AS VARCHAR), count(*) FROM chart_entries GROUP BY 2
UNION ALL SELECT 'year', strftime(snapshot_date, '%Y'), count(*) FROM chart_entries GROUP BY 2
UNION ALL SELECT 'year_month', strftime(snapshot_date, '%Y-%m'), count(*) FROM chart_entries GROUP BY 2
"""

INCREMENTAL_CURRENT_CHARTS_SQL = """
SELECT *, count(*) OVER (PARTITION BY track_id, country, snapshot_date) AS deliveries FROM chart_entries
QUALIFY row_number() OVER (PARTITION BY track_id, country, snapshot_date ORDER BY loaded_at DESC, row_id DESC) = 1
"""
