"""Feed quality: rows that break rules, repeat earlier deliveries or contradict the day before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlens.functions.columns import finite, strict_date, true_, utrim
from chartlens.operators.lookup import bounded_broadcast
from chartlens.plans.ingest import output_path
from chartlens.plans.sqlparts import rel_sql, trim_sql
from chartlens.session import written
from chartlens.sources.feed import conversion_failures, parse_feed_lines
from chartlens.sources.tables import CHART_SCHEMA, chart_entries, chart_lines, country_names

#: What tells deliveries of the same content apart.
DELIVERY = ["row_id", "source_file", "loaded_at"]


def redelivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file, how many chart rows only repeat the content of an earlier delivery."""
    chart = chart_entries(spark, tables_dir)
    first = F.min(F.struct("loaded_at", "row_id", "source_file"))["source_file"]
    fresh = (chart.groupBy(*[c for c in chart.columns if c not in DELIVERY]).agg(first.alias("source_file"))
             .groupBy("source_file").agg(F.count(F.lit(1)).alias("_first")))
    files = chart.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    repeated = F.col("rows") - F.coalesce("_first", F.lit(0))
    return (files.join(fresh, "source_file", "left")
            .select("source_file", "rows", repeated.alias("redelivered"), (100.0 * repeated / F.col("rows")).alias("percent")))


def rank_movement_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart rows whose daily movement isn't the change from the rank of the day before.

    Of several rows on the day before, the one loaded last counts.
    """
    chart = chart_entries(spark, tables_dir)
    before = (chart.groupBy(F.col("track_id").alias("_track"), F.col("country").alias("_market"), F.date_add("snapshot_date", 1).alias("_day"))
              .agg(F.max_by("daily_rank", F.struct("loaded_at", "row_id")).alias("previous_rank")))
    same = (chart["track_id"] == before["_track"]) & chart["country"].eqNullSafe(before["_market"]) & (chart["snapshot_date"] == before["_day"])
    return (chart.join(before, same).withColumn("expected_movement", F.col("previous_rank") - F.col("daily_rank"))
            .where("daily_movement <> expected_movement")
            .select("row_id", "track_id", "country", "snapshot_date", "daily_rank", "previous_rank", "daily_movement", "expected_movement"))


#: Audio features that lie between 0 and 1.
SHARES = ["danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence"]


def missing(field: T.StructField) -> Column:
    """Whether a column holds no value: null, not finite, or text that is blank or ``nan``."""
    value = F.col(field.name)
    if isinstance(field.dataType, T.DoubleType):
        return finite(value).isNull()
    return value.isNull() | utrim(value).isin("", "nan") if isinstance(field.dataType, T.StringType) else value.isNull()


def with_broken_rules(chart: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``rules``, the names of the rules that each chart row breaks."""
    fields = {field.name: field for field in CHART_SCHEMA.fields}
    release = F.col("album_release_date")
    broken = {
        "missing": reduce(Column.__or__, [missing(field) for name, field in fields.items() if name != "country"]),
        "rank_range": ~F.col("daily_rank").between(1, 50),
        "popularity_range": ~F.col("popularity").between(0, 100),
        "feature_range": reduce(Column.__or__, [true_(~finite(name).between(0, 1)) for name in SHARES]),
        "unknown_market": F.col("country").isNotNull() & F.col("_code").isNull(),
        "release_date": ~missing(fields["album_release_date"]) & strict_date(release).isNull(),
    }
    codes = names.select(F.col("code").alias("_code")).distinct()
    rules = F.array_compact(F.array(*[F.when(true_(test), F.lit(rule)) for rule, test in broken.items()]))
    return chart.join(bounded_broadcast(codes), F.col("country") == F.col("_code"), "left").withColumn("rules", rules).drop("_code")


def chart_entry_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every rule that a chart row breaks: (row_id, rule).

    Rows are written in one pass, valid ones to the folder ``valid=true`` of the output and the others, with
    their rules, to ``valid=false``.
    """
    judged = with_broken_rules(chart_entries(spark, tables_dir), country_names(spark, tables_dir)).withColumn("valid", F.size("rules") == 0)
    path = output_path(spark, out_dir, "chart_validation")
    judged.write.mode("overwrite").partitionBy("valid").parquet(path)
    return spark.read.schema(judged.schema).parquet(path).where(~F.col("valid")).select("row_id", F.explode("rules").alias("rule"))


def feed_reconciliation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per delivered file, how many lines are new to the chart table, repeated, changed or unusable.

    The new and changed rows are written as the set still to load. Of the chart table, only
    entries that the files name are grouped, to one row for each track, market and day.
    """
    lines = chart_lines(spark, tables_dir)
    rows, quarantine = parse_feed_lines(lines)
    key = ["track_id", "country", "snapshot_date"]
    rows = written(rows, "feed-rows")
    named = bounded_broadcast(rows.select(*[F.col(c).alias(f"_{c}") for c in key]).distinct())
    chart = chart_entries(spark, tables_dir)
    mentioned = chart.join(named, reduce(Column.__and__, [chart[c].eqNullSafe(named[f"_{c}"]) for c in key]), "left_semi")
    known = (mentioned.groupBy(*[F.col(c).alias(f"_{c}") for c in key])
             .agg(F.collect_set("daily_rank").alias("_ranks")))
    same = reduce(Column.__and__, [rows[c].eqNullSafe(known[f"_{c}"]) for c in key])
    incomplete = F.col("track_id").isNull() | F.col("snapshot_date").isNull() | F.col("daily_rank").isNull()
    state = (F.when(incomplete, "incomplete").when(F.col("_ranks").isNull(), "new_rows")
             .when(F.array_contains("_ranks", F.col("daily_rank")), "repeated_rows").otherwise("changed_rows"))
    judged = written(rows.join(known, same, "left").withColumn("state", state).drop("_ranks", *[f"_{c}" for c in key]), "feed-judged")
    judged.where(F.col("state").isin("new_rows", "changed_rows")).write.mode("overwrite").parquet(output_path(spark, out_dir, "feed_to_load"))
    states = ["quarantined", "incomplete", "new_rows", "repeated_rows", "changed_rows"]
    found = judged.select("file_name", "state").union(quarantine.select("file_name", F.lit("quarantined")))
    files = lines.where(F.lower("file_name").endswith(".csv")).select("file_name", F.lit(None).cast("string").alias("state")).distinct()
    return (found.union(files).groupBy("file_name")
            .agg(F.count("state").alias("data_lines"), *[F.count_if(F.col("state") == name).alias(name) for name in states]))


def feed_conversion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file and column that isn't text, how many values can't be read as the column's type, with an example."""
    return conversion_failures(chart_lines(spark, tables_dir))


REDELIVERED_ROWS_SQL = f"""
WITH numbered AS (
  SELECT source_file, row_number() OVER (PARTITION BY {", ".join(f.name for f in CHART_SCHEMA.fields if f.name not in DELIVERY)} ORDER BY loaded_at, row_id) AS copy
  FROM chart_entries)
SELECT source_file, count(*) AS rows, count(*) FILTER (copy > 1) AS redelivered, 100.0 * count(*) FILTER (copy > 1) / count(*) AS percent
FROM numbered GROUP BY source_file
"""

RANK_MOVEMENT_CHECK_SQL = """
WITH before AS (
  SELECT track_id, country, snapshot_date + 1 AS day, daily_rank AS previous_rank FROM chart_entries
  QUALIFY row_number() OVER (PARTITION BY track_id, country, snapshot_date ORDER BY loaded_at DESC, row_id DESC) = 1)
SELECT c.row_id, c.track_id, c.country, c.snapshot_date, c.daily_rank, b.previous_rank, c.daily_movement, b.previous_rank - c.daily_rank AS expected_movement
FROM chart_entries c JOIN before b ON c.track_id = b.track_id AND c.country IS NOT DISTINCT FROM b.country AND c.snapshot_date = b.day
WHERE c.daily_movement <> b.previous_rank - c.daily_rank
"""

_MISSING = {f.name: f"({f.name} IS NULL OR {trim_sql(f.name)} IN ('', 'nan'))" if f.dataType.typeName() == "string"
            else f"({f.name} IS NULL OR NOT isfinite({f.name}))" if f.dataType.typeName() == "double" else f"({f.name} IS NULL)"
            for f in CHART_SCHEMA.fields}

CHART_ENTRY_VALIDATION_SQL = f"""
SELECT row_id, 'missing' AS rule FROM chart_entries WHERE {" OR ".join(test for name, test in _MISSING.items() if name != "country")}
UNION ALL SELECT row_id, 'rank_range' FROM chart_entries WHERE daily_rank NOT BETWEEN 1 AND 50
UNION ALL SELECT row_id, 'popularity_range' FROM chart_entries WHERE popularity NOT BETWEEN 0 AND 100
UNION ALL SELECT row_id, 'feature_range' FROM chart_entries WHERE {" OR ".join(f"(isfinite({c}) AND {c} NOT BETWEEN 0 AND 1)" for c in SHARES)}
UNION ALL SELECT row_id, 'unknown_market' FROM chart_entries WHERE country NOT IN (SELECT code FROM country_names WHERE code IS NOT NULL)
UNION ALL SELECT row_id, 'release_date' FROM chart_entries WHERE NOT {_MISSING["album_release_date"]} AND {rel_sql()} IS NULL
"""
