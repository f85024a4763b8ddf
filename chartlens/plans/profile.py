"""Profiling jobs: table shape, missing values, numeric summaries, histograms, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.functions.columns import clean_text
from chartlens.operators import profile as prof
from chartlens.operators.correlation import (correlation_matrix, correlation_pairs, correlation_summary as corr_summary,
                                             strongest_pairs)
from chartlens.operators.ranking import top_k
from chartlens.plans.histsql import equal_width_bins_sql
from chartlens.plans.sqlparts import clean_text_sql, finite_sql
from chartlens.sources.tables import chart_entries

#: Audio columns of the correlation analysis, in analysis order.
AUDIO13 = ["danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness",
           "liveness", "valence", "tempo", "duration_ms", "key", "mode", "time_signature"]
#: Columns given 30-bin histograms: the audio measures plus the rank measure and popularity.
HISTOGRAM_COLUMNS = ["danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness",
                     "liveness", "valence", "tempo", "duration_ms", "daily_rank", "popularity"]


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns by type family, first chart day, distinct markets and artist credits."""
    chart = chart_entries(spark, tables_dir)
    census = prof.type_census(chart)
    return chart.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(chart.columns)).cast("int").alias("columns"),
        F.lit(census["integer"]).cast("int").alias("integer_columns"),
        F.lit(census["float"]).cast("int").alias("float_columns"),
        F.lit(census["text"]).cast("int").alias("text_columns"),
        F.lit(census["other"]).cast("int").alias("other_columns"),
        F.min("snapshot_date").alias("first_day"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct(clean_text(F.col("artists"))).alias("artist_credits"))


TABLE_OVERVIEW_SQL = f"""
SELECT count(*)::BIGINT AS rows, 28 AS columns, 9 AS integer_columns, 9 AS float_columns, 7 AS text_columns,
       3 AS other_columns, min(snapshot_date) AS first_day, count(DISTINCT country)::BIGINT AS countries,
       count(DISTINCT {clean_text_sql('artists')})::BIGINT AS artist_credits
FROM chart_entries
"""


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in a float column) per column, ranked."""
    return prof.missing_profile(chart_entries(spark, tables_dir))


def top_missing_columns(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k columns with the most missing values."""
    m = prof.missing_profile(chart_entries(spark, tables_dir))
    return m.where(F.col("rank") <= k).select("rank", "column_name", "missing", "percent").orderBy("rank")


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of every numeric column except the row id."""
    chart = chart_entries(spark, tables_dir)
    return prof.describe_numeric(chart, prof.numeric_columns(chart, exclude=("row_id",)))


def feature_histograms(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histograms of the audio measures, rank and popularity, every bin present."""
    chart = chart_entries(spark, tables_dir)
    long = (chart.select(*[prof.usable(chart, c).cast("double").alias(c) for c in HISTOGRAM_COLUMNS])
                 .unpivot([], HISTOGRAM_COLUMNS, "column_name", "value"))
    return prof.equal_width_histogram(long, "value", bins, by=["column_name"])


def explicit_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How chart rows split between explicit and clean tracks."""
    return prof.value_shares(chart_entries(spark, tables_dir), "is_explicit")


EXPLICIT_SHARE_SQL = """
SELECT is_explicit, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM chart_entries GROUP BY is_explicit
"""


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct artist credits, tracks and markets; genres is 0 (there is no genre column)."""
    chart = chart_entries(spark, tables_dir)
    genres = (F.count_distinct("genre") if "genre" in chart.columns else F.lit(0)).cast("bigint")
    return chart.agg(F.count_distinct(clean_text(F.col("artists"))).alias("artist_credits"),
                     F.count_distinct("track_id").alias("tracks"),
                     F.count_distinct("country").alias("countries"), genres.alias("genres"))


DISTINCT_COUNTS_SQL = f"""
SELECT count(DISTINCT {clean_text_sql('artists')})::BIGINT AS artist_credits, count(DISTINCT track_id)::BIGINT AS tracks,
       count(DISTINCT country)::BIGINT AS countries, 0::BIGINT AS genres FROM chart_entries
"""


def top_feature_values(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent exact values of popularity, energy, danceability and valence."""
    return prof.top_values(chart_entries(spark, tables_dir), ["popularity", "energy", "danceability", "valence"], k)


TOP_FEATURE_VALUES_SQL = " UNION ALL ".join(f"""
SELECT * FROM (SELECT '{c}' AS column_name, CAST(row_number() OVER (ORDER BY count(*) DESC, v) AS INTEGER) AS rank,
  v AS value, count(*) AS rows FROM (SELECT CAST({finite_sql(c) if c != 'popularity' else c} AS DOUBLE) AS v FROM chart_entries)
  WHERE v IS NOT NULL GROUP BY v) WHERE rank <= 20""" for c in ["popularity", "energy", "danceability", "valence"])


def top_track_titles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent (trimmed) track titles."""
    chart = chart_entries(spark, tables_dir)
    counts = (chart.select(clean_text(F.col("name")).alias("title")).where(F.col("title").isNotNull())
                   .groupBy("title").agg(F.count(F.lit(1)).alias("rows")))
    return top_k(counts, "rows", "title", k).select("rank", "title", "rows")


TOP_TRACK_TITLES_SQL = f"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, title) AS INTEGER) AS rank, title, count(*) AS rows
FROM (SELECT {clean_text_sql('name')} AS title FROM chart_entries) WHERE title IS NOT NULL GROUP BY title) WHERE rank <= 10
"""


def approx_feature_quartiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles and quartiles of every float column (rank error at most 1/accuracy)."""
    chart = chart_entries(spark, tables_dir)
    cols = [f.name for f in chart.schema.fields if f.dataType.typeName() == "double"]
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    wide = chart.agg(*[F.percentile_approx(prof.usable(chart, c), probs, accuracy).alias(c) for c in cols])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(q).alias("q"), F.col(c)[i].alias("value"))
            for c in cols for i, q in enumerate(probs)]
    return wide.select(F.inline(F.array(*rows)))


def audio_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of the thirteen audio columns, diagonal included."""
    return correlation_matrix(chart_entries(spark, tables_dir), AUDIO13)


def _audio_corr_sql() -> str:
    parts = []
    for a in AUDIO13:
        for b in AUDIO13:
            x, y = finite_sql(f"CAST({a} AS DOUBLE)"), finite_sql(f"CAST({b} AS DOUBLE)")
            parts.append(f"SELECT '{a}' AS feature1, '{b}' AS feature2, "
                         f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                         f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS r FROM chart_entries")
    return " UNION ALL ".join(parts)


AUDIO_CORRELATION_MATRIX_SQL = _audio_corr_sql()


def strongest_correlations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most strongly correlated pairs of audio columns with |r| above 0.3."""
    pairs = correlation_pairs(chart_entries(spark, tables_dir), AUDIO13)
    return strongest_pairs(pairs, AUDIO13, 0.3, k).select("rank", "feature1", "feature2", "r")


def correlation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, maximum and minimum signed r over the audio column pairs."""
    return corr_summary(correlation_pairs(chart_entries(spark, tables_dir), AUDIO13))


def _schema_columns():
    from chartlens.sources.tables import CHART_SCHEMA
    return [(f.name, f.dataType.typeName()) for f in CHART_SCHEMA.fields]


def _usable_sql(name: str, kind: str) -> str:
    return finite_sql(f"CAST({name} AS DOUBLE)") if kind == "double" else f"CAST({name} AS DOUBLE)"


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
    FROM (SELECT {_usable_sql(c, k)} AS v FROM chart_entries)"""
    for c, k in _schema_columns() if k in ("long", "integer", "double") and c != "row_id")

_MISSING = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if k == "double" else "") + ")::BIGINT AS missing, count(*) AS n FROM chart_entries"
    for c, k in _schema_columns())

MISSING_PROFILE_SQL = f"""
WITH m AS ({_MISSING})
SELECT column_name, missing, CASE WHEN n > 0 THEN 100.0 * missing / n ELSE 0.0 END AS percent,
       CAST(row_number() OVER (ORDER BY missing DESC, column_name) AS INTEGER) AS rank,
       CAST(count(*) FILTER (WHERE missing > 0) OVER () AS INTEGER) AS any_missing
FROM m
"""

TOP_MISSING_COLUMNS_SQL = f"""
SELECT rank, column_name, missing, percent FROM ({MISSING_PROFILE_SQL}) WHERE rank <= 10
"""


def _pairs_sql() -> str:
    parts = []
    for i, a in enumerate(AUDIO13):
        for j, b in enumerate(AUDIO13):
            if i < j:
                x, y = finite_sql(f"CAST({a} AS DOUBLE)"), finite_sql(f"CAST({b} AS DOUBLE)")
                parts.append(f"SELECT {i} AS i, {j} AS j, '{a}' AS feature1, '{b}' AS feature2, "
                             f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                             f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS r "
                             f"FROM chart_entries")
    return " UNION ALL ".join(parts)


STRONGEST_CORRELATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, i, j) AS INTEGER) AS rank, feature1, feature2, r
FROM ({_pairs_sql()}) WHERE r IS NOT NULL AND abs(r) > 0.3 ORDER BY abs(r) DESC, i, j LIMIT 10
"""

CORRELATION_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS INTEGER) AS pairs, avg(r) AS mean_r, max(r) AS max_r, min(r) AS min_r
FROM ({_pairs_sql()}) WHERE r IS NOT NULL
"""


FEATURE_HISTOGRAMS_SQL = equal_width_bins_sql(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_usable_sql(c, k)} AS v FROM chart_entries"
    for c, k in _schema_columns() if c in HISTOGRAM_COLUMNS), 30, "rows", key="column_name")
