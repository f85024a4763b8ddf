"""Dashboard jobs: filter form options, headline numbers, trends, per-request answers.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame over the chart tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.functions.columns import (finite, is_declining, is_growing, is_steady, release_date,
                                         round_half_even, true_)
from chartlens.operators import filters as flt
from chartlens.operators.correlation import correlation_network
from chartlens.operators.lookup import with_country_name
from chartlens.operators.ordered import forward_fill, stride_sample as stride
from chartlens.operators.profile import feature_stats
from chartlens.operators.quantiles import exact_median
from chartlens.operators.ranking import distinct_by, top_k
from chartlens.plans.sqlparts import finite_sql, rel_sql, round_sql
from chartlens.sources.tables import chart_entries, country_names, filter_requests

#: The seven audio features shown on the dashboard, in display order.
AUDIO7 = ["danceability", "energy", "valence", "acousticness", "speechiness", "instrumentalness", "liveness"]
REL = rel_sql()


def growing_tracks_by_country(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Markets charting the most distinct growing tracks (popular, recently released)."""
    chart = chart_entries(spark, tables_dir)
    # a WHERE drops rows whose test is NULL; the plain predicate lets popularity reach the scan
    growing = chart.where(is_growing(F.col("popularity"), release_date()))
    counts = distinct_by(growing, "country", "track_id", "tracks")
    top = top_k(counts, "tracks", "country", k)
    named = with_country_name(top, country_names(spark, tables_dir))
    return named.select("rank", "country", "country_name", "tracks").orderBy("rank")


GROWING_TRACKS_BY_COUNTRY_SQL = f"""
WITH g AS (
  SELECT country, count(DISTINCT track_id) AS tracks FROM chart_entries
  WHERE popularity > 70 AND {REL} >= DATE '2023-01-01' AND country IS NOT NULL GROUP BY country),
r AS (SELECT row_number() OVER (ORDER BY tracks DESC, country) AS rank, country, tracks FROM g)
SELECT CAST(rank AS INTEGER) AS rank, r.country, coalesce(n.country_name, r.country) AS country_name, tracks
FROM r LEFT JOIN country_names n ON n.code = r.country WHERE rank <= 10 ORDER BY rank
"""


def trend_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in each dashboard trend (trends overlap; a NULL test fails)."""
    chart = chart_entries(spark, tables_dir).select("popularity", release_date().alias("rel"))
    agg = chart.agg(
        F.count_if(true_(is_growing(F.col("popularity"), F.col("rel")))).alias("growing"),
        F.count_if(true_(is_steady(F.col("popularity")))).alias("steady"),
        F.count_if(true_(is_declining(F.col("popularity"), F.col("rel")))).alias("declining"))
    return agg.unpivot([], ["growing", "steady", "declining"], "trend", "rows")


TREND_ROW_COUNTS_SQL = f"""
SELECT 'growing' AS trend, count(*) FILTER (WHERE popularity > 70 AND {REL} >= DATE '2023-01-01') AS rows FROM chart_entries
UNION ALL SELECT 'steady', count(*) FILTER (WHERE popularity BETWEEN 30 AND 70) FROM chart_entries
UNION ALL SELECT 'declining', count(*) FILTER (WHERE popularity < 30 OR {REL} < DATE '2022-01-01') FROM chart_entries
"""


def country_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct market codes in the charts with display names, for the filter form."""
    codes = chart_entries(spark, tables_dir).where(F.col("country").isNotNull()).select("country").distinct()
    return with_country_name(codes, country_names(spark, tables_dir)).orderBy("country")


COUNTRY_OPTIONS_SQL = """
SELECT c.country, coalesce(n.country_name, c.country) AS country_name
FROM (SELECT DISTINCT country FROM chart_entries WHERE country IS NOT NULL) c
LEFT JOIN country_names n ON n.code = c.country ORDER BY c.country
"""


def filter_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity and release-date ranges for the filter controls, with fixed defaults."""
    chart = chart_entries(spark, tables_dir)
    rel = release_date()
    return chart.agg(
        F.coalesce(F.min("popularity"), F.lit(0)).cast("bigint").alias("pop_min"),
        F.coalesce(F.max("popularity"), F.lit(100)).cast("bigint").alias("pop_max"),
        F.coalesce(F.min(rel), F.lit("2020-01-01").cast("date")).alias("release_min"),
        F.coalesce(F.max(rel), F.lit("2024-12-31").cast("date")).alias("release_max"))


FILTER_BOUNDS_SQL = f"""
SELECT coalesce(min(popularity), 0)::BIGINT AS pop_min, coalesce(max(popularity), 100)::BIGINT AS pop_max,
       coalesce(min({REL}), DATE '2020-01-01') AS release_min, coalesce(max({REL}), DATE '2024-12-31') AS release_max
FROM chart_entries
"""


def kpis(chart: DataFrame) -> DataFrame:
    """Headline numbers of a chart frame; zeros (and NULL last day) when it is empty."""
    return chart.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("country").alias("countries_covered"),
        F.coalesce(round_half_even(F.avg(finite(F.col("energy"))), 3), F.lit(0.0)).alias("avg_energy"),
        F.coalesce(round_half_even(F.avg(finite(F.col("danceability"))), 3), F.lit(0.0)).alias("avg_danceability"),
        F.max("snapshot_date").alias("last_snapshot"))


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing page's headline numbers over the whole chart table."""
    return kpis(chart_entries(spark, tables_dir))


HEADLINE_KPIS_SQL = f"""
SELECT count(*)::BIGINT AS total_rows, count(DISTINCT country)::BIGINT AS countries_covered,
       coalesce({round_sql(f"avg({finite_sql('energy')})", 3)}, 0.0) AS avg_energy,
       coalesce({round_sql(f"avg({finite_sql('danceability')})", 3)}, 0.0) AS avg_danceability,
       max(snapshot_date) AS last_snapshot
FROM chart_entries
"""


def release_months(chart: DataFrame, n: int = 24) -> DataFrame:
    rel = release_date()
    counts = (chart.select(F.date_format(rel, "yyyy-MM").alias("release_month"))
                   .where(F.col("release_month").isNotNull())
                   .groupBy("release_month").agg(F.count(F.lit(1)).alias("rows")))
    return counts.orderBy(F.desc("release_month")).limit(n).orderBy("release_month")


def recent_release_months(spark: SparkSession, tables_dir: str, n: int = 24) -> DataFrame:
    """Chart rows per album release month, for the latest months that have rows."""
    return release_months(chart_entries(spark, tables_dir), n)


RECENT_RELEASE_MONTHS_SQL = f"""
SELECT * FROM (
  SELECT strftime({REL}, '%Y-%m') AS release_month, count(*) AS rows FROM chart_entries
  WHERE {REL} IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 24) ORDER BY release_month
"""


def audio_feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample std, min and max of the seven dashboard audio features."""
    return feature_stats(chart_entries(spark, tables_dir), AUDIO7)


AUDIO_FEATURE_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, {round_sql(f"avg({finite_sql(c)})", 3)} AS mean,
    {round_sql(f"coalesce(stddev_samp({finite_sql(c)}), 0.0)", 3)} AS std,
    {round_sql(f"min({finite_sql(c)})", 3)} AS min, {round_sql(f"max({finite_sql(c)})", 3)} AS max
    FROM chart_entries HAVING count({finite_sql(c)}) > 0""" for c in AUDIO7)


def flag_comparison(chart: DataFrame, flag: str = "is_explicit", measure: str = "popularity") -> DataFrame:
    """Explicit against clean rows on a measure: count, share, mean and median (1 decimal)."""
    kept = chart.where(F.col(measure).isNotNull() & F.col(flag).isNotNull())
    m = F.col(measure).cast("double")
    vals = kept.select(flag, m.alias("_v"))
    g = (vals.groupBy(flag).agg(F.count(F.lit(1)).alias("rows"), F.avg("_v").alias("mean"))
             .join(exact_median(vals, "_v", [flag]), flag))
    groups = kept.sparkSession.createDataFrame([("explicit", True), ("clean", False)], f"group string, {flag} boolean")
    total = kept.agg(F.count(F.lit(1))).scalar()
    return (groups.join(g, flag, "left")
                  .select("group", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                          F.coalesce(round_half_even(100.0 * F.col("rows") / total, 1), F.lit(0.0)).alias("share"),
                          F.coalesce(round_half_even(F.col("mean"), 1), F.lit(0.0)).alias("mean"),
                          F.coalesce(round_half_even(F.col("median"), 1), F.lit(0.0)).alias("median")))


def explicit_popularity_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity of explicit against clean chart rows."""
    return flag_comparison(chart_entries(spark, tables_dir))


EXPLICIT_POPULARITY_COMPARISON_SQL = f"""
WITH k AS (SELECT is_explicit, popularity FROM chart_entries WHERE popularity IS NOT NULL AND is_explicit IS NOT NULL),
g AS (SELECT is_explicit, count(*) AS rows, avg(popularity) AS mean, median(popularity) AS median FROM k GROUP BY 1),
t AS (SELECT count(*) AS total FROM k)
SELECT grp AS "group", coalesce(rows, 0)::BIGINT AS rows,
       coalesce({round_sql('100.0 * rows / total', 1)}, 0.0) AS share,
       coalesce({round_sql('mean', 1)}, 0.0) AS mean, coalesce({round_sql('median', 1)}, 0.0) AS median
FROM (VALUES ('explicit', true), ('clean', false)) v(grp, flag) LEFT JOIN g ON g.is_explicit = v.flag, t
"""


def audio_correlation_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongest correlations among the seven audio features, labelled strong or moderate."""
    return correlation_network(chart_entries(spark, tables_dir), AUDIO7)


def release_date_forward_fill(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Every chart row's release date, the last known one carried forward in row_id order."""
    chart = chart_entries(spark, tables_dir).select("row_id", release_date().alias("parsed"))
    return forward_fill(chart, "parsed", "row_id", "release_date", buckets)


RELEASE_DATE_FORWARD_FILL_SQL = f"""
SELECT row_id, parsed, last_value(parsed IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS release_date
FROM (SELECT row_id, {REL} AS parsed FROM chart_entries)
"""


def stride_sample(spark: SparkSession, tables_dir: str, step: int = 200, buckets: int | None = None) -> DataFrame:
    """Every ``step``-th chart row in row_id order: the dashboard's thinned view."""
    chart = chart_entries(spark, tables_dir).select(
        "row_id", "track_id", "country", "snapshot_date", "popularity", "daily_rank")
    return stride(chart, "row_id", step, buckets).select(
        "pos", "row_id", "track_id", "country", "snapshot_date", "popularity", "daily_rank")


STRIDE_SAMPLE_SQL = """
SELECT pos, row_id, track_id, country, snapshot_date, popularity, daily_rank FROM (
  SELECT row_number() OVER (ORDER BY row_id) - 1 AS pos, * FROM chart_entries) WHERE pos % 200 = 0
"""


def filter_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dashboard request's filters, parsed and validated."""
    return flt.parse_requests(filter_requests(spark, tables_dir))


def filtered_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline numbers over the chart rows each dashboard request matches."""
    parsed = flt.parse_requests(filter_requests(spark, tables_dir))
    return flt.filtered_kpis(chart_entries(spark, tables_dir), parsed)


def filtered_preview(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """First ``n`` matching chart rows per dashboard request, with its full match count."""
    parsed = flt.parse_requests(filter_requests(spark, tables_dir))
    return flt.filtered_preview(chart_entries(spark, tables_dir), parsed, n)


def _network_sql() -> str:
    parts = []
    for i, a in enumerate(AUDIO7):
        for j, b in enumerate(AUDIO7):
            if i < j:
                x, y = finite_sql(a), finite_sql(b)
                parts.append(f"SELECT '{a}' AS feature1, '{b}' AS feature2, "
                             f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                             f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS r "
                             f"FROM chart_entries")
    return f"""
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, feature1, feature2) AS INTEGER) AS rank, feature1, feature2,
       {round_sql('r', 3)} AS correlation, CASE WHEN abs(r) >= 0.6 THEN 'strong' ELSE 'moderate' END AS strength
FROM ({" UNION ALL ".join(parts)}) WHERE r IS NOT NULL AND abs(r) >= 0.3
ORDER BY abs(r) DESC, feature1, feature2 LIMIT 15
"""


AUDIO_CORRELATION_NETWORK_SQL = _network_sql()
