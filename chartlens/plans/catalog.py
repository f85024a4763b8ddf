"""The catalogue of saved results: analyses that readers get by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlens.plans import artists, calendar, flag_tests, markets, profile
from chartlens.session import job_path
from chartlens.sources.saved import save_results, saved_tables

#: Results that the catalogue holds, by name.
SAVED = {
    "daily_counts": calendar.daily_counts, "weekly_counts": calendar.weekly_counts,
    "monthly_counts": calendar.monthly_counts, "yearly_counts": calendar.yearly_counts,
    "top_countries": markets.top_countries, "top_artists": artists.top_artists,
    "missing_profile": profile.missing_profile, "explicit_rank_stats": flag_tests.explicit_rank_stats,
    "audio_correlation_matrix": profile.audio_correlation_matrix,
}


def saved_results_catalog(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Save the catalogue's results and list them with their sizes and columns, as read back."""
    folder = folder or job_path(spark, "saved-results", tables_dir)
    save_results(spark, {name: job(spark, tables_dir) for name, job in SAVED.items()}, folder)
    rows = [(name, table.count(), table.columns) for name, table in saved_tables(spark, folder).items() if name in SAVED]
    return spark.createDataFrame(rows, "table_name string, row_count long, column_names array<string>")
