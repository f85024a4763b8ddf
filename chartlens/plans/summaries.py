"""The analyses' summaries as JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlens.plans import artists, calendar, flag_tests, markets, profile
from chartlens.session import job_path
from chartlens.sources.documents import as_document, document_values, read_documents, save_documents

#: Summaries by name, with the column that orders those of several rows.
SUMMARIES = {
    "temporal_summary": (calendar.temporal_summary, None), "market_summary": (markets.market_summary, None),
    "artist_diversity": (artists.artist_diversity, None), "correlation_summary": (profile.correlation_summary, None),
    "explicit_rank_stats": (flag_tests.explicit_rank_stats, "is_explicit"),
    "strongest_correlations": (profile.strongest_correlations, "rank"), "missing_profile": (profile.missing_profile, "column_name"),
}


def summary_documents(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Save each summary as a JSON document and list every value of the saved documents."""
    folder = folder or job_path(spark, "summaries", tables_dir)
    save_documents({name: as_document(job(spark, tables_dir), order) for name, (job, order) in SUMMARIES.items()}, folder)
    return document_values(read_documents(spark, folder))
