"""Made-up rows for cases that ordinary chart data rarely holds, with answers worked out by hand."""

import shutil
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from chartlens.operators.filters import parse_requests
from chartlens.plans import arrivals, genres, quality
from chartlens.sources.tables import CHART_SCHEMA, chart_entries


def test_request_values_with_line_breaks_are_rejected(spark):
    table = spark.createDataFrame([(1, "country=us%0A&popMin=50%0A"), (2, "country=us&popMin=50")], "request_id long, query string")
    got = {r.request_id: (r.countries, r.pop_min) for r in parse_requests(table).collect()}
    assert got == {1: (None, None), 2: (["US"], 50)}


def test_incremental_jobs_read_folder_tables_and_resume(spark, odd, tmp_path):
    chart = chart_entries(spark, odd)
    chart.repartition(3).write.parquet(str(tmp_path / "chart_entries.parquet"))
    for _ in range(2):  # the second default call finds its earlier progress
        assert arrivals.incremental_chart_load(spark, str(tmp_path)).count() == chart.count()
        counts = arrivals.incremental_period_counts(spark, str(tmp_path))
        assert counts.where("grain = 'year'").agg(F.sum("rows")).first()[0] == chart.count()
    extra = tmp_path / "more"
    chart.limit(5).coalesce(1).write.parquet(str(extra))
    shutil.copy(next(extra.glob("part-*.parquet")), tmp_path / "chart_entries.parquet" / "late.parquet")
    assert arrivals.incremental_chart_load(spark, str(tmp_path)).count() == chart.count() + 5


def entries(spark, rows):
    fields = {f.name: None for f in CHART_SCHEMA.fields}
    return spark.createDataFrame([tuple((fields | row).values()) for row in rows], CHART_SCHEMA)


def test_feed_quality_and_genres(spark, tmp_path):
    base = dict(track_id="t", country=None, snapshot_date=date(2024, 5, 2), daily_rank=3, daily_movement=4, energy=float("nan"))
    when = lambda hour: datetime(2024, 5, 3, hour)
    rows = [base | dict(row_id=1, source_file="a", loaded_at=when(2)), base | dict(row_id=2, source_file="b", loaded_at=when(1)),
            base | dict(row_id=3, source_file="a", loaded_at=when(3), name="other"),
            base | dict(row_id=4, source_file="b", loaded_at=when(1), snapshot_date=date(2024, 5, 1), daily_rank=9, daily_movement=0),
            base | dict(row_id=5, source_file="b", loaded_at=when(2), snapshot_date=date(2024, 5, 1), daily_rank=8, daily_movement=0)]
    entries(spark, rows).write.parquet(str(tmp_path / "chart_entries.parquet"))
    got = {r.source_file: (r.rows, r.redelivered, r.percent) for r in quality.redelivered_rows(spark, str(tmp_path)).collect()}
    assert got == {"a": (2, 1, 50.0), "b": (3, 0, 0.0)}
    moved = {r.row_id: (r.previous_rank, r.expected_movement) for r in quality.rank_movement_check(spark, str(tmp_path)).collect()}
    assert moved == {1: (8, 5), 2: (8, 5), 3: (8, 5)}
    tags = [(1, "t", " Pop "), (2, "t", "pop"), (3, "t", "nan"), (4, "t", None), (5, "t", "Rock"), (6, "u", "jazz")]
    spark.createDataFrame(tags, "tag_id long, track_id string, genre string").write.parquet(str(tmp_path / "track_genres.parquet"))
    assert [tuple(r) for r in genres.top_genres(spark, str(tmp_path)).collect()] == [(1, "pop", 5, 50.0), (2, "rock", 5, 50.0)]


def test_top_genres_match_a_plain_count(spark, odd):
    tags = {(r.track_id, r.genre.strip().lower()) for r in spark.read.parquet(f"{odd}/track_genres.parquet").collect() if r.genre}
    rows = Counter(r.track_id for r in chart_entries(spark, odd).select("track_id").collect())
    count = Counter()
    for track, genre in tags:
        if genre not in ("", "nan"):
            count[genre] += rows[track]
    want = sorted((item for item in count.items() if item[1]), key=lambda x: (-x[1], x[0].encode()))[:10]
    assert [(r.genre, r.rows) for r in genres.top_genres(spark, odd).collect()] == want
