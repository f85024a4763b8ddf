"""Centrality, song clusters, feed reconciliation, saved results and current charts against plain versions.

Small chart tables and feed lines are made up for the tests.
"""

import datetime as dt
import os

import numpy as np
import pytest

from chartlens.plans import arrivals, clusters, collaborations, quality
from chartlens.sources.tables import CHART_SCHEMA


def entries(spark, rows, path):
    """Write chart rows given as dicts; other columns are null."""
    table = [tuple({"row_id": i, **row}.get(name) for name in CHART_SCHEMA.names) for i, row in enumerate(rows)]
    spark.createDataFrame(table, CHART_SCHEMA).write.parquet(str(path))


def test_centrality_solves_its_equation(spark, odd):
    rows = {r.artist: r for r in collaborations.artist_centrality(spark, odd).collect()}
    place = {artist: i for i, artist in enumerate(rows)}
    shared = np.zeros((len(rows), len(rows)))
    for r in collaborations.artist_collaborations(spark, odd).collect():
        shared[place[r.artist1], place[r.artist2]] = shared[place[r.artist2], place[r.artist1]] = r.tracks
    weight, n = shared.sum(axis=0), len(rows)
    score = np.full(n, 1 / n)
    for _ in range(300):
        score = 0.15 / n + 0.85 * (score[weight == 0].sum() / n + shared @ (score / np.where(weight, weight, 1)))
    assert np.allclose([r.score for r in rows.values()], score, rtol=1e-4)
    assert [r.partners for r in rows.values()] == (shared > 0).sum(axis=0).tolist()


def test_clusters_hold_near_songs(spark, sf001, tmp_path):
    rows = clusters.song_clusters(spark, sf001).toPandas().set_index("track_id").sort_index()
    assert rows.cluster.nunique() == 8 and rows.index.is_unique
    assert rows.equals(clusters.song_clusters(spark, sf001).toPandas().set_index("track_id").sort_index())
    sound = clusters.standardised(clusters.track_rollup(spark.read.parquet(f"{sf001}/chart_entries.parquet")).na.drop(subset=clusters.SOUND),
                                  clusters.SOUND).toPandas().set_index("track_id").loc[rows.index, clusters.SOUND]
    means = sound.groupby(rows.cluster).mean().to_numpy()
    far = np.linalg.norm(sound.to_numpy()[:, None] - means, axis=2)
    own = far[np.arange(len(rows)), rows.cluster]
    assert np.allclose(own, rows.distance) and (far.min(axis=1) < own - 1e-9).mean() <= 0.01
    few = [dict(track_id=f"t{i}", danceability=0.5, energy=i % 3 / 2, loudness=-5.0, valence=0.1, tempo=100.0) for i in range(9)]
    entries(spark, few, tmp_path / "chart_entries.parquet")
    small = clusters.song_clusters(spark, str(tmp_path)).collect()
    assert {(int(r.track_id[1:]) % 3, r.distance) for r in small} == {(0, 0.0), (1, 0.0), (2, 0.0)}
    assert len({(int(r.track_id[1:]) % 3, r.cluster) for r in small}) == 3


def test_reconciliation_counts_every_line_once(spark, tmp_path):
    day = dt.date(2024, 5, 1)
    entries(spark, [dict(track_id="a", snapshot_date=day, daily_rank=1), dict(track_id="a", snapshot_date=day, daily_rank=2),
                    dict(track_id="b", country="US", snapshot_date=day, daily_rank=3)], tmp_path / "chart_entries.parquet")
    head = "feed_track_id,country,snapshot_date,daily_rank"
    files = {"x.csv": [head, "a,,2024-05-01,2", "a,,2024-05-01,2", "a,,2024-05-01,9", "a,US,2024-05-01,1", "b,US,2024-05-01,", "b,US", 'b,"US'],
             "empty.csv": [head], "headless.csv": [None, "a,,2024-05-01,2"], "notes.txt": ["x", "y"]}
    lines = [(name, i, line) for name, part in files.items() for i, line in enumerate(part) if line is not None]
    spark.createDataFrame([(n, *line) for n, line in enumerate(lines)], "line_id long, file_name string, line_no int, line string").write.parquet(
        str(tmp_path / "chart_lines.parquet"))
    found = quality.feed_reconciliation(spark, str(tmp_path), str(tmp_path / "out"))
    assert found.columns == ["file_name", "data_lines", "quarantined", "incomplete", "new_rows", "repeated_rows", "changed_rows"]
    assert sorted(map(tuple, found.collect())) == [("empty.csv", 0, 0, 0, 0, 0, 0), ("headless.csv", 1, 1, 0, 0, 0, 0), ("x.csv", 7, 2, 1, 1, 2, 1)]
    assert spark.read.parquet(str(tmp_path / "out" / "feed_to_load")).count() == 2


def test_current_charts_take_late_corrections(spark, tmp_path):
    day, at = dt.date(2024, 5, 1), lambda hour: dt.datetime(2024, 5, 2, hour)
    tables, out = str(tmp_path), str(tmp_path / "out")
    current = lambda: sorted((r.track_id, r.country or "", r.daily_rank, r.deliveries) for r in arrivals.incremental_current_charts(spark, tables, out).collect())
    entries(spark, [dict(track_id="a", snapshot_date=day, loaded_at=at(5), daily_rank=1),
                    dict(track_id="a", country="US", snapshot_date=day, loaded_at=at(5), daily_rank=2)], tmp_path / "chart_entries.parquet")
    assert current() == [("a", "", 1, 1), ("a", "US", 2, 1)]
    written = sorted(os.listdir(tmp_path / "out" / "current_charts" / "table"))
    assert current() == [("a", "", 1, 1), ("a", "US", 2, 1)]
    assert sorted(os.listdir(tmp_path / "out" / "current_charts" / "table")) == written
    entries(spark, [dict(track_id="a", snapshot_date=day, loaded_at=at(4), daily_rank=7),
                    dict(track_id="a", country="US", snapshot_date=day, loaded_at=at(6), daily_rank=None)], tmp_path / "chart_entries_2.parquet")
    assert current() == [("a", "", 1, 2), ("a", "US", None, 2)]
