"""Similar songs against distances between all pairs."""

import numpy as np

from chartlens.operators.neighbours import nearest_rows
from chartlens.plans.clusters import SOUND, similar_songs, similar_tracks, track_points


def brute_force(points, features, n):
    """(track, rank, similar track, distance) from the full distance matrix of a pandas table."""
    points = points.sort_values("track_id")
    ids, x = points.track_id.to_numpy(), points[features].to_numpy()
    expected = []
    for i, track in enumerate(ids):
        apart = np.sqrt(((x - x[i]) ** 2).sum(axis=1)).round(9)
        order = [j for j in np.argsort(apart, kind="stable") if j != i][:n]
        expected += [(track, rank + 1, ids[j], apart[j]) for rank, j in enumerate(order)]
    return expected


def found(songs):
    return sorted((r.track_id, r["rank"], r.similar_track_id, r.distance) for r in songs.collect())


def test_songs_of_the_chart_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    points = track_points(spark, folder).toPandas()
    got, expected = found(similar_songs(spark, folder)), brute_force(points, SOUND, 10)
    assert len(got) == len(expected) > 0
    assert np.allclose([g[3] for g in got], [e[3] for e in expected], atol=2e-9)
    assert np.mean([g[:3] == e[:3] for g, e in zip(got, expected)]) > 0.999  # the last bits of two runs' means differ


def test_many_tracks_of_one_sound_and_ties_on_a_grid(spark):
    """Made-up tracks: a third share one sound, the others lie on a grid, where many distances tie."""
    rng = np.random.default_rng(5)
    rows = [(f"hit{i:04}", 1.0, 1.0) for i in range(400)] + [(f"t{i:04}", *map(float, rng.integers(0, 40, 2))) for i in range(800)]
    points = spark.createDataFrame(rows, "track_id string, a double, b double")
    assert found(similar_tracks(points, ["a", "b"], 10)) == brute_force(points.toPandas(), ["a", "b"], 10)


def test_few_tracks_and_none(spark):
    """A lone track has no similar ones; two have each other."""
    points = spark.createDataFrame([("x", 0.0), ("y", 3.0)], "track_id string, a double")
    assert found(similar_tracks(points, ["a"], 10)) == [("x", 1, "y", 3.0), ("y", 1, "x", 3.0)]
    assert found(similar_tracks(points.limit(1), ["a"], 10)) == []
    assert found(similar_tracks(points.limit(0), ["a"], 10)) == []


def test_small_cells_lose_no_neighbour(spark):
    """With cells of 20 rows nearly every search crosses borders."""
    x = np.random.default_rng(8).normal(size=(1500, 3)) * [1, 5, 0.1]
    rows = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(x)], "id long, a double, b double, c double")
    got = {(r.id, r.found) for r in nearest_rows(rows, "id", ["a", "b", "c"], 6, cell_rows=20).collect()}
    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    assert got == {(i, int(j)) for i in range(len(x)) for j in np.argsort(apart[i])[:6]}
