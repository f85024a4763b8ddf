"""Market segments: known groups, and the laws of k-means on the chart table."""

import numpy as np

from chartlens.plans.genres import country_genre_preferences
from chartlens.plans.tastes import market_segments


def write_tables(spark, folder, markets):
    """Made-up charts: each market charts the tracks of its genres, named like them, so many times."""
    rows = [(genre, country) for country, counts in markets.items() for genre, n in counts.items() for _ in range(n)]
    spark.createDataFrame(rows, "track_id string, country string").write.parquet(f"{folder}/chart_entries.parquet")
    spark.createDataFrame([(g, g) for g in {g for g, _ in rows}], "track_id string, genre string").write.parquet(f"{folder}/track_genres.parquet")


def test_few_tastes_are_segments_of_their_own(spark, tmp_path):
    write_tables(spark, tmp_path, {"US": {"pop": 2, "rap": 2}, "GB": {"rap": 1, "pop": 1}, "BR": {"samba": 3}, "PT": {"samba": 1, "pop": 1}})
    got = {r.country: r for r in market_segments(spark, str(tmp_path)).collect()}
    assert got["US"].segment == got["GB"].segment and len({r.segment for r in got.values()}) == 3
    assert all(r.distance < 1e-9 for r in got.values())
    assert (got["US"].leading_genre, got["BR"].leading_genre, got["PT"].leading_genre) == ("rap", "samba", "pop")  # PT's genres tie


def test_segments_of_the_chart_table(spark, sf001):
    got = market_segments(spark, sf001).toPandas().set_index("country")
    tastes = country_genre_preferences(spark, sf001).toPandas().pivot(index="country", columns="genre", values="percent").loc[got.index]
    means = tastes.groupby(got.segment).mean()
    distances = np.linalg.norm(tastes.to_numpy()[:, None] - means.to_numpy()[None], axis=2)
    own = distances[np.arange(len(got)), means.index.get_indexer(got.segment)]
    assert len(means) == 5 and np.allclose(own, got.distance) and (own <= distances.min(axis=1) + 1e-6).all()
    leads = (means - tastes.mean()).idxmax(axis=1)
    assert (leads.loc[got.segment].to_numpy() == got.leading_genre).all()
    again = market_segments(spark, sf001).toPandas().set_index("country").loc[got.index]
    assert (again.segment == got.segment).all()
