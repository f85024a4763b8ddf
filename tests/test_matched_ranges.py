"""Totals read by ranges of popularity and release date, against every row matched with every request."""

import numpy as np
import pytest

from chartlens.operators import filters as flt
from chartlens.operators import matched

FEATS = ["energy", "valence", "liveness"]
QUERIES = ["", "trend=declining", "trend=growing&country=AA", "trend=steady&popMin=40", "country=AA&country=BB&popMax=60", "popMin=0&popMax=100",
           "releaseStart=2021-06-01", "trend=declining&releaseStart=2021-01-01&popMin=10", "releaseStart=2020-01-01&releaseEnd=2022-06-30&popMin=25"]


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up rows: tracks change their release date and popularity, and any value may be missing."""
    rng = np.random.default_rng(3)
    dates = ["2019-05-01", "2021-07-09", "2021-12-31", "2022-01-01", "2024-02-29", None]
    rows = [(f"t{rng.integers(12)}", [None, "AA", "BB", "CC"][rng.integers(4)], None if rng.random() < 0.1 else int(rng.integers(-3, 105)),
             dates[rng.integers(6)], *[None if rng.random() < 0.2 else float(rng.random()) for _ in FEATS]) for _ in range(400)]
    chart = spark.createDataFrame(rows, "track_id string, country string, popularity long, album_release_date string, " + ", ".join(f"{c} double" for c in FEATS))
    parsed = flt.parse_requests(spark.createDataFrame(list(enumerate(QUERIES)), "request_id long, query string"))
    rows = flt.matching_rows(chart, parsed, ["track_id", "country", *FEATS]).toPandas()
    return chart, parsed, rows


def test_tracks_count_once_whatever_their_dates_and_popularity(tables):
    chart, parsed, rows = tables
    want = rows[rows.country.notna()].groupby(["request_id", "country"]).track_id.nunique().to_dict()
    got = {(r.request_id, r.country): r.tracks for r in matched.matched_tracks(chart, parsed).collect()}
    assert got == want and len(want) > 20


def test_moments_add_up_over_rows_with_the_same_gaps(tables):
    chart, parsed, rows = tables
    totals, shifts = matched.matched_moments(chart, matched.asked_ranges(parsed), FEATS)
    got = totals.toPandas().set_index(["request_id", "present"])
    present = sum(rows[c].notna() * (1 << i) for i, c in enumerate(FEATS))
    groups = rows.groupby([rows.request_id, present])
    assert len(got) == len(groups)
    for key, part in groups:
        assert got.loc[key, "n"] == len(part)
        for i, c in enumerate(FEATS):
            if key[1] >> i & 1:
                assert got.loc[key, f"{c}_s2"] == pytest.approx(((part[c] - shifts[c]) ** 2).sum())
                assert (got.loc[key, f"{c}_min"], got.loc[key, f"{c}_max"]) == (part[c].min(), part[c].max())
        if key[1] == 7:
            off = [part[c] - shifts[c] for c in FEATS]
            assert got.loc[key, "energy_x_liveness"] == pytest.approx((off[0] * off[2]).sum())
