"""Dashboard requests, the CSV feed parser and the fingerprint, against brute-force answers."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from chartlens.operators import filters as flt
from chartlens.plans import dashboard
from chartlens.sources.tables import chart_entries, filter_requests

# request strings made up for the test, covering the validation rules
QUERIES = [
    (1, ""),
    (2, "country=us&country=GB&country=usa&country=1x&country=&country=us"),
    (3, "popMin=-5&popMax=250&popMin=40"),
    (4, "popMin=12.5&popMax=%2B60"),
    (5, "releaseStart=2023-02-30&releaseEnd=2024-06-01&trend=growing"),
    (6, "trend=Growing&unknown=1&popMin=99999999999999999999"),
    (7, "trend=declining&country=de"),
    (8, "trend=steady&releaseStart=2022-01-01&releaseEnd=2023-12-31&popMax=60"),
]


def _requests(spark):
    rows = [(rid, datetime(2024, 1, 1), q) for rid, q in QUERIES]
    return spark.createDataFrame(rows, "request_id bigint, requested_at timestamp_ntz, query string")


def test_parse_requests(spark):
    got = {r.request_id: r for r in flt.parse_requests(_requests(spark)).collect()}
    assert got[1].countries is None and got[1].pop_min is None and got[1].trend is None
    assert got[2].countries == ["US", "GB", "US"]
    assert (got[3].pop_min, got[3].pop_max) == (0, 100)
    assert (got[4].pop_min, got[4].pop_max) == (None, 60)
    assert got[5].release_start is None and got[5].release_end == date(2024, 6, 1) and got[5].trend == "growing"
    assert got[6].trend is None and got[6].pop_min == 100
    assert got[7].countries == ["DE"] and got[7].trend == "declining"


def _brute_kpis(chart: pd.DataFrame, parsed: pd.DataFrame) -> pd.DataFrame:
    rel = pd.to_datetime(chart.album_release_date.where(
        chart.album_release_date.fillna("").str.fullmatch(r"\d{4}-\d{2}-\d{2}")), errors="coerce").dt.date
    pop = chart.popularity
    out = []
    for r in parsed.itertuples():
        m = pd.Series(True, index=chart.index)
        if r.countries is not None:
            m &= chart.country.isin(list(r.countries))
        if not pd.isna(r.pop_min):
            m &= pop >= r.pop_min
        if not pd.isna(r.pop_max):
            m &= pop <= r.pop_max
        if r.release_start is not None and not pd.isna(r.release_start):
            m &= rel.map(lambda d: d is not None and not pd.isna(d) and d >= r.release_start)
        if r.release_end is not None and not pd.isna(r.release_end):
            m &= rel.map(lambda d: d is not None and not pd.isna(d) and d <= r.release_end)
        relok = rel.map(lambda d: d is not None and not pd.isna(d))
        if r.trend == "growing":
            m &= (pop > 70) & relok & rel.map(lambda d: relok_ge(d, date(2023, 1, 1)))
        elif r.trend == "steady":
            m &= pop.between(30, 70)
        elif r.trend == "declining":
            m &= (pop < 30) | rel.map(lambda d: relok_lt(d, date(2022, 1, 1)))
        sub = chart[m.fillna(False).astype(bool)]
        e = sub.energy[np.isfinite(sub.energy)]
        d = sub.danceability[np.isfinite(sub.danceability)]
        out.append((r.request_id, len(sub), sub.country.nunique(),
                    float(np.rint(e.mean() * 1000) / 1000) if len(e) else 0.0,
                    float(np.rint(d.mean() * 1000) / 1000) if len(d) else 0.0))
    return pd.DataFrame(out, columns=["request_id", "matched_rows", "countries", "avg_energy", "avg_danceability"])


def relok_ge(d, bound):
    return d is not None and not pd.isna(d) and d >= bound


def relok_lt(d, bound):
    return d is not None and not pd.isna(d) and d < bound


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_filtered_kpis_and_preview_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    chart = chart_entries(spark, tables)
    for reqs in (filter_requests(spark, tables), _requests(spark)):
        parsed = flt.parse_requests(reqs)
        got = flt.filtered_kpis(chart, parsed).toPandas().sort_values("request_id").reset_index(drop=True)
        want = _brute_kpis(chart.toPandas(), parsed.toPandas()).sort_values("request_id").reset_index(drop=True)
        pd.testing.assert_frame_equal(got, want, check_dtype=False)
        prev = flt.filtered_preview(chart, parsed, n=50, buckets=6).toPandas()
        counts = dict(zip(want.request_id, want.matched_rows))
        for rid, part in prev.groupby("request_id"):
            assert len(part) == min(50, counts[rid]) and (part.matched_rows == counts[rid]).all()
        assert set(prev.request_id) == {rid for rid, c in counts.items() if c > 0}


@pytest.mark.parametrize("buckets", [1, 9])
def test_preview_rows_are_the_first_matches(spark, sf001, buckets):
    chart = chart_entries(spark, sf001)
    parsed = flt.parse_requests(_requests(spark)).where("request_id = 7")
    prev = flt.filtered_preview(chart, parsed, n=20, buckets=buckets).toPandas()
    pdf = chart.toPandas()
    rel = pd.to_datetime(pdf.album_release_date.where(
        pdf.album_release_date.fillna("").str.fullmatch(r"\d{4}-\d{2}-\d{2}")), errors="coerce")
    m = (pdf.country == "DE") & ((pdf.popularity < 30) | (rel < pd.Timestamp("2022-01-01")))
    assert list(prev.sort_values("row_id").row_id) == sorted(pdf[m.fillna(False)].row_id)[:20]


def _lines(spark):
    header = "feed_track_id,name,artists,daily_rank,country,snapshot_date,popularity,is_explicit,album_release_date,energy"
    other = "country,feed_track_id,popularity,energy,snapshot_date"
    # delivered lines made up for the test: quoting, padding and malformed rows
    rows = [
        ("a.csv", header),
        ("a.csv", 'T1,"Song, with comma","A ""quoted"" artist",3,US,2024-05-01,71,True,2023-05-01,0.5'),
        ("a.csv", 'T2,  padded  ,B,4,NA,2024-13-05,n/a,FALSE,2023,nan'),
        ("a.csv", 'T3,Short,C,5'),
        ("a.csv", 'T4,"Unterminated,C,5,US,2024-05-01,50,True,2023-05-01,0.1'),
        ("a.csv", 'T5,,D,6,,2024-05-02, 42 ,true,,1e-1'),
        ("a.csv", 'T5,,D,6,,2024-05-02, 42 ,true,,1e-1'),
        ("B.CSV", other),
        ("B.CSV", 'GB,T9,55,0.25,2024-05-03'),
        ("notes.txt", "not a chart file"),
    ]
    out, n = [], {}
    for i, (f, line) in enumerate(rows):
        out.append((i + 1, f, n.setdefault(f, 0), line))
        n[f] += 1
    return spark.createDataFrame(out, "line_id bigint, file_name string, line_no int, line string")


def test_release_forward_fill_job(spark, odd):
    got = dashboard.release_date_forward_fill(spark, odd, buckets=5).toPandas().sort_values("row_id")
    expect = got.parsed.ffill()
    assert got.release_date.fillna(date(1, 1, 1)).tolist() == expect.fillna(date(1, 1, 1)).tolist()


def test_range_sums_read_the_same_as_a_scan(spark):
    """The cells and ranges are made up for the test."""
    rng = np.random.default_rng(1)
    cells = pd.DataFrame({"_mkey": rng.choice(["a", "b"], 300), "popularity": rng.integers(0, 12, 300), "rel": rng.integers(0, 30, 300), "n": rng.integers(1, 9, 300)})
    cells.loc[::7, "popularity"] = None
    edges = np.sort(rng.integers(-2, 32, (60, 4)).reshape(60, 2, 2), axis=2).reshape(60, 4)
    asked = pd.DataFrame(edges, columns=["pop_from", "pop_to", "rel_from", "rel_to"]).assign(request_id=range(60), _mkey="a")
    table = spark.createDataFrame([(r.market, None if pd.isna(r.popularity) else int(r.popularity), int(r.rel), int(r.n)) for r in cells.rename(columns={"_mkey": "market"}).itertuples()],
                                  "_mkey string, popularity long, day int, n long")
    table = table.selectExpr("_mkey", "popularity", "date_from_unix_date(day) rel", "n")
    got = {r.request_id: r.n for r in flt.range_sums(table, spark.createDataFrame(asked), ["_mkey"], ["n"]).collect()}
    for r in asked.itertuples():
        part = cells[(cells._mkey == "a") & cells.popularity.between(r.pop_from, r.pop_to) & cells.rel.between(r.rel_from, r.rel_to)]
        assert got[r.request_id] == part.n.sum()


def test_an_index_finds_the_first_rows_of_ranges():
    """Made-up rows; wide ranges are read from the front, narrow ones by the index."""
    rng = np.random.default_rng(6)
    pop, day = rng.integers(0, 101, 20_000), rng.integers(0, 3000, 20_000)
    index = flt.RangeIndex(pop, day)
    for ranges in ((0, 100, 0, 3000), (40, 42, 100, 130), (0, 100, 7, 7), (50, 49, 0, 3000), (99, flt.NULL_PLACE, -flt.NULL_PLACE, 2000)):
        low, high, first, last = ranges
        expected = np.flatnonzero((pop >= low) & (pop <= high) & (day >= first) & (day <= last))
        for n in (1, 50, 30_000):
            assert list(index.first(n, *ranges)) == list(expected[:n])
