"""Operators checked on small frames built here, against hand-computed or brute-force answers."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chartlens.functions.columns import clean_text, release_date, round_half_even
from chartlens.operators.ordered import forward_fill, stride_sample, with_positions, with_range_bucket
from chartlens.operators.profile import equal_width_histogram
from chartlens.operators.quantiles import exact_quantiles


def test_text_cleaning_trims_unicode_space_and_reads_nan_as_missing(spark):
    df = spark.createDataFrame([("\t Abc \n",), ("nan",), ("  ",), ("NaN",), (None,), ("a  b",)], "t string")
    got = [r[0] for r in df.select(clean_text(F.col("t"))).collect()]
    assert got == ["Abc", None, "", "NaN", None, "a  b"]


def test_release_date_accepts_only_valid_full_dates(spark):
    df = spark.createDataFrame([("2024-01-05",), ("2024-02-30",), ("2024",), ("2024-06",), (" 2024-01-05",),
                                ("nan",), ("",), (None,), ("2024-13-05",)], "d string")
    got = [r[0] for r in df.select(release_date("d")).collect()]
    assert got == [date(2024, 1, 5)] + [None] * 8


def test_rounding_follows_numpy(spark):
    df = spark.createDataFrame([(0.5015,), (2.5,), (0.125,), (-1.0005,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 3)).collect()]
    assert got == [float(np.rint(v * 1000) / 1000) for v in (0.5015, 2.5, 0.125, -1.0005)]


def _mann_whitney_brute(a, b):
    allv = np.concatenate([a, b])
    order = pd.Series(allv).rank(method="average").to_numpy()
    r1 = order[: len(a)].sum()
    n1, n2 = len(a), len(b)
    u = r1 - n1 * (n1 + 1) / 2
    _, t = np.unique(allv, return_counts=True)
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - (t ** 3 - t).sum() / (n * (n - 1))))
    z = (abs(u - n1 * n2 / 2) - 0.5) / sigma
    return u, z


def test_exact_quantiles_match_numpy_per_group_and_column(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in (("many", 500), ("ties", 40), ("one", 1), ("two", 2)):
        for i in range(n):
            a = float(rng.integers(0, 5)) if g == "ties" else float(rng.normal(size=1)[0])
            b = None if i % 3 == 0 else float(rng.integers(-10**9, 10**9))
            rows.append((g, a, b))
    rows.append(("nulls", None, None))
    df = spark.createDataFrame(rows, "g string, a double, b double").repartition(7)
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r.g, r.column_name): r for r in exact_quantiles(df, ["a", "b"], probs, ["g"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "a", "b"])
    expected = 0
    for (g, c), vals in ((k, v.dropna()) for k, v in pdf.melt("g", var_name="c").groupby(["g", "c"])["value"]):
        if vals.empty:
            assert (g, c) not in got
            continue
        expected += 1
        r = got[(g, c)]
        assert r.n == len(vals)
        for i, p in enumerate(probs):
            assert r[f"q{i}"] == pytest.approx(np.percentile(vals.to_numpy(), 100 * p), rel=1e-12, abs=1e-9)
    assert len(got) == expected


def _ffill_frame(spark):
    # a leading NULL, a NULL run long enough to cover whole buckets, and a value at the very end
    vals = [None, None, 3, None, None, None, None, None, None, None, 11, None, 13, None, None, 16]
    rows = [(i * 7 + 1, None if v is None else date(2020, 1, v)) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "row_id bigint, v date"), rows


@pytest.mark.parametrize("buckets", [1, 3, 6])
def test_forward_fill_matches_brute_force(spark, buckets):
    df, rows = _ffill_frame(spark)
    got = forward_fill(df.repartition(5), "v", "row_id", "filled", buckets).orderBy("row_id").collect()
    expect = pd.Series([v for _, v in rows]).ffill().tolist()
    assert [r.filled for r in got] == [None if pd.isna(e) else e for e in expect]


@pytest.mark.parametrize("buckets", [1, 4])
def test_positions_and_stride_are_global(spark, buckets):
    ids = np.random.default_rng(1).choice(10_000, size=999, replace=False)
    df = spark.createDataFrame([(int(i),) for i in ids], "row_id bigint").repartition(6)
    pos = with_positions(with_range_bucket(df, "row_id", buckets), ["row_id"]).orderBy("row_id").collect()
    assert [r.pos for r in pos] == list(range(999))
    stride = stride_sample(df, "row_id", 200, buckets).orderBy("pos").collect()
    sorted_ids = sorted(int(i) for i in ids)
    assert [(r.pos, r.row_id) for r in stride] == [(p, sorted_ids[p]) for p in range(0, 999, 200)]


def test_histogram_edges_and_flat_columns(spark):
    vals = [0.0, 0.1, 0.2, 0.3, 0.5, 1.0]
    df = spark.createDataFrame([("a", v) for v in vals] + [("flat", 7.0), ("flat", 7.0)], "c string, v double")
    got = equal_width_histogram(df, "v", 10, by=["c"]).toPandas()
    a = got[got.c == "a"].sort_values("bin")
    assert len(a) == 10 and a.rows.sum() == len(vals)
    assert a.rows.iloc[-1] == 1 and a.rows.iloc[0] == 1
    flat = got[got.c == "flat"]
    assert flat.rows.sum() == 2 and flat.lower.min() == pytest.approx(6.5) and flat.upper.max() == pytest.approx(7.5)


def test_quantiles_join_ranges_of_values(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(0, 1e3, 400), rng.normal(0, 1e-3, 400), [0.0, -0.0, 5e-324, -5e-324, 1e308, -1e308]])
    df = spark.createDataFrame([(None if i % 3 else "g", float(v)) for i, v in enumerate(values)], "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["v"], probs, ["g"]).collect()}
    for key, part in ((None, [v for i, v in enumerate(values) if i % 3]), ("g", values[::3])):
        assert got[key].n == len(part)
        assert [got[key][f"q{i}"] for i in range(len(probs))] == pytest.approx(list(np.quantile(part, probs)))
