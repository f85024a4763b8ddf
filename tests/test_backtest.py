"""The monthly backtest of the rank model, against a plain fit on the rows of each training set."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlens.plans import backtest
from chartlens.sources.tables import chart_entries


def plain_backtest(chart, features):
    """{month: (training rows, test rows, rmse, baseline rmse)} by a fit on whole matrices."""
    rows = chart.toPandas()
    month = rows.snapshot_date.astype(str).str[:7]
    x, y = rows[features].astype(float).replace([np.inf, -np.inf], np.nan), rows.daily_rank.astype(float)
    out = {}
    for m in sorted(month.unique()):
        past, own = month < m, month == m
        if past.sum() >= 50:
            filled = x.fillna(x[past].median())
            kept = [c for c in features if x[past][c].nunique() > 1]
            design = np.column_stack([np.ones(len(x)), (filled[kept] - filled[past][kept].mean()) / filled[past][kept].std()])
            fitted = np.linalg.lstsq(design[past], y[past], rcond=None)[0]
            rmse = lambda predicted: np.sqrt(((predicted - y[own]) ** 2).mean())
            out[m] = (past.sum(), own.sum(), rmse(design[own] @ fitted), rmse(y[past].mean()))
    return out


def test_a_month_and_later_ones_do_not_change_its_model(spark, sf001):
    chart = chart_entries(spark, sf001)
    month = F.date_format("snapshot_date", "yyyy-MM")
    cut = [r[0] for r in chart.select(month).distinct().orderBy(month).collect()][3]
    changed = chart.withColumn("energy", F.when(month < cut, F.col("energy")).otherwise(F.col("energy") * 7 - 3))
    models = [{(r.month, r.feature): r.coefficient for r in backtest.backtest(table)[1].where(F.col("month") <= cut).collect()}
              for table in (chart, changed)]
    assert models[0].keys() == models[1].keys() and len(models[0]) > 1
    assert all(models[1][key] == pytest.approx(value, rel=1e-6, abs=1e-9) for key, value in models[0].items())


def test_backtest_of_an_empty_table(spark, sf001):
    quality, models = backtest.backtest(chart_entries(spark, sf001).limit(0))
    assert quality.count() == 0 and models.count() == 0
