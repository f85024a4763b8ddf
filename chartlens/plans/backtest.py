"""Month-by-month backtest of the rank model: each month is predicted from the months before it.

Least squares needs only sums of products. One pass takes them for every month, with each missing value
marked by an indicator, so that any median can be put in later. Running totals over the months then give
each training set its normal equations: all fits together read the rows as often as a single one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.operators.models import least_squares
from chartlens.operators.profile import usable
from chartlens.operators.quantiles import exact_median
from chartlens.plans.selection import TARGET, candidates
from chartlens.session import job_path, written
from chartlens.sources.saved import save_results
from chartlens.sources.tables import chart_entries


def month_products(rows: DataFrame, features: Sequence[str], centre: np.ndarray) -> DataFrame:
    """(month, cell, value): a square matrix for each month, cell by cell.

    It sums the products of every two of: 1, the rank, each feature less its ``centre`` (0 where missing),
    and each feature's mark of a missing value.
    """
    features, width = list(features), 2 + 2 * len(features)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            x = batch[features].to_numpy(float) - centre
            missing = np.isnan(x)
            terms = np.column_stack([np.ones(len(x)), batch[TARGET], np.where(missing, 0.0, x), missing])
            for month, at in batch.groupby("month").indices.items():
                sums[month] = sums.get(month, 0.0) + terms[at].T @ terms[at]
        for month, total in sums.items():
            yield pd.DataFrame({"month": month, "cell": np.arange(width * width), "value": total.ravel()})

    return (rows.mapInPandas(add, "month string, cell int, value double")
                .groupBy("month", "cell").agg(F.sum("value").alias("value")))


def earlier_medians(rows: DataFrame, features: Sequence[str], months: Sequence[str]) -> DataFrame:
    """(month, feature, median) over the known values of all earlier months, for each of ``months``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features])
    counts = (rows.select("month", F.inline(pairs)).where(F.col("value").isNotNull())
                  .groupBy("month", "feature", "value").agg(F.count(F.lit(1)).alias("n")))
    later = F.filter(F.array(*map(F.lit, months)), lambda m: m > F.col("month"))
    return exact_median(counts.select(F.explode(later).alias("month"), "feature", "value", "n"),
                        "value", ["month", "feature"], weight="n")


def backtest(chart: DataFrame, least_rows: int = 50) -> tuple[DataFrame, DataFrame]:
    """(quality by month, fitted models) of the rank model retrained for every month on all earlier ones.

    A month counts once ``least_rows`` earlier rows exist. Missing features take the median of the training
    rows; features that these rows lack, or that are constant there, are left out. Models have one row for
    each (month, feature) with its coefficient and median; the intercept has no feature name. Rows without a
    rank or a date take no part. What reaches the driver is one small matrix for each month.
    """
    spark, features = chart.sparkSession, candidates(chart)
    rows = written(chart.where(F.col(TARGET).isNotNull() & F.col("snapshot_date").isNotNull())
                        .select(F.date_format("snapshot_date", "yyyy-MM").alias("month"), F.col(TARGET).cast("double").alias(TARGET),
                                *[usable(chart, c).cast("double").alias(c) for c in features]), "backtest-rows")
    known = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"), *[
        f(c).alias(f"{name}_{c}") for c in features for name, f in (("n", F.count), ("lo", F.min), ("hi", F.max))])
    known = known.toPandas().sort_values("month").reset_index(drop=True)
    months, width = known.month.tolist(), 2 + 2 * len(features)
    low, high = (known[[f"{side}_{c}" for c in features]].to_numpy(float) for side in ("lo", "hi"))
    centre = np.array([next((v for v in column if not np.isnan(v)), 0.0) for column in low.T])

    products = {month: np.zeros(width * width) for month in months}
    for month, cell, value in month_products(rows, features, centre).collect():
        products[month][cell] = value
    gaps = [c for c in features if (known[f"n_{c}"] < known["n"]).any()]
    medians = {(r.month, r.feature): r.median for r in earlier_medians(rows, gaps, months[1:]).collect()} if gaps and months[1:] else {}

    quality, models, past = [], [], np.zeros((width, width))
    for i, month in enumerate(months):
        own = products[month].reshape(width, width)
        if past[0, 0] >= least_rows:
            # fmin and fmax pass over months without a value
            varied = np.fmin.reduce(low[:i]) < np.fmax.reduce(high[:i])
            kept = np.flatnonzero(varied)
            fill = np.array([medians.get((month, features[j]), centre[j]) for j in kept])
            inputs = np.zeros((width, 1 + len(kept)))
            inputs[0, 0] = 1
            inputs[2 + kept, 1 + np.arange(len(kept))] = 1
            inputs[2 + len(features) + kept, 1 + np.arange(len(kept))] = fill - centre[kept]
            fitted = least_squares(past, inputs)
            error, mean = inputs @ fitted, np.zeros(width)
            error[1], mean[:2] = -1, (past[0, 1] / past[0, 0], -1)
            rmse, baseline = (float(np.sqrt(max(0.0, e @ own @ e) / own[0, 0])) for e in (error, mean))
            quality.append((month, int(past[0, 0]), int(own[0, 0]), rmse, baseline))
            models.append((month, None, float(fitted[0] - fitted[1:] @ centre[kept]), None))
            models += [(month, features[j], float(b), medians.get((month, features[j]))) for j, b in zip(kept, fitted[1:])]
        past = past + own
    return (spark.createDataFrame(quality, "month string, train_rows long, test_rows long, rmse double, baseline_rmse double"),
            spark.createDataFrame(models, "month string, feature string, coefficient double, median double"))


def rank_model_backtest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How well each month's ranks are predicted by a linear model of the months before.

    The models are saved as ``monthly_rank_models`` among the saved results at ``folder``.
    """
    quality, models = backtest(chart_entries(spark, tables_dir))
    save_results(spark, {"monthly_rank_models": models}, folder or job_path(spark, "rank-backtest", tables_dir))
    return quality
