"""Which tracks gain or lose popularity over time, and which audio features help to predict it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.functions.columns import finite
from chartlens.functions.stats import student_t_two_sided
from chartlens.operators.correlation import pair_moments
from chartlens.plans.profile import AUDIO13
from chartlens.session import written
from chartlens.sources.tables import chart_entries
from chartlens.streaming.incremental import ENTRY_KEY

#: A slope counts as a trend beyond this many standard errors.
CERTAIN = 1.96


def track_popularity_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity points that each track gains in 30 days, by a least-squares line through its daily means.

    Of several deliveries of one chart position only the latest counts. Tracks with fewer than three days are left out.
    """
    current = chart_entries(spark, tables_dir).groupBy(*ENTRY_KEY).agg(F.max_by("popularity", F.struct("loaded_at", "row_id")).alias("popularity"))
    daily = current.where("popularity is not null").groupBy("track_id", "snapshot_date").agg(F.avg("popularity").alias("value"))
    x, y = F.unix_date("snapshot_date").cast("double"), F.col("value")
    sums = daily.groupBy("track_id").agg(F.count(F.lit(1)).alias("days"), F.regr_sxx(y, x).alias("xx"), F.regr_sxy(y, x).alias("xy"),
                                         F.regr_syy(y, x).alias("yy"), (F.min(y) < F.max(y)).alias("varies")).where("days >= 3")
    slope = F.when(F.col("varies"), F.col("xy") / F.col("xx")).otherwise(0.0)
    rest = F.greatest(F.col("yy") - F.col("xy") * F.col("xy") / F.col("xx"), F.lit(0.0))
    error = F.when(F.col("varies"), F.sqrt(rest / (F.col("days") - 2) / F.col("xx"))).otherwise(0.0)
    trend = (F.when(F.col("slope") > CERTAIN * F.col("slope_error"), "growing")
              .when(F.col("slope") < -CERTAIN * F.col("slope_error"), "declining").otherwise("steady"))
    return sums.select("track_id", "days", (30 * slope).alias("slope"), (30 * error).alias("slope_error")).withColumn("trend", trend)


TRACK_POPULARITY_TRENDS_SQL = """
WITH current AS (
  SELECT track_id, snapshot_date, popularity FROM chart_entries
  QUALIFY row_number() OVER (PARTITION BY track_id, country, snapshot_date ORDER BY loaded_at DESC, row_id DESC) = 1
), daily AS (
  SELECT track_id, datediff('day', DATE '1970-01-01', snapshot_date) AS x, avg(popularity) AS y
  FROM current WHERE popularity IS NOT NULL GROUP BY ALL
), line AS (
  SELECT track_id, count(*) AS days, min(y) < max(y) AS varies, regr_sxx(y, x) AS xx, regr_sxy(y, x) AS xy, regr_syy(y, x) AS yy
  FROM daily GROUP BY track_id HAVING count(*) >= 3
), fitted AS (
  SELECT track_id, days, CASE WHEN varies THEN 30 * xy / xx ELSE 0 END AS slope,
         CASE WHEN varies THEN 30 * sqrt(greatest(yy - xy * xy / xx, 0) / (days - 2) / xx) ELSE 0 END AS slope_error
  FROM line
)
SELECT *, CASE WHEN slope > 1.96 * slope_error THEN 'growing' WHEN slope < -1.96 * slope_error THEN 'declining' ELSE 'steady' END AS trend
FROM fitted
"""


def feature_tests(rows: DataFrame, target: str, features: list[str]) -> DataFrame:
    """How much worse least squares predicts ``target`` without each feature, with an F-test of the difference.

    ``rows`` has no nulls in these columns. Features that never vary are left out; there is no result if the target never
    varies or there are too few rows. Only the sums of products of each pair of columns reach the driver.
    """
    schema = "feature string, coefficient double, r2_full double, r2_without double, f double, p double"
    columns = [target, *features]
    products, low, high, n = np.zeros((len(columns),) * 2), np.zeros(len(columns)), np.zeros(len(columns)), 0
    for m in pair_moments(rows, columns).collect():
        products[m.i, m.j] = products[m.j, m.i] = m.sxy - m.sx * m.sy / m.n
        if m.i == m.j:
            low[m.i], high[m.i], n = m.lx, m.hx, int(m.n)
    kept = [i for i in range(1, len(columns)) if low[i] < high[i]]
    free = n - len(kept) - 1
    if free <= 0 or not kept or low[0] == high[0]:
        return rows.sparkSession.createDataFrame([], schema)
    spread = np.sqrt(np.diag(products)[[0, *kept]])
    r = products[np.ix_([0, *kept], [0, *kept])] / np.outer(spread, spread)

    def fit(chosen: list[int]) -> tuple[np.ndarray, float]:
        weights = np.linalg.lstsq(r[np.ix_(chosen, chosen)], r[chosen, 0], rcond=None)[0]
        return weights, float(np.clip(weights @ r[chosen, 0], 0, 1))

    every = list(range(1, len(kept) + 1))
    weights, full = fit(every)
    found = []
    for place, i in zip(every, kept):
        without = min(full, fit([other for other in every if other != place])[1])
        f = free * (full - without) / (1 - full) if full < 1 else float("inf")
        # F with 1 and n degrees of freedom is the square of Student's t with n.
        found.append((columns[i], float(weights[place - 1] * spread[0] / spread[place]), full, without, f, student_t_two_sided(f ** 0.5, free)))
    return rows.sparkSession.createDataFrame(found, schema)


def popularity_feature_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which audio features help to predict a track's mean popularity; every complete track weighs the same."""
    means = [F.avg(finite(F.col(c).cast("double"))).alias(c) for c in ["popularity", *AUDIO13]]
    tracks = chart_entries(spark, tables_dir).groupBy("track_id").agg(*means).na.drop()
    return feature_tests(written(tracks, "track-means"), "popularity", AUDIO13)
