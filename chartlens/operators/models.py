"""Model fitting and evaluation on MLlib, with statistics taken from training rows only.

Scaling statistics are aggregates over the training split; they are frozen into a
``SQLTransformer`` statement so a saved ``PipelineModel`` replays exactly the same feature
transforms when it is reloaded. Training inputs are hash-partitioned and sorted by their key
before fitting, so a seeded forest sees the same rows in the same order on every run and its
trees are reproducible.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.operators.classifier import fit_classifier
from chartlens.operators.forests import PackedRows, forest_importances, packed
from chartlens.sources.saved import appended

#: Rows of one training partition, and the fewest partitions. The count follows from the rows alone, so
#: the same data has the same row order, and the same trees, on every cluster.
ROWS_PER_PARTITION, FEWEST_PARTITIONS = 50_000, 8
#: Most split-statistics memory of one tree-growing pass.
MOST_PASS_MEMORY_MB = 1024
#: Trees of a forest that grow together, between two savings of what is finished.
TREES_AT_ONCE = 50
#: Singular values below this share of the largest one belong to features that repeat others.
REPEATED = 1e-12


def megabytes(size: str) -> int:
    """A memory setting such as ``3g`` or ``1800m`` in megabytes; a bare number counts megabytes."""
    number, unit = re.fullmatch(r"([0-9]+)\s*([kmgt]?)b?", size.strip().lower()).groups()
    return int(int(number) * {"k": 1 / 1024, "": 1, "m": 1, "g": 1024, "t": 1024 ** 2}[unit])


def forest_tuning(spark: SparkSession) -> dict:
    """Settings that grow the same trees in as few passes over the data as the executors' memory allows.

    Every running task may hold the split statistics of one pass and a merged copy, and all tasks of an executor share
    its heap; so a pass gets a fifth of a core's share. Cached node ids spare walking all trees again in each pass.
    """
    local = spark.sparkContext.master.startswith("local")
    heap = megabytes(spark.conf.get("spark.driver.memory" if local else "spark.executor.memory", "1g"))
    cores = spark.sparkContext.defaultParallelism if local else int(spark.conf.get("spark.executor.cores", "4"))
    return dict(maxMemoryInMB=max(16, min(MOST_PASS_MEMORY_MB, heap // (5 * cores))), cacheNodeIds=True, checkpointInterval=10)


def stable_order(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition by key and sort within partitions: same rows, same order, every run."""
    partitions = max(FEWEST_PARTITIONS, math.ceil(df.count() / ROWS_PER_PARTITION))
    return df.repartition(partitions, key).sortWithinPartitions(key)


def _lit(v: float | None) -> str:
    if v is None or (isinstance(v, float) and (math.isnan(v) or math.isinf(v))):
        return "CAST(NULL AS DOUBLE)"
    return f"CAST({float(v)!r} AS DOUBLE)"


def zscore_stats(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Training mean and population std of each column (NULLs skipped): a few scalars."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                    *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def zscore_expr(c: str, mean: float | None, std: float | None) -> str:
    """SQL for ``(x - mean) / std``; 0 when the training std is 0, NULL when x is NULL."""
    if std is None or mean is None:
        return "CAST(NULL AS DOUBLE)"
    if std == 0:
        return f"CASE WHEN `{c}` IS NULL THEN NULL ELSE 0.0D END"
    return f"(CAST(`{c}` AS DOUBLE) - {_lit(mean)}) / {_lit(std)}"


def zscore_sql(c: str, mean: float | None, std: float | None, out: str | None = None) -> str:
    return f"{zscore_expr(c, mean, std)} AS `{out or c}`"


def minmax_expr(c: str, lo: float | None, hi: float | None) -> str:
    """SQL for ``(x - min) / (max - min)`` from training values, unclipped, 0 when the range is 0."""
    if lo is None or hi is None:
        return "CAST(NULL AS DOUBLE)"
    if hi == lo:
        return f"CASE WHEN `{c}` IS NULL THEN NULL ELSE 0.0D END"
    return f"(CAST(`{c}` AS DOUBLE) - {_lit(lo)}) / {_lit(hi - lo)}"


def minmax_sql(c: str, lo: float | None, hi: float | None, out: str) -> str:
    return f"{minmax_expr(c, lo, hi)} AS `{out}`"


def first_component(train: DataFrame, a: str, b: str) -> tuple[float, float, float, float]:
    """Means and unit first principal axis of (a, b) from the training sample covariance.

    Closed form for two variables; the sign makes the larger-magnitude component positive.
    Returns (mean_a, mean_b, axis_a, axis_b).
    """
    both = train.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    r = both.agg(F.avg(a).alias("ma"), F.avg(b).alias("mb"), F.var_samp(a).alias("va"),
                 F.var_samp(b).alias("vb"), F.covar_samp(a, b).alias("cab")).first()
    ma, mb = r["ma"] or 0.0, r["mb"] or 0.0
    va, vb, cab = r["va"] or 0.0, r["vb"] or 0.0, r["cab"] or 0.0
    if abs(cab) < 1e-300:
        ua, ub = (1.0, 0.0) if va >= vb else (0.0, 1.0)
    else:
        lam = (va + vb) / 2.0 + math.sqrt(((va - vb) / 2.0) ** 2 + cab * cab)
        ua, ub = cab, lam - va
        norm = math.hypot(ua, ub)
        ua, ub = ua / norm, ub / norm
    if abs(ua) >= abs(ub):
        sign = 1.0 if ua >= 0 else -1.0
    else:
        sign = 1.0 if ub >= 0 else -1.0
    return ma, mb, ua * sign, ub * sign


def projection_expr(a: str, b: str, comp: tuple[float, float, float, float]) -> str:
    """SQL projecting (a, b), centred on the training means, on the unit principal axis."""
    ma, mb, ua, ub = comp
    return f"((CAST(`{a}` AS DOUBLE) - {_lit(ma)}) * {_lit(ua)} + (CAST(`{b}` AS DOUBLE) - {_lit(mb)}) * {_lit(ub)})"


def projection_sql(a: str, b: str, comp: tuple[float, float, float, float], out: str) -> str:
    return f"{projection_expr(a, b, comp)} AS `{out}`"


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: mse, rmse, mae and r2 = 1 - SSE / SST (SST about the scored rows' mean)."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.sum((y - p) * (y - p)).alias("sse"),
                     F.sum(F.abs(y - p)).alias("sae"), F.var_pop(y).alias("vy"))
    return agg.select((F.col("sse") / F.col("n")).alias("mse"), F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
                      (F.col("sae") / F.col("n")).alias("mae"),
                      (1.0 - F.try_divide(F.col("sse"), F.col("vy") * F.col("n"))).alias("r2"))


def linear_fit(train: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Least squares with intercept (normal equations, no regularisation)."""
    stages = [VectorAssembler(inputCols=list(features), outputCol="features"),
              LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                               solver="normal", regParam=0.0, fitIntercept=True, standardization=False)]
    return Pipeline(stages=stages).fit(train)


def least_squares(products: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Intercept and coefficients of term 1 on the ``inputs``, columns that combine the terms of ``products``.

    ``products`` sums the products of every two terms over all rows; term 0 is the constant 1.
    """
    both, target = inputs.T @ products @ inputs, inputs.T @ products[:, 1]
    n, mean = both[0, 0], both[0, 1:] / both[0, 0]
    spread = both[1:, 1:] - n * np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread), 0))
    scale[scale == 0] = 1
    shared = (target[1:] - mean * target[0]) / scale
    slopes = np.linalg.lstsq(spread / np.outer(scale, scale), shared, rcond=REPEATED)[0] / scale
    return np.append(target[0] / n - mean @ slopes, slopes)


def forest_predictor_fit(train: DataFrame, features: Sequence[str], label: str, trees: int, depth: int,
                         subsample: float = 1.0, seed: int = 42, bins: int = 32) -> PipelineModel:
    """Random-forest regressor considering every feature at each split (bootstrap rows)."""
    stages = [VectorAssembler(inputCols=list(features), outputCol="features"),
              RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                                    numTrees=trees, maxDepth=depth, subsamplingRate=subsample, seed=seed,
                                    featureSubsetStrategy="all", maxBins=bins, **forest_tuning(train.sparkSession))]
    return Pipeline(stages=stages).fit(train)


def forest_regressor_fit(rows: PackedRows, features: Sequence[str], trees: int, depth: int, subsample: float = 1.0,
                         seed: int = 42) -> list[tuple[str, float]]:
    """Fit a random-forest regressor to tell its normalised importances; the trees themselves aren't kept."""
    return forest_importances(rows, features, trees, depth, subsample, seed)


def importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """Normalised impurity importances of the pipeline's last (tree ensemble) stage."""
    imp = model.stages[-1].featureImportances.toArray()
    total = float(sum(imp)) or 1.0
    return [(f, float(v) / total) for f, v in zip(features, imp)]


def grown_importances(train: DataFrame | PackedRows, features: Sequence[str], label: str, trees: int, depth: int, folder: str,
                      group: int = TREES_AT_ONCE, seed: int = 42) -> list[tuple[str, float]]:
    """Normalised importances of a forest regressor that is grown ``group`` trees at a time.

    The importances of every finished group are written under ``folder``, and a run that was stopped goes on with the
    first group that isn't there; the folder must belong to this table and these parameters. A forest's importances
    are the mean over its trees, so groups add up to the whole forest, while memory holds one group.
    """
    spark, schema = (train.blocks if isinstance(train, PackedRows) else train).sparkSession, "start int, feature string, importance double"
    grown: dict[int, dict[str, float]] = {}
    for row in appended(spark, folder, schema).collect():
        grown.setdefault(row.start, {})[row.feature] = row.importance
    missing = [start for start in range(0, trees, group) if features and start not in grown]
    if missing:
        rows = train if isinstance(train, PackedRows) else packed(train, features, label)
        for start in missing:
            grown[start] = dict(forest_regressor_fit(rows, features, min(group, trees - start), depth, seed=seed + start))
            found = [(start, feature, value) for feature, value in grown[start].items()]
            spark.createDataFrame(found, schema).coalesce(1).write.mode("append").parquet(folder)
    return [(feature, sum(min(group, trees - start) * found[feature] for start, found in grown.items()) / trees) for feature in features]


def fit_transformed_classifier(train: DataFrame, transform_sql: str, features: Sequence[str], label: str, trees: int = 100,
                               depth: int = 30, seed: int = 42) -> PipelineModel:
    """Frozen feature transform and a forest fitted to what it returns, in one pipeline."""
    transform = SQLTransformer(statement=transform_sql)
    return PipelineModel([transform, fit_classifier(transform.transform(train), features, label, trees, depth, seed)])


def class1_probability(col: str = "probability"):
    return vector_to_array(F.col(col))[1]
