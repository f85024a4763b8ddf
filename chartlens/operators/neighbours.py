"""Exact nearest neighbours of every row in a few dimensions.

The space is cut into cells of a few hundred points. A point's neighbours within its own cell bound how far away the
others can be, so it only asks the cells that this radius reaches. The cuts come from a bounded sample; they decide
how even the cells are, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.session import written

#: Decimals of a distance. Neighbours at equal rounded distances are ordered by id.
DECIMALS = 9


def cut_space(sample: np.ndarray, cell_rows: float, numbers: Iterator[int]):
    """Halve the sample at medians of its widest axis: ``(axis, cut, below, from)``, or a cell's number."""
    spread = np.ptp(sample, axis=0) if len(sample) else np.zeros(1)
    if len(sample) <= cell_rows or not spread.max() > 0:
        return next(numbers)
    axis = int(spread.argmax())
    values = sample[:, axis]
    cut = np.median(values)
    if cut == values.min():
        cut = values[values > cut].min()
    below = values < cut
    return axis, float(cut), cut_space(sample[below], cell_rows, numbers), cut_space(sample[~below], cell_rows, numbers)


def home_cells(space, points: np.ndarray) -> np.ndarray:
    """The cell that holds each point."""
    if isinstance(space, int):
        return np.full(len(points), space)
    axis, cut, low, high = space
    below = points[:, axis] < cut
    cells = np.empty(len(points), dtype=np.int64)
    cells[below], cells[~below] = home_cells(low, points[below]), home_cells(high, points[~below])
    return cells


def reached_cells(space, points: np.ndarray, radii: np.ndarray, rows: np.ndarray, gaps: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each cell with the rows whose radius reaches it; ``gaps`` is how far a row lies outside ``space`` on each axis."""
    if isinstance(space, int):
        yield space, rows
        return
    axis, cut, low, high = space
    beyond = points[rows, axis] - cut
    for part, outside in ((low, beyond), (high, -beyond)):
        wider = gaps.copy()
        wider[:, axis] = np.maximum(gaps[:, axis], outside)
        near = np.sqrt((wider ** 2).sum(axis=1)) <= radii[rows]
        if near.any():
            yield from reached_cells(part, points, radii, rows[near], wider[near])


def distances(asked: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances, one row for each asked point."""
    return np.sqrt(sum((asked[:, None, axis] - points[None, :, axis]) ** 2 for axis in range(points.shape[1])))


def kth_smallest(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th smallest value of each row; infinite if there are fewer."""
    return np.partition(values, k - 1, axis=1)[:, k - 1] if values.shape[1] >= k else np.full(len(values), np.inf)


def nearest_rows(rows: DataFrame, key: str, axes: list[str], k: int, cell_rows: int = 500, sample_rows: int = 65_536) -> DataFrame:
    """For each row its ``k`` nearest rows, itself included: ``key``, ``found`` and ``distance``.

    Ties go to the smaller key. Keys must be unique, and each point should occur once, since equal points can't be cut
    apart. Axes hold finite numbers. About ``sample_rows`` rows reach the driver to choose the cuts.
    """
    total = rows.count()
    picked = rows.where(F.pmod(F.xxhash64(key), F.lit(max(total, 1))) < sample_rows).select(*axes).toPandas().to_numpy(dtype=float)
    numbers = count()
    space = cut_space(picked, max(8.0, cell_rows * len(picked) / max(total, 1)), numbers)
    tasks = max(1, next(numbers) // 4)
    id_type = rows.schema[key].dataType.simpleString()

    def homes(batches):
        for batch in batches:
            yield batch.assign(cell=home_cells(space, batch[axes].to_numpy(dtype=float)))

    def questions(batches):
        for batch in batches:
            for ids, *values in batch[["ids", *axes]].itertuples(index=False):
                points = np.column_stack(values)
                radii = kth_smallest(distances(points, points), k) + 2 * 10.0 ** -DECIMALS
                every = np.arange(len(points))
                for cell, near in reached_cells(space, points, radii, every, np.zeros(points.shape)):
                    yield pd.DataFrame([[cell, ids[near], radii[near], *points[near].T]], columns=["cell", "asking", "radii", *[f"asked_{a}" for a in axes]])

    def answers(batches):
        for batch in batches:
            for row in batch.to_dict("records"):
                apart = distances(np.column_stack([row[f"asked_{a}"] for a in axes]), np.column_stack([row[a] for a in axes])).round(DECIMALS)
                asking, found = np.nonzero(apart <= np.minimum(kth_smallest(apart, k), row["radii"])[:, None])
                yield pd.DataFrame({key: row["asking"][asking], "found": row["ids"][found], "distance": apart[asking, found]})

    placed = rows.select(key, *axes).mapInPandas(homes, f"{key} {id_type}, {', '.join(f'{a} double' for a in axes)}, cell long")
    cells = written(placed.groupBy("cell").agg(F.collect_list(F.struct(key, *axes)).alias("points"))
                    .select("cell", F.col(f"points.{key}").alias("ids"), *[F.col(f"points.{a}").alias(a) for a in axes]), "cells")
    asked = cells.repartition(tasks, "cell").mapInPandas(
        questions, f"cell long, asking array<{id_type}>, radii array<double>, {', '.join(f'asked_{a} array<double>' for a in axes)}")
    pairs = asked.repartition(tasks, "cell").join(cells, "cell").mapInPandas(answers, f"{key} {id_type}, found {id_type}, distance double")
    nearest = F.slice(F.sort_array(F.collect_list(F.struct("distance", "found"))), 1, k)
    return pairs.groupBy(key).agg(nearest.alias("nearest")).select(key, F.inline("nearest")).select(key, "found", "distance")
