"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order. Each page keeps inverted files: for every pivot the
rows that have it among their nearest, with its place. A query reads the files of its own nearest pivots,
ranks the page by the footrule distance of the two orders, weighed by the rows' lengths, and computes inner products
for the best part.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.llm.vectors import search_pages, usable

#: Pivots, how many of them represent a vector, and the share of each page that is ranked by inner product.
PIVOTS, NEAREST, SHARE = 512, 64, 0.2


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The numbers of each vector's ``nearest`` pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :nearest]


def footrule_gain(page: np.ndarray, queries: np.ndarray, pivots: int) -> np.ndarray:
    """How much common pivots reduce the footrule distance of every query to every row of the page.

    A pivot outside an order counts as being right behind it. With orders of n pivots the distance is
    n (n + 1) less twice this gain; rows without a common pivot need not be read.
    """
    n = page.shape[1]
    gain = np.zeros((len(queries), len(page)), np.int32)
    row, place = np.divmod(np.argsort(page, axis=None, kind="stable"), n)
    edge = np.searchsorted(np.sort(page, axis=None), np.arange(pivots + 1))
    for pivot in range(pivots):
        posted = slice(edge[pivot], edge[pivot + 1])
        asked, asked_place = np.nonzero(queries == pivot)
        for query, own in zip(asked, asked_place):
            gain[query, row[posted]] += n - np.maximum(place[posted], own)
    return gain


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_vectors(rows: DataFrame, is_query: Column, k: int, pivots: int = PIVOTS, nearest: int = NEAREST,
                 share: float = SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score) of ``k`` rows with large inner products for each query row.

    The ``pivots`` reference vectors are a sample of the different vectors; every row is indexed. Scores are exact, in
    double precision; ties go to the smaller vec_id. Vectors that are null or zero, or hold a null or a
    number that isn't finite, take no part; vectors of different lengths never meet. Wholly equal rows count
    once; of several vectors with one vec_id the smallest is the query, and the others can be found.
    """
    rows = rows.where(usable("vector")).where(F.exists("vector", lambda x: x != 0))
    sample = [r.vector for r in rows.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(pivots).collect()]

    def search(ids, vectors, own, queries):
        fitting = np.array([v for v in sample if len(v) == vectors.shape[1]] or vectors[:1])
        orders = [pivot_order(unit(x), unit(fitting), nearest) for x in (vectors, queries)]
        # An inner product grows with a row's length, which the order of its pivots doesn't show.
        length = np.linalg.norm(vectors, axis=1)
        length = np.rint(length / length.max() * 2 ** 20).astype(np.int64)
        keep, found = min(len(ids), max(k + 1, int(share * len(ids)))), []
        for at in range(0, len(queries), 256):
            gain = footrule_gain(orders[0], orders[1][at:at + 256], len(fitting)).astype(np.int64)
            best = gain * length * len(ids) - np.arange(len(ids))  # rows ascend by id: of equal ones the smaller is first
            for skip, query, near in zip(own[at:at + 256], queries[at:at + 256], best):
                near = np.argpartition(-near, keep - 1)[:keep]
                near = near[near != skip]
                found.append((ids[near], (vectors[near] * query).sum(axis=1)))
        return found

    return search_pages(rows, is_query, k, "double", search)
