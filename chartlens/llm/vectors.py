"""Search a vector table with a stated set of queries, page by page.

Vectors are grouped around pivots, and a group is cut into pages. A query first searches the group whose pivot has the largest
product with it. Any x within r of a pivot p has a product q.x of at most q.p + |q| r, so the query then only visits
groups in which this bound reaches the ``k``-th product that it has found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.llm.storage import stored

#: Rows of one page and queries of one block; each (page, block) is searched by one task.
PAGE, BLOCK = 8_192, 2_048

#: Most groups of vectors; a smaller table has one for each page.
GROUPS = 1_024

Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def first_copies(vectors: np.ndarray, most: int) -> np.ndarray:
    """Whether each row is among the first ``most`` with its vector."""
    same = pd.Series(np.unique(vectors, axis=0, return_inverse=True)[1].ravel())
    return (same.groupby(same).cumcount() < most).to_numpy()


def own_rows(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Where each query's own row is among the rows, which ascend by id; -1 if it isn't there."""
    own = np.full(len(queries), -1)
    for i, (a, b) in enumerate(zip(np.searchsorted(ids, query_ids), np.searchsorted(ids, query_ids, "right"))):
        same = np.flatnonzero((vectors[a:b] == queries[i]).all(axis=1))
        own[i] = a + same[0] if len(same) else -1
    return own


class Groups:
    """Pivots of the groups by length of vector; vectors of a length without a pivot are grouped around zero."""

    def __init__(self, pivots: list[list[float]]):
        self.pivots = {}
        for pivot in pivots:
            self.pivots.setdefault(len(pivot), []).append(pivot)
        self.radius = {}

    def parts(self, vectors: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(length, places, vectors, pivots) of bounded parts, each of vectors of one length."""
        for size, part in vectors.groupby(vectors.map(len).to_numpy()):
            pivots = np.array(self.pivots.get(size, [[0.0] * size]))
            for at in range(0, len(part), 2048):
                rows = part.iloc[at:at + 2048]
                yield size, vectors.index.get_indexer(rows.index), np.stack(rows), pivots

    def nearest(self, vectors: pd.Series) -> pd.DataFrame:
        """Group of each vector and its distance to the pivot."""
        group, near = np.zeros(len(vectors), int), np.zeros(len(vectors))
        for _, places, rows, pivots in self.parts(vectors):
            group[places] = ((pivots ** 2).sum(axis=1) - 2 * rows @ pivots.T).argmin(axis=1)
            near[places] = np.linalg.norm(rows - pivots[group[places]], axis=1)
        return pd.DataFrame({"group": group, "near": near})

    def to_visit(self, queries: pd.Series, least: pd.Series | None = None) -> pd.Series:
        """The first group to search for each query or, given the least product that still counts, the others that may reach it."""
        out = np.empty(len(queries), object)
        for size, places, rows, pivots in self.parts(queries):
            products = rows @ pivots.T
            first = products.argmax(axis=1)
            if least is None:
                out[places] = [[group] for group in first.tolist()]
                continue
            reach = np.linalg.norm(rows, axis=1)[:, None] * np.array([self.radius.get((size, group), 0.0) for group in range(len(pivots))])
            slack = 1e-9 * (1 + np.abs(products) + reach)
            open_ = products + reach + slack >= least.to_numpy()[places][:, None]
            open_[np.arange(len(rows)), first] = False
            for place, groups in zip(places, open_):
                out[place] = np.flatnonzero(groups).tolist()
        return pd.Series(out)


def search_pages(rows: DataFrame, is_query: Column, k: int, score_type: str, search: Search,
                 page: int = PAGE, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` best rows for each query row, ties to the smaller vec_id.

    ``rows`` has (vec_id, vector array<double>); wholly equal rows count once. Of several vectors with one
    vec_id the smallest is the query, and the others are found like any row. Scores are inner products.
    ``search(ids, vectors, own, queries)`` gives, for each query, ids and scores that hold the best ``k`` of
    the page without the row at ``own``, the query's own position or -1. Pages and blocks of queries keep their size as the
    table grows, so a task's memory is bounded; vectors of different lengths, of which there may be a few, are
    searched apart. A query with no other row has no result.
    """
    rows = rows.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    most = min(GROUPS, -(-rows.count() // page))
    groups = Groups([r.vector for r in rows.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(most).collect()])
    nearest = F.pandas_udf(lambda vectors: groups.nearest(vectors), "group int, near double")
    kept = stored(rows.distinct().withColumn("place", nearest("vector")).select("vec_id", "vector", F.size("vector").alias("size"), "place.*"), "vectors")
    sizes = kept.groupBy("size", "group").agg(F.count(F.lit(1)).alias("n"), F.max("near").alias("radius")).collect()
    groups.radius = {(r["size"], r["group"]): r["radius"] for r in sizes}
    pages = rows.sparkSession.createDataFrame([(r["size"], r["group"], -(-r["n"] // page)) for r in sizes], "size int, group int, pages long")
    chosen = stored(kept.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector")), "queries")

    def find(page_rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(page_rows) and len(queries):
            ids, vectors = page_rows.vec_id.to_numpy(), np.stack(page_rows.vector)
            order = np.lexsort((*vectors.T, ids))
            ids, vectors, asked = ids[order], vectors[order], np.stack(queries.vector)
            first = first_copies(vectors, k + 1)  # later copies lose every tie, also when one of these is the query
            ids, vectors = ids[first], vectors[first]
            found = search(ids, vectors, own_rows(ids, vectors, queries.vec_id.to_numpy(), asked), asked)
            for query, (ids, scores) in zip(queries.vec_id, found):
                best = np.lexsort((ids, -scores))[:k]
                out["query_id"].append(np.full(len(best), query))
                out["vec_id"].append(ids[best])
                out["score"].append(scores[best])
        return pd.DataFrame({name: np.concatenate(parts) if parts else [] for name, parts in out.items()})

    def searched(visits: DataFrame) -> DataFrame:
        """What the queries find in the groups that they visit; a group is read once for each block of its queries."""
        blocks = visits.groupBy("size", "group").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
        cut = F.broadcast(pages.join(blocks, ["size", "group"]))  # at most a row for each group
        number = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.col(n))
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        cell = ["size", "group", "page", "block"]
        left = kept.join(cut, ["size", "group"]).select("size", "group", number("pages").alias("page"), every("blocks").alias("block"), "vec_id", "vector")
        right = visits.join(cut, ["size", "group"]).select("size", "group", every("pages").alias("page"), number("blocks").alias("block"), "vec_id", "vector")
        return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(find, f"query_id long, vec_id long, score {score_type}")

    def best(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    home = F.pandas_udf(lambda queries: groups.to_visit(queries), "array<int>")
    first = searched(chosen.withColumn("group", F.explode(home("vector"))))
    if len(sizes) < 2:
        return best(first)
    first = stored(best(first), "first-found")
    others = F.pandas_udf(lambda queries, least: groups.to_visit(queries, least), "array<int>")
    least = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    bounded = chosen.join(least, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    visits = stored(bounded.select("vec_id", "vector", "size", F.explode(others("vector", "least")).alias("group")), "visits")
    return best(first.drop("rank").unionByName(searched(visits)))
