"""Exact largest inner products by best-first search in M-trees.

Each page of vectors is a metric tree: nodes around pivot rows, with the node's covering radius, its
distance to the page's centre (the parent) and each entry's distance to the pivot. For a query q and any
x within r of a pivot p, the inner product q.x is at most q.p + |q| r, so stored distances rule out nodes
and entries whose own products are then never computed.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame

from chartlens.llm.vectors import search_pages, usable

#: Rows of a node, on average.
NODE = 64


class Tree:
    """One page: rows ordered by node, and the distances that bound their inner products."""

    def __init__(self, vectors: np.ndarray):
        n = len(vectors)
        self.centre = vectors.mean(axis=0)
        self.pivots = vectors[np.unique(np.linspace(0, n - 1, -(-n // NODE)).astype(int))]
        node, near = np.empty(n, int), np.empty(n)
        for at in range(0, n, 2048):
            rows = vectors[at:at + 2048]
            square = (rows ** 2).sum(axis=1)[:, None] - 2 * rows @ self.pivots.T + (self.pivots ** 2).sum(axis=1)
            node[at:at + 2048] = square.argmin(axis=1)
            near[at:at + 2048] = np.linalg.norm(rows - self.pivots[node[at:at + 2048]], axis=1)
        self.order = np.lexsort((near, node))
        self.rows, self.near = vectors[self.order], near[self.order]
        self.edge = np.searchsorted(node[self.order], np.arange(len(self.pivots) + 1))
        self.radius = np.array([self.near[a:b].max(initial=0) for a, b in zip(self.edge, self.edge[1:])])
        self.parent = np.linalg.norm(self.pivots - self.centre, axis=1)

    def best(self, query: np.ndarray, k: int, skip: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and products of all rows but ``skip`` that can be among the ``k`` largest products."""
        length = np.linalg.norm(query)
        slack = 1e-9 * (1 + length * (np.abs(self.centre).sum() + self.parent.max() + self.radius.max()))
        far = query @ self.centre + length * (self.parent + self.radius)  # bounds without touching a node
        heap = [(-bound, i, False) for i, bound in enumerate(far.tolist())]
        heapq.heapify(heap)
        places, products, least = np.zeros(0, int), np.zeros(0), -np.inf
        while heap and -heap[0][0] >= least - slack:
            _, i, opened = heapq.heappop(heap)
            a, b = self.edge[i], self.edge[i + 1]
            at_pivot = query @ self.pivots[i]
            if not opened:
                heapq.heappush(heap, (-(at_pivot + length * self.radius[i]), i, True))
                continue
            # Entries ascend by distance to the pivot; nearer ones than ``a`` can't reach the k-th product.
            a += np.searchsorted(self.near[a:b], (least - slack - at_pivot) / length) if length and least > -np.inf else 0
            found = np.arange(a, b)
            found = found[self.order[a:b] != skip]
            places, products = np.append(places, found), np.append(products, self.rows[found] @ query)
            if len(products) > k:
                least = np.partition(products, -k)[-k]
                places, products = places[products >= least], products[products >= least]
            elif len(products) == k:
                least = products.min()
        return self.order[places], products


def largest_products(rows: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` largest inner products of each query row with other rows.

    ``rows`` has (vec_id, vector array<double>) with whole numbers as components; products below 2**53 are
    exact. Ties go to the smaller vec_id. Vectors that are null, or hold a null or a number that isn't
    finite, take no part; vectors of different lengths never meet. Wholly equal rows count once; of several
    vectors with one vec_id the smallest is the query, and the others can be found.
    """
    def search(ids, vectors, own, queries):
        tree = Tree(vectors)
        found = [tree.best(query, k, at) for at, query in zip(own.tolist(), queries)]
        return [(ids[at], products.astype(np.int64)) for at, products in found]

    return search_pages(rows.where(usable("vector")), is_query, k, "long", search)
