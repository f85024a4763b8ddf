"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two fingerprints that differ in at most ``bits`` of 64 bits agree on two of ``bits + 2`` blocks, so
only fingerprints that share two blocks are compared. Within such a cell each fingerprint has a row
of Hamming distances to fixed reference fingerprints (pivots). By the triangle inequality, a pair
whose distances to any pivot differ by more than ``bits`` is too far apart; the other pairs are
verified bit by bit. A cell yields the links of a spanning forest, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.llm.graph import components
from chartlens.llm.storage import stored

PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
#: Fingerprints of one cell that are compared in one piece; a larger cell is cut into pairs of pieces.
PIECE = 4096


def fingerprint(text: str | None, words: int = 4) -> int:
    """Signed 64-bit SimHash of the ``words``-word shingles; 0 for a text that is null or has no word."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    shingles = max(1, len(tokens) - words + 1)
    starts, ends = (ends - lengths)[:shingles].tolist(), ends[-shingles:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends)), np.uint64, shingles)
    ones = np.zeros(64, np.int64)
    for at in range(0, shingles, 65_536):
        octets = hashes[at:at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fp) of every row."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, words) for text in texts], dtype="int64")

    return docs.select("doc_id", of("text").alias("fp"))


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of n nodes reaches over the links a-b."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def near_links(prints: np.ndarray, cell: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that join the fingerprints of each cell at ``bits`` or fewer differing bits."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], cell))
    prints, cell, table = prints[order], cell[order], table[order]
    n = len(prints)
    root, first, links, held = np.arange(n), np.arange(n), [], 0
    for lag in count(1):
        first = first[first + lag < n]
        second = first + lag
        # Rows of a cell ascend by the first pivot's distance: beyond the limit, later ones are too far as well.
        first = first[(cell[first] == cell[second]) & (table[second, 0] - table[first, 0] <= bits)]
        if not len(first):
            break
        a = first[root[first] != root[first + lag]]
        a = a[np.abs(table[a] - table[a + lag]).max(axis=1, initial=0) <= bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + lag]) <= bits]
        links.append((a, a + lag))
        held += len(a)
        if held > n:  # join what is linked so far; pairs inside one tree need no further look
            root = forest(n, *np.concatenate([(root, np.arange(n)), *links], axis=1))
            links, held = [], 0
    root = forest(n, *np.concatenate([(root, np.arange(n)), *links], axis=1))
    member = np.flatnonzero(root != np.arange(n))
    return prints[root[member]], prints[member]


def block_masks(bits: int) -> list[int]:
    """Signed 64-bit masks of every two of ``bits + 2`` blocks."""
    edges = [round(64 * i / (bits + 2)) for i in range(bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [m - (1 << 64) if (m := a | b) >> 63 else m for a, b in combinations(blocks, 2)]


def fingerprint_links(prints: DataFrame, bits: int = 4, piece: int = PIECE) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that connect all pairs within ``bits`` bits."""
    masks = F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in block_masks(bits)])
    parts = prints.select("fp", F.posexplode(masks).alias("mask", "part"))
    shared = parts.groupBy("mask", "part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / piece)
    cells = (parts.join(shared, ["mask", "part"])
             .withColumn("own", F.pmod(F.xxhash64("fp"), pieces))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
             .select("fp", "mask", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .repartition("mask", "part", "low", "high")
             .groupBy("mask", "part", "low", "high").agg(F.collect_list("fp").alias("prints"))
             .where(F.size("prints") > 1).select("prints"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cell = np.repeat(np.arange(len(batch)), batch.prints.map(len))
                a, b = near_links(np.concatenate(batch.prints.to_numpy()).astype(np.int64).view(np.uint64), cell, bits)
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return cells.mapInPandas(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``bits`` bits are linked; component_id is the
    smallest doc_id that links reach, the document's own included. Null, empty and blank texts have
    fingerprint zero. A repeated row is returned as often as it occurs. An empty table gives an
    empty result. Links are found between distinct fingerprints, so a text that fills a third of
    the corpus costs one fingerprint.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    firsts = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "first-documents")
    roots = components(fingerprint_links(firsts, bits)).withColumnRenamed("node", "fp")
    rooted = firsts.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(rooted.join(smallest, "root").select("fp", "component_id"), "groups")
    return marked.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
