"""Pack tokenised documents into training sequences of a fixed length.

The number of pieces of each length is all that the packing needs. Patterns of two or three lengths
that fill a sequence are fitted to this histogram by non-negative least squares: how often each
pattern repeats. The repeats are rounded, and what they leave over is packed by best fit. Histogram
and patterns are bounded by the sequence length, not by the corpus.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.llm.ranks import with_rank
from chartlens.llm.storage import stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def read_ranks(path: str) -> dict[bytes, int]:
    """A byte-level vocabulary from a rank file: one base64 token and its id a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


#: White space as the split pattern knows it. Its matcher can't take back a run of about a million.
LONG_SPACE = regex.compile(r"\p{White_Space}{100000,}")


def encode(coder: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text. A very long run of white space is cut as the split pattern cuts it: before its last character,
    unless the text ends with it."""
    ids, at = [], 0
    for space in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
        end = space.end() - (space.end() < len(text))
        ids += coder.encode(text[at:space.start()], allowed_special="all") + coder._encode_single_piece(text[space.start():end])
        at = end
    return ids + coder.encode(text[at:], allowed_special="all")


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids): the token ids of every text, ``end_id`` last.

    Only a document of more than ``capacity`` ids is cut; then its first piece takes what full
    pieces leave. ``ids`` holds little-endian unsigned 32-bit numbers. A null text counts as empty.
    ``vocabulary`` is the path of a rank file; executors get its content, not the path.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = ranks.value
        coder = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = np.array([*encode(coder, text or ""), end_id], "<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                rows += [(doc_id, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
            yield out.astype({"doc_id": "Int64"})

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary"))


def full_patterns(counts: np.ndarray, partners: int = 24) -> np.ndarray:
    """Patterns (a, b, c) of present lengths, a >= b, whose sum is close to the capacity; c may be 0."""
    capacity = len(counts) - 1
    present = np.flatnonzero(counts)
    present = present[(present > 0) & (present < capacity)]
    if not len(present):
        return np.zeros((0, 3), int)
    known = np.concatenate([[0], present])
    some = np.unique(present[np.linspace(0, len(present) - 1, partners).astype(int)])
    complement = lambda room: known[np.searchsorted(known, room, "right") - 1]
    pairs = np.stack([present, complement(capacity - present), np.zeros_like(present)], axis=1)
    a, b = (x.ravel() for x in np.meshgrid(present, some))
    a, b = a[a + b <= capacity], b[a + b <= capacity]
    triples = np.stack([a, b, complement(capacity - a - b)], axis=1)
    patterns = np.unique(np.sort(np.concatenate([pairs, triples]), axis=1)[:, ::-1], axis=0)
    return patterns[patterns.sum(axis=1) >= capacity - capacity // 256]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Repeats >= 0 of each pattern that come closest to the counts in least squares.

    Multiplicative updates keep every repeat non-negative and never raise the squared error.
    """
    wanted = counts.astype(float).copy()
    wanted[0] = 0
    used = patterns > 0
    pull = (wanted[patterns] * used).sum(axis=1)
    repeats = np.full(len(patterns), wanted.sum() / max(1, used.sum()))
    for _ in range(rounds):
        filled = np.bincount(patterns.ravel(), (repeats[:, None] * used).ravel(), len(counts))
        repeats *= pull / np.maximum((filled[patterns] * used).sum(axis=1), 1e-9)
    return repeats


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """(lengths, repeats) of sequences that together hold every piece of the histogram once.

    ``counts[n]`` is the number of pieces of length n; the capacity is the last index.
    """
    capacity, left = len(counts) - 1, counts.astype(np.int64).copy()
    plan = [([capacity], int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns = full_patterns(left)
    repeats = fit_repeats(patterns, left)
    for i in np.argsort(-repeats, kind="stable"):
        lengths, uses = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        if times := int(min(round(repeats[i]), (left[lengths] // uses).min())):
            left[lengths] -= times * uses
            plan.append((patterns[i][patterns[i] > 0].tolist(), times))
    while left.any():  # best fit: the largest piece left, then again and again the largest that fits
        lengths, room, free = [], capacity, left.copy()
        while len(fits := np.flatnonzero(free[:room + 1])):
            lengths.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= lengths[-1]
        kinds, uses = np.unique(lengths, return_counts=True)
        times = int((left[kinds] // uses).min())
        left[kinds] -= times * uses
        plan.append((lengths, times))
    return plan


def slots(plan: list[tuple[list[int], int]]) -> pd.DataFrame:
    """Where the pieces of each length go: ``times`` pieces from number ``rank`` on take the same offset in
    the sequences from number ``sequence`` on."""
    rows, taken, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"], dtype="int64").sort_values(["length", "rank"])


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length, ...) of 1 to ``capacity`` tokens.

    Every row gets a place of its own, repeated rows too; a sequence has no gaps. An empty table
    gives an empty result. ``pieces`` is read more than once and should be a materialised table.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    table = slots(plan_sequences(counts))
    start = table["length"].to_numpy() << 40 | table["rank"].to_numpy()
    rank, sequence, offset = (table[c].to_numpy() for c in ("rank", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(start, length.to_numpy() << 40 | number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number.to_numpy() - rank[at], "offset": offset[at]})

    ranked = with_rank(pieces, ["length"], ["doc_id", "piece"], "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.*")


def packed_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset of every piece of every document.

    ``vocabulary`` defaults to the 50k byte-level rank file in the folder named by TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(docs, vocabulary, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stored(pieces, "pieces"), capacity)
