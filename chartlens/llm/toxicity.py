"""Toxicity scores from a sparse logistic model over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal: every coordinate has its own learning rate, and the L1 term
keeps the weights of uninformative grams at exactly zero, so the weights that each task receives are few.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 20
WORD = re.compile(r"\w+")
#: Odd multipliers for single words, for both words of a pair and for both words around a gap.
MIX = [np.uint64(0x9E3779B97F4A7C15 + 2 * i * 0x632BE59BD9B4E019 & 2**64 - 1) for i in range(5)]


class WordHashes(dict):
    """Hashes of the words met so far; past ``limit`` words, new ones are hashed at every use."""

    limit = 300_000

    def __missing__(self, word: str) -> int:
        value = zlib.crc32(word.encode()) + 1
        if len(self) < self.limit:
            self[word] = value
        return value


def grams(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Hashed words, pairs of neighbours and pairs around one word of a whole text, repeats included."""
    words = WORD.findall((text or "").lower())
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    mixed = np.concatenate([h * MIX[0], h[:-1] * MIX[1] + h[1:] * MIX[2], h[:-2] * MIX[3] + h[2:] * MIX[4]])
    return ((mixed ^ mixed >> np.uint64(29)) * MIX[0] >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class Model:
    """Non-zero weights by gram; the last index, 2**BITS, is the intercept."""

    index: np.ndarray
    weight: np.ndarray


def ftrl(rows: Iterator[tuple[np.ndarray, int]], passes: int = 5, alpha: float = 1.0, beta: float = 1.0,
         l1: float = 6.0, l2: float = 0.0, positive: float = 3.0) -> Model:
    """Fit the weights on (distinct grams, label 0 or 1), one row after another.

    Rows with label 1, the rarer ones, count ``positive`` times.
    """
    rows = list(rows)
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for found, label in rows:
            at = np.append(found, 2**BITS)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            g *= positive if label else 1.0
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(slice(None))
    return Model(np.flatnonzero(w), w[w != 0])


def training_ids(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled (doc_id, label), the same ones on every run."""
    return (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
            .select("doc_id", F.col(label).alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))


def fit(docs: DataFrame, labels: DataFrame, rows: int = 12_000) -> Model:
    """Learn from the texts of at most ``rows`` rows of ``labels`` (doc_id, toxic).

    Grams are hashed where the documents lie; the bounded sample of gram lists then meets in the one
    task that learns. Only the non-zero weights reach the driver. Without labelled texts the model is
    empty.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "label": batch.label,
                                "grams": [np.unique(grams(text, hashes)).astype(np.int32) for text in batch.text]})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = ftrl((found.astype(np.int64), label) for batch in batches for found, label in zip(batch.grams, batch.label))
        yield pd.DataFrame({"index": model.index, "weight": model.weight})

    chosen = F.broadcast(training_ids(labels, "toxic", rows))
    learned = (docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", F.col("label").cast("int"), "text")
               .mapInPandas(hashed, "doc_id long, label int, grams array<int>")
               .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "label", "grams")
               .mapInPandas(learn, "index long, weight double").toPandas().sort_values("index"))
    return Model(learned["index"].to_numpy(), learned["weight"].to_numpy())


def scorer(model: Model) -> Callable[[str], Column]:
    """A column function: the probability, 0 to 1, that a text column is toxic.

    Every distinct gram of the whole text counts once. A null or empty text gets the intercept's
    probability; an empty model scores every text 0.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes, weights = WordHashes(), np.zeros(2**BITS + 1, np.float32)
        weights[model.index] = model.weight

        def of(text: str | None) -> float:
            found = grams(text, hashes)
            total = weights[np.unique(found[weights[found] != 0])].sum(dtype=float) + weights[-1]
            return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        for batch in batches:
            yield pd.Series([of(text) if len(model.index) else 0.0 for text in batch], dtype="float64")

    return score
