"""Language of a text from word frequencies, with a backoff to character n-grams.

A known word counts by the logarithm of its frequency in each language. An unseen word falls back to
its character n-grams, from the longest size on, until some size has a known one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
SIZES = (4, 3, 2, 1)


#: Part of a gram's frequency in a language that comes from all languages, so that none has a frequency of zero.
COMMON = 0.1


class Grams:
    """Log frequencies by language of all grams of one size, less what a gram has in common in all languages.

    A language that lacks a gram has 0, so only the others are kept: those of gram i from ``edge[i]`` on. Words are
    named by hash, n-grams by themselves.
    """

    def __init__(self, counts: pd.DataFrame, languages: int):
        gram, lang, n = counts.gram.to_numpy(), counts.lang.to_numpy(np.int64), counts.n.to_numpy(np.int64)
        share = n / np.bincount(lang, n, languages)[lang]
        order = np.argsort(gram, kind="stable")
        self.names, first, at = np.unique(gram[order], return_index=True, return_inverse=True)
        self.edge, self.lang = np.append(first, len(order)), lang[order].astype(np.int32)
        common = np.bincount(at, share[order]) / languages
        self.gain = np.log1p((1 - COMMON) / COMMON * share[order] / common[at]).astype(np.float32)

    def find(self, word: str) -> int:
        """The number of a word, -1 if no training text has it."""
        name = hash_of(word)
        at = int(np.searchsorted(self.names, name))
        return at if at < len(self.names) and self.names[at] == name else -1

    def as_lists(self) -> tuple[dict, list, list, list]:
        """Numbers by name, edges, languages and gains, for many small look-ups."""
        return dict(zip(self.names.tolist(), range(len(self.names)))), self.edge.tolist(), self.lang.tolist(), self.gain.tolist()


def hash_of(word: str) -> int:
    """The word's hash as Spark's ``xxhash64`` gives it."""
    value = xxhash.xxh64_intdigest(word.encode(), 42)
    return value - (1 << 64) if value >> 63 else value


@dataclass
class Model:
    """Languages, and what is known of words and, by size, of character n-grams."""

    languages: list[str]
    words: Grams
    grams: dict[int, Grams]


def shares(sizes: dict[str, int], rows: int) -> dict[str, int]:
    """Deal ``rows`` out evenly; what a small language doesn't need goes to the larger ones."""
    dealt = {}
    for i, (lang, size) in enumerate(sorted(sizes.items(), key=lambda x: (x[1], x[0]))):
        dealt[lang] = min(size, (rows - sum(dealt.values())) // (len(sizes) - i))
    return dealt


def sample(docs: DataFrame, rows: int) -> DataFrame:
    """(lang, text) of at most ``rows`` different documents, shared out among the languages; the same on every run."""
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return docs.select("lang", "text")
    dealt = shares(sizes, rows)
    # A hash picks a few more rows than are dealt, so that only those are sorted.
    by_lang = lambda values: F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("lang")]
    part = by_lang({lang: min(1.0, (n + 5 * n ** 0.5 + 5) / sizes[lang]) for lang, n in dealt.items()})
    order = F.xxhash64("doc_id", "text")
    few = docs.select("doc_id", "lang", "text").where(F.pmod(order, F.lit(1 << 30)) < part * (1 << 30)).distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id", "text"))
    return few.withColumn("place", place).where(F.col("place") <= by_lang(dealt)).select("lang", "text")


def fit(docs: DataFrame, rows: int = 8_000) -> Model:
    """Learn from at most ``rows`` of the documents (doc_id, text, lang); rows without lang are left out.

    The rows are shared out among the languages, so that a rare one is learned beside a dominant one, and the model
    keeps every word and n-gram that they hold.
    """
    # Chosen rows lie together by language; counting them is work for all cores.
    train = sample(docs.where(F.col("lang").isNotNull()), rows).repartition(docs.sparkSession.sparkContext.defaultParallelism)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {lang: Counter() for lang in batch.lang.unique()}
            for lang, text in zip(batch.lang, batch.text):
                found[lang].update(LETTERS.findall((text or "").lower()))
            rows = [(word, lang, n) for lang, counts in found.items() for word, n in counts.items()]
            yield pd.DataFrame(rows, columns=["gram", "lang", "n"])

    counted = (train.mapInPandas(count, "gram string, lang string, n long")
               .groupBy("gram", "lang").agg(F.sum("n").alias("n")).persist())
    languages = sorted(r.lang for r in counted.select("lang").distinct().collect())
    number = F.array_position(F.array(*map(F.lit, languages)).cast("array<string>"), F.col("lang")) - 1

    def grams(table: DataFrame) -> Grams:
        return Grams(table.groupBy("gram", number.alias("lang")).agg(F.sum("n").alias("n")).toPandas(), len(languages))

    edged = counted.withColumn("gram", F.concat(F.lit(" "), "gram", F.lit(" ")))
    cut = lambda size: F.transform(F.sequence(F.lit(1), F.length("gram") - size + 1), lambda i: F.substring("gram", i, F.lit(size)))
    model = Model(languages, grams(counted.withColumn("gram", F.xxhash64("gram"))), {size: grams(edged.select("lang", "n", F.explode(cut(size)).alias("gram"))) for size in SIZES})
    counted.unpersist()
    return model


class WordScores(dict):
    """Row number of each word's scores by language; words are scored when first met, as many as fit the table."""

    def __init__(self, model: Model):
        super().__init__()
        most = max(20_000, min(200_000, 20_000_000 // max(1, len(model.languages))))
        self.model, self.table, self.used = model, np.zeros((most, len(model.languages)), np.float32), 0
        # A word has a few languages, and its n-grams as well, which plain lists add up faster than arrays.
        self.words, self.grams = model.words.as_lists(), {size: known.as_lists() for size, known in model.grams.items()}

    def make_room(self, words: int) -> None:
        """Forget all words if the table may be too small for this many more."""
        if self.used + words > len(self.table):
            self.clear()
            self.table[:] = 0
            self.used = 0

    def __missing__(self, word: str) -> int:
        scores, (known, edge, lang, gain) = self.table[self.used], self.words
        if (at := known.get(hash_of(word), -1)) >= 0:
            for i in range(edge[at], edge[at + 1]):
                scores[lang[i]] = gain[i]
        else:
            self.back_off(f" {word} ", scores)
        self[word] = self.used
        self.used += 1
        return self.used - 1

    def back_off(self, word: str, scores: np.ndarray) -> None:
        for size in SIZES:
            known, edge, lang, gain = self.grams[size]
            if found := [known[g] for i in range(len(word) - size + 1) if (g := word[i:i + size]) in known]:
                total = [0.0] * len(scores)
                for at in found:
                    for i in range(edge[at], edge[at + 1]):
                        total[lang[i]] += gain[i]
                scores[:] = total
                scores /= len(found)
                return


def score_text(text: str | None, words: WordScores) -> tuple[str, float]:
    """Most likely language and its probability; ``und`` and 0 if nothing is known of the text."""
    if not text or not words.model.languages or not any(map(str.isalpha, text)):
        return "und", 0.0
    total, found = np.zeros(len(words.model.languages)), LETTERS.findall(text.lower())
    for at in range(0, len(found), 10_000):  # fewer than the table has room for
        part = found[at:at + 10_000]
        words.make_room(len(part))
        total += words.table[np.fromiter(map(words.__getitem__, part), np.int64, len(part))].sum(axis=0, dtype=float)
    likely = np.exp((total - total.max()) / max(1, len(found)) ** 0.5)
    return words.model.languages[int(total.argmax())], float(likely.max() / likely.sum())


def detector(model: Model) -> Callable[[str], Column]:
    """A column function: struct (lang_pred, score) of a text column.

    ``und`` with score 0 stands for a null text, a text without a letter, and any text if the model
    has learned no language.
    """
    @F.pandas_udf("lang_pred string, score double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordScores(model)
        for batch in batches:
            yield pd.DataFrame([score_text(text, words) for text in batch], columns=["lang_pred", "score"])

    return detect
