"""Text probabilities from a class-based bigram model.

Words fall into types: the most frequent words are types of their own, all others share the type of their last
bytes. Exchange clustering puts the types into classes. A text's probability is that of each class after the one
before it, of the type within its class, and of the word within its type. All counts come from all training texts;
only tables whose size is a parameter reach the driver or are broadcast.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.llm.storage import stored

#: Types that are single words, types that are endings, classes, and words whose counts are broadcast.
WORDS, ENDINGS, CLASSES, HEAD = 3_000, 3_000, 64, 300_000
#: What a count loses to the words of its type that training texts lack, and the weight of class frequencies.
DISCOUNT, SMOOTHING = 0.6, 20.0
#: Hash of the token that ends every text; no word is empty.
END = xxhash.xxh64_intdigest(b"") - (1 << 64)
#: Rows that a task holds before it passes them on.
HELD = 500_000


def words_of(text: str | None) -> list[bytes]:
    """Words, runs of anything but ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def word_hash(word: bytes) -> int:
    value = xxhash.xxh64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


def ending(word: bytes) -> int:
    """The last three bytes as a number."""
    return int.from_bytes(word[-3:], "little")


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, ending, n) of every word, by its hash, and of the end token in all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()

        def rows() -> pd.DataFrame:
            table = pd.DataFrame({"word": list(map(word_hash, counts)), "ending": list(map(ending, counts)), "n": list(counts.values())}, dtype="int64")
            counts.clear()
            return table

        for batch in batches:
            for text in batch.text:
                counts.update(words_of(text))
                counts[b""] += 1
                if len(counts) > HELD:
                    yield rows()
        yield rows()

    return docs.select("text").mapInPandas(count, "word long, ending long, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Types:
    """Which type a word has: its own, that of its ending, or 0."""

    words: np.ndarray
    endings: np.ndarray

    def __len__(self) -> int:
        return 1 + len(self.words) + len(self.endings)

    def shared(self, kind: np.ndarray) -> np.ndarray:
        """Whether each type can hold several words."""
        return (kind == 0) | (kind > len(self.words))

    def lookup(self) -> dict[bytes, int]:
        """A dictionary that finds the type of each word when it is first met."""
        words = {word: 1 + i for i, word in enumerate(self.words.tolist())}
        endings = {word: 1 + len(words) + i for i, word in enumerate(self.endings.tolist())}
        return Cached(lambda word: words.get(word_hash(word)) or endings.get(ending(word), 0))


class Cached(dict):
    """Values of a function of words; they are forgotten when there are too many."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, word: bytes):
        if len(self) > HELD:
            self.clear()
        self[word] = value = self.find(word)
        return value


def type_pairs(docs: DataFrame, types: Types) -> DataFrame:
    """(first, second, n): how often each type follows another one; every text starts behind an end token."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        type_of, size, held, rows = types.lookup(), len(types), [], 0

        def table() -> pd.DataFrame:
            pairs, n = np.unique(np.concatenate(held) if held else np.zeros(0, np.int64), return_counts=True)
            return pd.DataFrame({"first": pairs // size, "second": pairs % size, "n": n})

        for batch in batches:
            for text in batch.text:
                found = [b"", *words_of(text), b""]
                at = np.fromiter(map(type_of.__getitem__, found), np.int64, len(found))
                held.append(at[:-1] * size + at[1:])
                rows += len(at)
                if rows > 8 * HELD:
                    yield table()
                    held, rows = [], 0
        yield table()

    return docs.select("text").mapInPandas(count, "first long, second long, n long").groupBy("first", "second").agg(F.sum("n").alias("n"))


def near_classes(pairs: DataFrame, classes: np.ndarray, number: int) -> DataFrame:
    """(cell, n): how often each type stands before (first half of a type's cells) and behind each class."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(classes) * 2 * number, np.int64)
        for batch in batches:
            first, second, n = (batch[c].to_numpy() for c in ("first", "second", "n"))
            np.add.at(total, first * 2 * number + classes[second], n)
            np.add.at(total, second * 2 * number + number + classes[first], n)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"cell": found, "n": total[found]})

    return pairs.mapInPandas(add, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))


def with_contexts(pairs: DataFrame, classes: np.ndarray, number: int, learn, schema: str) -> pd.DataFrame:
    """What ``learn`` makes of the matrix of ``near_classes``, whose size the numbers of types and classes fix, in one task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(len(classes) * 2 * number)
        for batch in batches:
            np.add.at(table, batch["cell"].to_numpy(), batch["n"].to_numpy())
        yield learn(table.reshape(len(classes), 2 * number))

    found = near_classes(pairs, classes, number).repartition(1).mapInPandas(run, schema).toPandas()
    return found if len(found) else next(run(iter(())))  # a table without rows starts no task


def transitions(near: np.ndarray, classes: np.ndarray, number: int) -> np.ndarray:
    """How often each class follows another one."""
    table = np.zeros((number, number))
    np.add.at(table, classes, near[:, :number])
    return table


def exchange(near: np.ndarray, classes: np.ndarray, number: int, turn: int) -> np.ndarray:
    """Move every other type, the frequent ones first, to the class where the texts become most likely.

    The gain of a move is the change of the sum of n log n over class pairs, less that over classes before and
    behind, with the neighbours' classes held fixed.
    """
    weigh = lambda x: x * np.log(np.maximum(x, 1.0))
    table, classes = transitions(near, classes, number), classes.copy()
    ahead, behind = table.sum(axis=1), table.sum(axis=0)
    order = np.argsort(-near.sum(axis=1), kind="stable")
    for i in order[turn % 2::2]:
        after, before = near[i, :number], near[i, number:]
        if not after.any() and not before.any():
            continue
        own, x, y = classes[i], np.flatnonzero(after), np.flatnonzero(before)
        table[own, x] -= after[x]
        table[y, own] -= before[y]
        ahead[own] -= after.sum()
        behind[own] -= before.sum()
        gain = ((weigh(table[:, x] + after[x]) - weigh(table[:, x])).sum(axis=1) + (weigh(table[y] + before[y, None]) - weigh(table[y])).sum(axis=0)
                - weigh(ahead + after.sum()) + weigh(ahead) - weigh(behind + before.sum()) + weigh(behind))
        classes[i] = own = int(gain.argmax())
        table[own, x] += after[x]
        table[y, own] += before[y]
        ahead[own] += after.sum()
        behind[own] += before.sum()
    return classes


@dataclass
class Model:
    """What scoring needs: classes of types, log10 probabilities, and counts of the most frequent words."""

    types: Types
    classes: np.ndarray
    follow: np.ndarray
    emit: np.ndarray
    unseen: np.ndarray
    head: np.ndarray
    head_counts: np.ndarray
    texts: int
    tokens: int
    words: int


def most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """(word, n) of the words above some count, at most ``most`` of them, frequent ones first.

    A histogram of logarithms finds that count, so no task passes on more than it has to.
    """
    level = F.floor(F.log2("n") * 8)
    least, total = np.inf, 0
    for found, number in sorted(counts.groupBy(level).count().collect(), reverse=True):
        total += number
        if total > most:
            break
        least = found
    return counts.where(level >= least).select("word", "n").toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def fit(docs: DataFrame, words: int = WORDS, endings: int = ENDINGS, classes: int = CLASSES, head: int = HEAD, rounds: int = 10) -> tuple[Model, DataFrame]:
    """The model of all texts of ``docs`` (text), and the table (word, ending, n) of all their words; null counts as empty.

    ``words`` and ``endings`` bound the types, and with ``classes`` what each round of the clustering brings to
    the driver. The counts of the ``head`` most frequent words are part of the model; the others stay in the table.
    """
    counts = stored(word_counts(docs), "word-counts")
    tokens, distinct, texts = counts.agg(F.sum("n"), F.count(F.lit(1)), F.sum(F.when(F.col("word") == END, F.col("n")))).first()
    frequent = most_frequent(counts.where(F.col("word") != END), head)
    own = np.append(END, frequent.word[:words])
    chosen = docs.sparkSession.createDataFrame(pd.DataFrame({"word": own}), "word long")
    by_ending = stored(counts.join(F.broadcast(chosen), "word", "left_anti").groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")), "endings")
    common = by_ending.orderBy(F.desc("n"), "ending").limit(endings).toPandas()
    rest = by_ending.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    types = Types(own, common.ending.to_numpy())
    # Each type that words share holds one word more: all those that training texts lack.
    size = np.concatenate([[rest[0] - common.n.sum() + 1, max(texts or 0, 1)], frequent.n[:words], common.n + 1]).astype(float)
    kinds = np.concatenate([[rest[1] - common.words.sum()], np.zeros(len(own)), common.words])

    pairs = stored(type_pairs(docs, types), "type-pairs")
    place = np.empty(len(types), np.int64)
    place[np.argsort(-size, kind="stable")] = np.arange(len(types)) % classes
    for turn in range(rounds):
        learn = lambda near: pd.DataFrame({"place": exchange(near, place, classes, turn)})
        place = with_contexts(pairs, place, classes, learn, "place long").place.to_numpy()
    flat = lambda near: pd.DataFrame({"n": transitions(near, place, classes).ravel()})
    table = with_contexts(pairs, place, classes, flat, "n double").n.to_numpy().reshape(classes, classes)
    class_size = np.bincount(place, size, classes)
    follow = (table + SMOOTHING * class_size / class_size.sum()) / (table.sum(axis=1, keepdims=True) + SMOOTHING)
    with np.errstate(divide="ignore"):  # classes may be empty; no word is in them
        # A shared type's size cancels out against that of its words.
        emit = np.log10(np.where(types.shared(np.arange(len(types))), 1, size) / class_size[place])
        follow = np.log10(follow)
    order = np.argsort(frequent.word)
    return Model(types, place, follow, emit, np.log10(DISCOUNT * kinds + 1), frequent.word.to_numpy()[order],
                 frequent.n.to_numpy()[order], int(texts or 0), int(tokens or 0), int(distinct)), counts


def score_texts(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every row of ``docs`` (doc_id, text).

    ``score`` is the model's log10 probability of the text with its end. Words that training texts lack count as
    one word for each ending. ``base_score`` is that of single words with one added to each count. A null text
    counts as empty, and repeated rows are scored apart. With a model of no text, unknown
    words are all there is.
    """
    columns = "row long, doc_id long, n_tokens long, n_known long, base double, score double, word array<long>, times array<long>, unseen array<double>"

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        type_of = model.types.lookup()

        def find(word: bytes) -> int:
            """The word's type and, above 24 bits, its count; 0 if only the table knows that."""
            value = word_hash(word)
            at = int(np.searchsorted(model.head, value))
            known = at < len(model.head) and model.head[at] == value
            return type_of.find(word) | (int(model.head_counts[at]) if known else 0) << 24

        facts, end = Cached(find), model.classes[type_of[b""]]
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(batch.row, batch.doc_id, batch.text):
                found = words_of(text)
                fact = np.fromiter(map(facts.__getitem__, found), np.int64, len(found))
                kind, count = np.append(fact & (1 << 24) - 1, type_of[b""]), fact >> 24
                place = model.classes[kind]
                total = model.follow[np.append(end, place[:-1]), place].sum() + model.emit[kind].sum()
                total += np.log10(count[(count > 0) & model.types.shared(kind[:-1])] - DISCOUNT).sum()
                rare = np.flatnonzero(count == 0)
                words, first, times = np.unique(np.array([word_hash(found[i]) for i in rare.tolist()], np.int64), return_index=True, return_counts=True)
                rows.append((row, doc_id, len(kind), int((count > 0).sum()), np.log10(count[count > 0] + 1.0).sum(), total,
                             words, times, model.unseen[kind[rare[first]]]))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])
            yield out.astype({"doc_id": "Int64"})

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    scored = stored(texts.mapInPandas(score, columns), "scores")
    rare = scored.select("row", F.inline(F.arrays_zip("word", "times", "unseen")))
    seen = F.col("n").isNotNull()
    added = rare.join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.when(seen, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.when(seen, F.col("times") * F.log10(F.col("n") + 1)).otherwise(0.0)).alias("more_base"),
        F.sum(F.col("times") * F.when(seen, F.log10(F.col("n") - DISCOUNT)).otherwise(F.col("unseen"))).alias("more_score"))
    plus = lambda column: F.col(column) + F.coalesce(F.col(f"more_{column}"), F.lit(0))
    # Every text ends with the end token, which is known if there was any training text.
    end = int(model.tokens > 0)
    ends = float(np.log10(model.texts + 1))
    whole = float(np.log10(model.tokens + model.words + 1))
    return (scored.withColumnRenamed("n_known", "known").drop("word", "times", "unseen").join(added, "row", "left")
            .select("doc_id", "n_tokens", (plus("known") + end).alias("n_known"),
                    (plus("base") + ends - F.col("n_tokens") * whole).alias("base_score"), plus("score").alias("score")))
