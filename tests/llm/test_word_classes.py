"""The class-based language model against plain counts. All texts are made up for the tests."""

import math
import random
from collections import Counter

import pytest

from chartlens.llm import word_classes

LANGUAGES = {"a": ["da", "le", "mi", "ro"], "b": ["keth", "scho", "grum", "pfin"]}


def made_up(rng, n):
    """Texts of two languages; their words never mix."""
    words = {name: ["".join(rng.choices(parts, k=k)) for k in (1, 2, 3, 4) for _ in range(60)] for name, parts in LANGUAGES.items()}
    texts = [" ".join(rng.choices(words[rng.choice("ab")], k=rng.randrange(1, 60))) for _ in range(n)]
    return texts + [None, "", " \t\n", "É One one ONE\x1cx", "new" * 20_000, "unseen ledale " * 5000]


def tokens(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lower = lower.replace(space, " ")
    return [*filter(None, lower.split(" ")), "<end>"]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = made_up(random.Random(30), 400)
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, word string, n int")
    return texts, docs, docs.where("doc_id % 4 != 0")


@pytest.mark.parametrize("head", [40, 10_000])
def test_counts_match_a_plain_version(corpus, head):
    texts, docs, train = corpus
    model, counts = word_classes.fit(train, words=30, endings=10, classes=4, head=head, rounds=4)
    seen = Counter(token for i, text in enumerate(texts) if i % 4 for token in tokens(text))
    whole = sum(seen.values())
    rows = word_classes.score_texts(docs, model, counts).collect()
    assert len(rows) == len(texts) and model.tokens == whole
    for row in rows:
        found = tokens(texts[row.doc_id])
        assert row.n_tokens == len(found) and row.n_known == sum(seen[t] > 0 for t in found)
        assert row.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (whole + len(seen) + 1)) for t in found))
    held = [row for row in rows if row.doc_id % 4 == 0]
    assert sum(row.score for row in held) > sum(row.base_score for row in held) + 0.15 * sum(row.n_tokens for row in held)


def test_probabilities_of_all_next_words_sum_to_one(spark, corpus):
    texts, _, train = corpus
    model, counts = word_classes.fit(train, words=30, endings=10, classes=4, rounds=4)
    seen = sorted({token for i, text in enumerate(texts) if i % 4 for token in tokens(text)} - {"<end>"})
    # Of the words that no text has, one stands for each ending that is a type of its own, and one for all other endings.
    unseen = ["zzzzzz" + int(e).to_bytes(3, "little").decode() for e in model.types.endings if int(e) >> 16] + ["@@@@@@@"]
    short = sum(int(e) >> 16 == 0 for e in model.types.endings)
    first = "dale"
    nexts = spark.createDataFrame([(i, f"{first} {word}") for i, word in enumerate(seen + unseen)] + [(-1, first)], "doc_id long, text string")
    scores = {row.doc_id: row.score for row in word_classes.score_texts(nexts, model, counts).collect()}
    kind = model.types.lookup()
    place = lambda word: model.classes[kind[word.encode()]]
    end = model.classes[kind[b""]]
    only = scores.pop(-1) - model.follow[place(first), end] - model.emit[kind[b""]]
    after = {i: score - only - model.follow[place((seen + unseen)[i]), end] - model.emit[kind[b""]] for i, score in scores.items()}
    total = sum(10 ** x for x in after.values()) + 10 ** (model.follow[place(first), end] + model.emit[kind[b""]])
    assert not short and total == pytest.approx(1)


def test_odd_tables(spark, corpus):
    _, docs, train = corpus
    model, counts = word_classes.fit(train, words=30, endings=10, classes=4, rounds=1)
    assert word_classes.score_texts(docs.limit(0), model, counts).count() == 0
    again = spark.createDataFrame([(None, "da da"), (1, "da da"), (1, "da da")], "doc_id long, text string")
    rows = word_classes.score_texts(again, model, counts).collect()
    assert len({row.score for row in rows}) == 1 and sorted(str(row.doc_id) for row in rows) == ["1", "1", "None"]
    nothing, counts = word_classes.fit(train.limit(0), rounds=1)
    row = word_classes.score_texts(again, nothing, counts).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score <= 0
