"""The corpus queries: folds, digests and whole numbers against plain Python. All texts are made up for the tests."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest

from chartlens.llm import queries

PROSE = {"en": ["the", "river", "house", "slowly", "green"], "fi": ["talo", "joki", "vihreä", "hitaasti", "ja"]}


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def texts():
    """doc_id -> (text, language, toxic); ids have gaps, and odd texts come last."""
    rng, rows = random.Random(11), {}
    for i in range(600):
        lang, toxic = ("en", "fi")[i % 2], i % 5 == 0
        rows[3 * i] = " ".join(rng.choices(PROSE[lang], k=30) + ["vile", "rotten"] * toxic), lang, toxic
    return rows | {5000 + i: (text, None, None) for i, text in enumerate([None, "", " \n", "12 34", "The  RIVER"])}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, lang, f"s{i % 4}" if i % 7 else None, len(text or "")) for i, (text, lang, _) in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(toxic)) for i, (_, _, toxic) in texts.items() if toxic is not None]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_toxicity_holds_a_fifth_out(spark, folder, texts):
    got = {r.doc_id: r for r in queries.toxic_documents(spark, folder).collect()}
    assert got.keys() == texts.keys()
    assert all(r.held_out == (fold(i, 5) == 0) and r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for i, r in got.items())
    held = [i for i, (_, _, toxic) in texts.items() if toxic is not None and fold(i, 5) == 0]
    assert all(got[i].predicted == texts[i][2] for i in held) and len(held) > 80


def test_languages_hold_a_third_out(spark, folder, texts):
    got = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert got.keys() == texts.keys() and all(r.held_out == (fold(i, 3) == 1) for i, r in got.items())
    assert all(got[i].lang_pred == lang for i, (_, lang, _) in texts.items() if lang)
    assert [got[5000 + i].lang_pred for i in range(5)] == ["und"] * 4 + ["en"]


def test_text_probabilities_count_training_texts(spark, folder, texts):
    def tokens(text):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split() + [None]

    counts = Counter(token for i, (text, _, _) in texts.items() if fold(i, 7) != 2 for token in tokens(text))
    total = sum(counts.values())
    for row in queries.text_probabilities(spark, folder).collect():
        own = tokens(texts[row.doc_id][0])
        assert (row.held_out, row.n_tokens, row.train_tokens) == (fold(row.doc_id, 7) == 2, len(own), total)
        assert row.n_known == sum(token in counts for token in own)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        assert row.score <= 0


def test_source_mix_takes_whole_copies(spark, folder, texts):
    rows = queries.source_mix(spark, folder).collect()
    sizes = {i: len((text or "").split()) for i, (text, _, _) in texts.items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    taken, targets = Counter(), {}
    for row in rows:
        assert row.taken in (0, row["size"], 2 * row["size"])
        source = f"s{row.doc_id % 4}" if row.doc_id % 7 else None
        taken[source] += row.taken
        targets[source] = row.target
        assert row.target <= 2 * row.source_size + 1e-6
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[source] - target) <= 40 for source, target in targets.items())


def test_secret_digests(spark, tmp_path):
    """Made-up credentials; the second text has an emoji before them, which counts as one character."""
    texts = {1: "password = hunter22 and AKIA" + "B" * 16, 2: "🙂 token: abc123 " + "0f" * 12, 3: "secret=short", 4: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.secret_spans(spark, str(tmp_path)).collect()}
    spans = {1: "assign:0:19,access:24:44", 2: "assign:2:15,hex:16:40", 3: "", 4: ""}
    assert {i: r.spans for i, r in got.items()} == spans
    assert all(r.base_sha256 == hashlib.sha256(spans[i].encode()).hexdigest() for i, r in got.items())
    assert [(r.n_assign, r.n_access, r.n_hex) for _, r in sorted(got.items())] == [(1, 1, 0), (1, 0, 1), (0, 0, 0), (0, 0, 0)]


def test_vector_searches(spark, tmp_path):
    """Components are floored to 256ths for exact search; null, non-finite and (for near search) zero vectors take no part."""
    rng = random.Random(2)
    vectors = {i: [rng.uniform(-1, 1) for _ in range(6)] for i in range(240)}
    odd = {300: None, 350: [None] + [1.0] * 5, 400: [float("nan")] * 6, 450: [float("inf")] * 6}
    spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")

    def nearest(rows, step, k):
        product = lambda a, b: math.fsum(x * y for x, y in zip(rows[a], rows[b]))
        return {a: sorted((-product(a, b), b) for b in rows if b != a)[:k] for a in rows if a % step == 0}

    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    exact = {(r.query_id, r["rank"]): (-r.score, r.vec_id) for r in queries.exact_neighbours(spark, str(tmp_path)).collect()}
    assert exact == {(a, i + 1): pair for a, found in nearest(whole, 50, 5).items() for i, pair in enumerate(found)}
    near = {(r.query_id, r.vec_id) for r in queries.near_neighbours(spark, str(tmp_path)).collect()}
    wanted = {(a, b) for a, found in nearest(vectors, 20, 20).items() for _, b in found}
    assert len(near) == len(wanted) and len(near & wanted) >= 0.9 * len(wanted)
