"""Pipeline stages on documents with repeated rows, repeated ids and nulls. All texts are made up for the tests."""

import random
from collections import Counter

import corpus_pipeline

TEXTS = {name: " ".join(f"{name}{i * i % 101}" for i in range(200)) for name in "abc"}


def documents(spark):
    rows = [(5, "a"), (5, "a"), (5, "b"), (None, "c"), (7, "a"), (8, None), (9, "")]
    return spark.createDataFrame([(i, TEXTS.get(t, t), None, "s", 1, "x", "y") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, row string, copies string")


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark), "")
    assert kept.columns == corpus_pipeline.COLUMNS
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(5, TEXTS["a"]), (5, TEXTS["b"]), (None, TEXTS["c"]), (8, None)])


def test_mixing_stage_takes_as_many_copies_as_the_mix(spark):
    mixed = corpus_pipeline.mix_sources(spark, documents(spark), "")
    taken = Counter((r.doc_id, r.text) for r in mixed.collect())
    assert mixed.columns == corpus_pipeline.COLUMNS
    assert abs(sum(taken.values()) - 1.5 * 5) <= 0.5  # five texts of one size, 150% of their words
    assert taken[5, TEXTS["a"]] <= 4 and max(n for row, n in taken.items() if row != (5, TEXTS["a"])) <= 2
    assert not {(8, None), (9, "")} & set(taken)


def corpus(spark, folder):
    """600 labelled texts of which a sixth is toxic, each with a secret in every tenth, and odd rows."""
    rng = random.Random(4)
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=40) + ["vile", "rotten"] * (i % 6 == 0) + ["password=hunter22"] * (i % 10 == 1)) for i in range(600)]
    rows = [(i, text, "en", f"s{i % 3}", len(text)) for i, text in enumerate(texts)]
    rows += [rows[1], (None, texts[2], None, None, None), (700, None, None, None, None), (701, "", "en", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_toxicity_stage_drops_toxic_documents_only(spark, tmp_path):
    docs = corpus(spark, tmp_path)
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == corpus_pipeline.COLUMNS
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r.doc_id for r in docs.collect() if r.doc_id is None or r.doc_id >= 600 or r.doc_id % 6)


def test_secrets_stage_masks_and_keeps_every_row(spark, tmp_path):
    docs = corpus(spark, tmp_path)
    masked = corpus_pipeline.mask_secrets(spark, docs, str(tmp_path))
    want = Counter((r.doc_id, r.text and r.text.replace("password=hunter22", "[secret]")) for r in docs.collect())
    rows = masked.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == want
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)


def test_whole_run_packs_what_the_stages_keep(spark, tmp_path):
    corpus(spark, tmp_path)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows if r.doc_id is not None} <= {i for i in range(600) if i % 6}
    filled = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 2048 and len(filled) <= sum(filled.values()) / 2048 * 1.02 + 1
