"""Operators on document tables against plain Python versions. All texts are made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from chartlens.llm import languages, mixing, packing, ranks, simhash, toxicity

LONG = " ".join(f"w{i % 997}" for i in range(30_000))
ODD = [None, "", " \t\n", "one", "ONE", "three small words", "É é  ŝ", LONG, "a<|endoftext|>b  <|endoftext|> c", "tab\t\t x\x1c !\x1c y  "]


def documents(spark, texts, **columns):
    """Rows with columns that operators might use themselves."""
    rows = [(i, text, "x", *(values[i] for values in columns.values())) for i, text in enumerate(texts)]
    names = "".join(f", {name} string" for name in columns)
    return spark.createDataFrame(rows, f"doc_id long, text string, fp string{names}")


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i:i + 4]).encode(), 42).intdigest() for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits=4):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= bits:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(prints))]


def test_near_duplicates_match_a_plain_version(spark):
    rng = random.Random(1)
    base = [rng.choice("abcdefgh") + str(rng.randrange(50)) for _ in range(300)]
    near = [" ".join(w if rng.random() > 0.01 else "new" for w in base) for _ in range(60)]
    texts = ODD[:8] + near + [near[0]] * 20 + [" ".join(rng.choices(base, k=40)) for _ in range(60)]
    want = [plain_fingerprint(text) for text in texts]
    got = sorted(simhash.near_duplicates(documents(spark, texts)).collect())
    assert [row.fingerprint for row in got] == [f"{x:016x}" for x in want]
    assert [row.component_id for row in got] == plain_components(want)
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_links_connect_chains_and_cells_that_are_cut(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(64)]
    for _ in range(250):  # a chain: each print is close to an earlier one, few are close to the first
        prints.append(prints[-rng.randrange(1, min(4, len(prints) + 1))] ^ sum(1 << b for b in rng.sample(range(64), 4)))
    prints += [rng.getrandbits(64) for _ in range(100)]
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(x,) for x in signed], "fp long").distinct()
    from chartlens.llm.graph import components
    roots = dict(components(simhash.fingerprint_links(table, piece=5)).collect())
    groups, want = defaultdict(set), defaultdict(set)
    for x in signed:
        groups[roots.get(x, x)].add(x)
    for x, group in zip(signed, plain_components(prints)):
        want[group].add(x)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_packing_keeps_every_token_once(spark):
    folder = os.environ["TOKENIZER_DIR"]
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choices(["pack", "these", "words", "tightly", "0", "!?"], k=rng.randrange(1, 90))) for _ in range(300)]
    texts += [texts[-1]] * 5
    docs = documents(spark, texts)
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.packed_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), 64).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        places[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(texts):
        ids = np.array(coder.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and sum(r.length for r in own) == len(ids)
        assert all(r.length == 64 for r in own[1:]) and (len(own) == 1 or len(ids) > 64)
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own]
    for place in places.values():
        ends = np.cumsum([length for _, length in sorted(place)])
        assert [offset for offset, _ in sorted(place)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(places) <= 1.02 * sum(r.length for r in rows) / 64 + 1
    assert packing.packed_documents(documents(spark, []), capacity=64).count() == 0


def test_very_long_white_space_has_the_ids_of_the_other_library():
    folder = os.environ["TOKENIZER_DIR"]
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranks_ = packing.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    coder = packing.tiktoken.Encoding("test", pat_str=packing.SPLIT, mergeable_ranks=ranks_, special_tokens={packing.END_OF_TEXT: len(ranks_)})
    for text in ("a" + " " * 2_000_000 + "b  c", "x\u00a0" + " " * 150_000 + "\n\ty" + "\n" * 120_000 + "z", " " * 130_000, "\x1c" + "\t" * 110_000 + "\x1c!"):
        assert packing.encode(coder, text) == other.encode(text, add_special_tokens=False).ids


def test_sequences_come_close_to_the_bound():
    rng = np.random.default_rng(4)
    counts = np.bincount(np.clip(rng.lognormal(6, 1, 20_000), 1, 2048).astype(int), minlength=2049)
    plan = packing.plan_sequences(counts)
    packed = np.zeros_like(counts)
    for lengths, times in plan:
        assert times > 0 and sum(lengths) <= 2048
        np.add.at(packed, lengths, times)
    assert (packed == counts).all()
    assert sum(times for _, times in plan) <= 1.005 * (counts * np.arange(2049)).sum() / 2048 + 1


def test_ranks_number_every_group_without_gaps(spark):
    rows = [("hot", i) for i in range(500)] + [(f"g{i % 7}", i) for i in range(60)] + [("same", 1)] * 9
    table = spark.createDataFrame(rows, "g string, id long")
    found = defaultdict(list)
    for row in ranks.with_rank(table, ["g"], ["id"], "rank", rows_per_task=20).collect():
        found[row.g].append(row["rank"])
    assert {g: len(x) for g, x in found.items()} == Counter(g for g, _ in rows)
    assert all(sorted(x) == list(range(len(x))) for x in found.values())


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(5)
    plain, bad = [f"word{i}" for i in range(300)], ["vile", "rotten", "nasty"]
    texts, toxic = [], []
    for i in range(900):
        toxic.append(i % 4 == 0)
        texts.append(" ".join(rng.choices(plain, k=40) + (rng.choices(bad, k=2) if toxic[-1] else [])))
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i % 3] + [(5, None), (None, 1), (10**9, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    again = toxicity.fit(docs.repartition(7), labels)
    assert (model.index == again.index).all() and (model.weight == again.weight).all()
    scores = dict(docs.select("doc_id", toxicity.scorer(model)("text")).collect())
    held = [i for i in range(900) if i % 3 == 0]
    assert np.mean([(scores[i] >= 0.5) == toxic[i] for i in held]) > 0.97
    assert all(0 <= scores[i] <= 1 for i in scores) and scores[900] == scores[901] < 0.5
    empty = toxicity.fit(docs, labels.limit(0))
    assert {row[0] for row in docs.select(toxicity.scorer(empty)("text")).collect()} == {0.0}


def test_languages_on_held_out_rows(spark):
    rng = random.Random(6)
    parts = {"aa": ["tion", "the", "ing", "er"], "bb": ["keit", "sch", "ei", "und"], "cc": ["eau", "ois", "que", "é"]}
    langs = [rng.choice(list(parts)) for _ in range(400)]
    texts = [" ".join("".join(rng.choices(parts[lang], k=rng.randrange(1, 5))) for _ in range(12)) for lang in langs]
    docs = documents(spark, texts + ODD + ["1234 ½ !"], lang=langs + [None] * (len(ODD) + 1))
    detect = languages.detector(languages.fit(docs.where("doc_id % 2 = 0")))
    found = {row.doc_id: row.found for row in docs.select("doc_id", detect("text").alias("found")).collect()}
    assert np.mean([found[i].lang_pred == langs[i] for i in range(1, 400, 2)]) > 0.97
    assert [found[400 + i].lang_pred for i in (0, 1, 2, len(ODD))] == ["und"] * 4
    assert all(0 <= x.score <= 1 for x in found.values())
    nothing = languages.detector(languages.fit(docs.where("lang is null")))
    assert {row[0].lang_pred for row in docs.select(nothing("text")).collect()} == {"und"}


def test_a_rare_language_is_learned_beside_a_dominant_one(spark):
    """The words are made up: 3,000 texts of one language with many words, and 6 of another."""
    rng = random.Random(13)
    common = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(2000)]
    rare = ["".join(rng.choices("opqrstuv", k=6)) for _ in range(20)]
    texts = [" ".join(rng.choices(common, k=20)) for _ in range(3000)] + [" ".join(rng.choices(rare, k=20)) for _ in range(6)]
    docs = documents(spark, texts, lang=["common"] * 3000 + ["rare"] * 6)
    model = languages.fit(docs, rows=100)
    assert model.languages == ["common", "rare"] and all(model.words.find(word) >= 0 for word in rare)
    assert languages.score_text(" ".join(rare), languages.WordScores(model))[0] == "rare"
    assert languages.score_text(" ".join(common[:20]), languages.WordScores(model))[0] == "common"
    assert languages.sample(docs, 100).count() == 100
    assert languages.shares({"a": 3, "b": 1000, "c": 50}, 100) == {"a": 3, "c": 48, "b": 49}


def test_a_hundred_languages_keep_all_their_words(spark):
    """Each made-up language has words of its own, and 12 that it shares with all others."""
    rng = random.Random(15)
    shared = ["".join(rng.choices("aeiou", k=3)) for _ in range(12)]
    own = {f"l{i:02}": ["".join(rng.choices("bcdfghklmnprstvw", k=2)) + rng.choice("aeiou") + f"{chr(0x3b1 + i % 24)}{chr(0x430 + i // 4)}" for _ in range(40)] for i in range(100)}
    rows = [(lang, " ".join(rng.choices(own[lang], k=8) + rng.choices(shared, k=8))) for lang in own for _ in range(12)]
    docs = documents(spark, [text for _, text in rows], lang=[lang for lang, _ in rows])
    model = languages.fit(docs, rows=900)
    chosen = languages.sample(docs, 900).collect()
    assert {row.lang for row in chosen} == set(own) and all(model.words.find(word) >= 0 for row in chosen for word in row.text.split())
    scores = languages.WordScores(model)
    assert all(languages.score_text(" ".join(rng.choices(own[lang], k=5)), scores)[0] == lang for lang in own)


def test_scores_match_plain_log_frequencies(spark):
    """A known word counts by its mixed log frequency; one that is unknown by the mean of its longest known n-grams."""
    docs = documents(spark, ["aba aba cd", "aba ef ef ef"], lang=["x", "y"])
    scores = languages.WordScores(languages.fit(docs))
    mixed = lambda own, other: np.log(0.9 * own + 0.1 * (own + other) / 2) - np.log(0.1 * (own + other) / 2)
    assert scores.table[scores["aba"]] == pytest.approx([mixed(2 / 3, 1 / 4), mixed(1 / 4, 2 / 3)], rel=1e-5)
    assert scores.table[scores["cd"]] == pytest.approx([mixed(1 / 3, 0), 0], rel=1e-5)
    assert scores.table[scores["xef"]] == pytest.approx([0, mixed(1, 0)], rel=1e-5)  # its only known trigram is "ef "


def plain_targets(sizes, weights=(5, 2, 1), share=1.5):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free = {}, set(names)
    while free:
        left = share * sum(sizes.values()) - sum(target.values())
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        for s in over or free:
            target[s] = 2.0 * sizes[s] if over else level * weight[s]
        free -= over or free
    return target


def test_mix_meets_the_targets(spark):
    rng = random.Random(7)
    sources = [rng.choice(["a", "a", "a", "b", "c", "d", "é", "", None]) for _ in range(1500)]
    texts = [" ".join(["w"] * int(rng.lognormvariate(3, 1))) for _ in sources]
    texts[:9] = [None, "", " \t", LONG, "x", "x", "x", "x", "x"]
    docs = documents(spark, texts, source=sources)
    rows = {row.doc_id: row for row in mixing.mix_sources(docs).collect()}
    sizes = defaultdict(int)
    for text, source in zip(texts, sources):
        sizes[source] += len((text or "").split())
    want, got = plain_targets(sizes), defaultdict(int)
    for i, row in rows.items():
        assert row.size == len((texts[i] or "").split()) and row.source_size == sizes[sources[i]] and 0 <= row.copies <= 2
        assert row.target == pytest.approx(want[sources[i]])
        got[sources[i]] += row.copies * row.size
    # Whole copies can miss a target by half the largest document, which only matters beside the very long text.
    miss = {s: abs(got[s] - want[s]) for s in want}
    assert len(rows) == len(texts) and all(miss[s] <= (15_000 if s == sources[3] else 0.01 * want[s] + 2) for s in want)
    assert rows == {row.doc_id: row for row in mixing.mix_sources(docs.repartition(5)).collect()}
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mix_sources(docs.where("doc_id < 2")).agg({"copies": "sum"}).first()[0] == 0
