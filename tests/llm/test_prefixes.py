"""Prefix tries against a plain version. All conversations are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pandas as pd
import pytest

from chartlens.llm import prefixes


def plain_trie(convs):
    """{prefix: (conv_id, parent's conv_id, members, children, leaves, saved, digest of ends)}"""
    members = defaultdict(list)
    for conv, path in sorted(convs.items()):
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(conv)
    below = defaultdict(list)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    rows = []
    for node, own in members.items():
        children = [x for x in below[node] if len(x) == len(node) + 1]
        leaves = sum(len(below[x]) == 1 for x in below[node])
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below[node] if x)
        ends = ",".join(str(c) for c in own if len(convs[c]) == len(node))
        rows.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children), leaves, saved, sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard", [7, 4096])
def test_trie_matches_a_plain_version(spark, shard):
    rng = random.Random(20)
    convs, rows = {}, []
    for conv in rng.sample(range(-50, 10**6), 300):
        path = [(rng.choice(["user", ""]), rng.choice(["", "é😀", "hello"])) for _ in range(rng.choice([0, 1, 2, 3, 5]))]
        convs[conv] = path
        rows += [(conv, i or None, role or None, text or None, b"x", 5) for i, (role, text) in enumerate(path)]
    convs[3] = [("user", f"turn {i}") for i in range(700)]
    rows += [(3, i, "user", f"turn {i}", b"x", 5) for i in range(700)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "no id", b"x", 5)], "conv_id long, turn long, role string, text string, key binary, depth int")
    ids = spark.createDataFrame([(conv,) for conv in convs], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")  # conversations span batches
    try:
        got = prefixes.prefix_trie(table, ids, shard).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got), key=str) == plain_trie(convs)


def test_shards_hold_whole_conversations():
    ids = [0] * 4 + [1] * 25 + [2, 3, 4, 5, 6, 6, 6, 7]
    table = pd.DataFrame({"conv_id": ids, "row": range(len(ids))})
    for size in (1, 2, 5, 100):
        cut = list(prefixes.shards((table.iloc[at:at + size] for at in range(0, len(ids), size)), 3, 10))
        assert pd.concat(cut).row.tolist() == list(range(len(ids)))
        assert [part.conv_id.unique().tolist() for part in cut] == [[0, 1], [2, 3, 4], [5, 6, 7]]


def test_empty_and_equal_conversations(spark):
    table = spark.createDataFrame([(i, 0, "user", "same") for i in range(50)] * 2, "conv_id long, turn long, role string, text string")
    got = sorted(map(tuple, prefixes.prefix_trie(table).collect()), key=str)
    assert got == plain_trie({i: [("user", "same")] * 2 for i in range(50)})
    assert prefixes.prefix_trie(table.limit(0)).count() == 0
