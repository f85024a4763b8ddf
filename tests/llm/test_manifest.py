"""Manifests against a plain version. All rows are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from chartlens.llm import manifest


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The top, and for each leaf its siblings (left, right) on every level."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for path, i in zip(paths, at):
            run = i // 3 * 3
            path.append(("".join(level[run:i]), "".join(level[i + 1:run + 3])))
        level, at = [H(*level[i:i + 3]) for i in range(0, len(level), 3)], [i // 3 for i in at]
    return level[0], paths


def plain_leaf(row):
    return H(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


@pytest.mark.parametrize("sizes", [[1], [2], [1, 1, 1, 1], [27, 28, 1, 3], [800, 100, 2]])
def test_manifest_matches_a_plain_version(spark, sizes):
    rng = random.Random(sum(sizes))
    names = [None, "", "a", "é"]
    rows = [(i, names[s], rng.choice([None, "", "text\n\n", "😀 long " * 500])) for s, n in enumerate(sizes) for i in rng.sample(range(10**6), n)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, source string, text string, tree string, count int")
    leaves = table.select("doc_id", "source", manifest.leaf_digest(["doc_id", "source", "text"]).alias("leaf"))
    got = manifest.with_proofs(leaves.repartition(5), "source", ["doc_id"])
    got = got.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).withColumn("proof", manifest.proof_digest(F.col("path"))).collect()
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups[row[1]].append(row)
    trees = {name: plain_tree([plain_leaf(row) for row in group]) for name, group in groups.items()}
    root, above = plain_tree([top for top, _ in trees.values()])
    want = {row[0]: (plain_leaf(row), trees[name][0], path + upper)
            for (name, group), upper in zip(groups.items(), above) for row, path in zip(group, trees[name][1])}
    assert {row.doc_id: (row.leaf, row.subroot, [tuple(s) for s in row.path]) for row in got} == want
    assert len(got) == len(rows) and all(row.root == row.folded == root for row in got)
    assert all(row.proof == H(*(x for step in want[row.doc_id][2] for x in step)) for row in got)


def test_repeated_rows_and_changed_rows(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (None, "b"), (None, None), (2, None)] * 20
    table = spark.createDataFrame(rows, "doc_id long, source string")
    proved = manifest.with_proofs(table.withColumn("leaf", manifest.leaf_digest(["doc_id", "source"])), "source", ["doc_id"])
    changed = manifest.leaf_digest([F.col("doc_id") + 1, "source"])
    got = proved.select((manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")).alias("same"), "doc_id",
                        (manifest.fold(changed, F.col("path")) == F.col("root")).alias("changed")).collect()
    assert len(got) == len(rows) and all(row.same and row.changed == (row.doc_id is None) for row in got)
    assert manifest.with_proofs(table.limit(0).withColumn("leaf", F.lit("x")), "source", ["doc_id"]).count() == 0
