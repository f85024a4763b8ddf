"""A Merkle manifest of a dataset: one digest that stands for all rows, and a short proof for each row.

Rows are leaves of one tree for each group, and the trees' tops are leaves of the tree above them. Conditional
aggregates spread the children of a parent into one column for each slot: all columns together give the parent's
digest, and all but a child's own column are its siblings. One aggregation serves ``LEVELS`` levels of the tree.
Digests are SHA-256 in lower-case hexadecimal text, and parents hash the text of their children.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.llm.storage import stored
from chartlens.operators.lookup import bounded_broadcast

FANOUT, LEVELS = 3, 3
#: Children that one aggregation spreads into columns.
WIDTH = FANOUT ** LEVELS
PATH = "array<struct<left:string,right:string>>"


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """Digest of a row: each value as its number of UTF-8 bytes, a colon and the value, or ``-`` for null."""
    def part(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def in_order(rows: DataFrame, order: Sequence[str], place: str) -> DataFrame:
    """Store the rows in the given order, nulls first, and number them from 0.

    Rows are cut into ranges, each sorted by one task; a range starts where the earlier ones end. Rows that are
    equal in ``order`` are spread by where they were read, so they need not fit one task.
    """
    spread = rows.withColumn("_from", F.spark_partition_id())
    sorted_rows = stored(spread.repartitionByRange(*order, "_from").sortWithinPartitions(*order)
                         .withColumn("_row", F.monotonically_increasing_id()), "ordered").drop("_from")
    ranges = sorted_rows.groupBy(F.shiftright("_row", 33).alias("_range")).agg(F.count(F.lit(1)).alias("n")).collect()
    starts, total = [], 0
    for number, n in sorted(ranges):  # one row for each task of the sort
        starts.append((number, total))
        total += n
    before = rows.sparkSession.createDataFrame(starts, "_range long, _start long")
    inside = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return (sorted_rows.withColumn("_range", F.shiftright("_row", 33)).join(F.broadcast(before), "_range")
            .withColumn(place, F.col("_start") + inside).drop("_range", "_row", "_start"))


def count_at(level: int) -> Column:
    """How many nodes a tree with ``count`` of them has so many levels higher."""
    return F.ceil(F.col("count") / F.lit(FANOUT ** level))


def parents(nodes: DataFrame) -> DataFrame:
    """(tree, place, count, nodes, digest) of every ``WIDTH`` consecutive nodes (tree, place, count, digest).

    ``nodes`` holds the digests level by level, those of the children first. A tree that has come down to one
    node keeps its digest.
    """
    slot = F.pmod("place", F.lit(WIDTH))
    spread = [F.max(F.when(slot == i, F.col("digest"))).alias(f"n0_{i}") for i in range(WIDTH)]
    table = nodes.groupBy("tree", F.floor(F.col("place") / WIDTH).alias("place"), "count").agg(*spread)
    for level in range(LEVELS):
        made = []
        for i in range(FANOUT ** (LEVELS - level - 1)):
            run = [F.col(f"n{level}_{FANOUT * i + j}") for j in range(FANOUT)]
            whole = F.sha2(F.concat_ws("", *run), 256)  # slots behind the tree's last node are null and add nothing
            made.append(F.when(count_at(level) == 1, run[0]).when(run[0].isNotNull(), whole).alias(f"n{level + 1}_{i}"))
        table = table.select("*", *made)
    levels = [F.array(*[f"n{level}_{i}" for i in range(FANOUT ** (LEVELS - level))]) for level in range(LEVELS)]
    return table.select("tree", "place", count_at(LEVELS).alias("count"), F.array(*levels).alias("nodes"),
                        F.col(f"n{LEVELS}_0").alias("digest"), F.col("count").alias("children"))


def with_path(children: DataFrame, above: DataFrame) -> DataFrame:
    """Add ``path``, the siblings to the left and right on every level up to the top of the tree."""
    def step(level: int) -> Column:
        at = F.floor(F.pmod("place", F.lit(WIDTH)) / FANOUT ** level).cast("int")
        own, row = F.pmod(at, F.lit(FANOUT)), F.col("_nodes")[level]
        left = F.array_join(F.slice(row, at - own + 1, own), "")
        right = F.array_join(F.slice(row, at + 2, FANOUT - 1 - own), "")
        single = F.ceil(F.col("_children") / F.lit(FANOUT ** level)) == 1
        return F.when(single, F.array().cast(PATH)).otherwise(F.array(F.struct(left.alias("left"), right.alias("right"))))

    block = above.select("tree", F.col("place").alias("_block"), F.col("nodes").alias("_nodes"), F.col("children").alias("_children"), F.col("path").alias("_above"))
    joined = children.withColumn("_block", F.floor(F.col("place") / WIDTH)).join(block, ["tree", "_block"])
    return joined.withColumn("path", F.concat(*map(step, range(LEVELS)), "_above")).drop("_block", "_nodes", "_children", "_above")


def prove(nodes: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """``nodes`` (tree, place, count, digest, ...) with their path, and the (tree, digest) of every tree's top.

    ``largest`` is the number of nodes of the largest tree. Every round leaves one node of ``WIDTH``.
    """
    rounds, level = [], nodes
    while largest > 1:
        level = stored(parents(level), "manifest-nodes")
        rounds.append(level)
        largest = -(-largest // WIDTH)
    if not rounds:
        return nodes.withColumn("path", F.array().cast(PATH)), nodes.select("tree", "digest")
    above = rounds[-1].withColumn("path", F.array().cast(PATH))
    for lower in reversed(rounds[:-1]):
        above = with_path(lower, above)
    return with_path(nodes, above), level.select("tree", "digest")


def with_proofs(leaves: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row of ``leaves``, which has its digest in ``leaf``.

    Each value of ``group``, null included, has a tree of its own over its rows in the given order, nulls first;
    ``subroot`` is its top. The subroots, in order of group, make the tree whose top is ``root``. Runs of
    ``FANOUT`` nodes become one parent; the last run may be shorter. ``path`` leads from the leaf to the root. Rows
    that are equal in ``order`` keep places of their own. An empty table gives an empty result.
    """
    placed = in_order(stored(leaves, "leaves"), [group, *order, leaf], "_place")
    trees = stored(placed.groupBy(F.col(group).alias("_group")).agg(F.min("_place").alias("tree"), F.count(F.lit(1)).alias("count")), "trees")
    largest = trees.agg(F.max("count")).first()[0] or 0
    nodes = (placed.join(bounded_broadcast(trees), placed[group].eqNullSafe(trees["_group"])).drop("_group")
             .withColumn("place", F.col("_place") - F.col("tree")).withColumn("digest", F.col(leaf)).drop("_place"))
    proved, tops = prove(nodes, largest)
    # Trees are named by the place of their first leaf, so they ascend with their groups.
    groups = stored(in_order(tops.withColumnRenamed("tree", "_tree"), ["_tree"], "place"), "subroots")
    number = groups.count()
    upper, top = prove(groups.withColumn("tree", F.lit(0).cast("long")).withColumn("count", F.lit(number).cast("long")), number)
    root = top.first()
    upper = upper.select(F.col("_tree").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("_upper"))
    return (proved.join(bounded_broadcast(upper), "tree").withColumn("root", F.lit(root and root["digest"]).cast("string"))
            .withColumn("path", F.concat("path", "_upper")).select(*leaves.columns, "subroot", "root", "path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to; another one than the manifest's if the row has changed."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
