"""The prefix trie of a table of conversations: which ones begin with the same turns, and what sharing them saves.

Conversations are cut by conv_id into shards. A shard indexes its turns vertically: for each (position, turn) a
bitset of the conversations that have this turn there. Going depth first, a node's bitset and one posting give a
child's bitset, whose set bits count its members. The shards' nodes are then joined by a digest of their turns, so a
first turn that most conversations share is one row of each shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.llm.storage import stored

#: Most conversations of one shard; it also ends with the conversation in which it reaches ``TURNS`` turns.
SHARD, TURNS = 4096, 100_000
ROOT = bytes(16)
NODE = "shard long, key binary, parent binary, depth long, conv_id long, n long, chars long, inner boolean, ends string"
SUMS = "key binary, depth long, conv_id long, n_convs long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"


def turn_table(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, turn, content, chars): a digest instead of role and text, and one row without content for each id of
    ``conversations``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), content.alias("content"),
                                                     F.length(text).cast("long").alias("chars"))
    if conversations is None:
        return rows
    return rows.union(conversations.where("conv_id is not null").selectExpr("cast(conv_id as long)", "null", "null", "0"))


def shards(batches: Iterator[pd.DataFrame], size: int = SHARD, turns: int = TURNS) -> Iterator[pd.DataFrame]:
    """Cut rows, which lie together by conversation, into tables of whole conversations."""
    held, rows, convs, last = [], 0, 0, None
    for batch in batches:
        ids = batch.conv_id.to_numpy()
        starts = np.flatnonzero(np.append(len(ids) > 0 and ids[0] != last, ids[1:] != ids[:-1])) if len(ids) else []
        at = 0
        for start in starts:
            if convs >= size or rows + start - at >= turns:
                if rows + start - at:
                    yield pd.concat([*held, batch.iloc[at:start]])
                held, rows, convs, at = [], 0, 0, start
            convs += 1
        held.append(batch.iloc[at:])
        rows, last = rows + len(ids) - at, ids[-1] if len(ids) else last
    if rows:
        yield pd.concat(held)


def shard_nodes(turns: pd.DataFrame) -> pd.DataFrame:
    """Every distinct prefix of the conversations of one shard, depth first."""
    convs, index = np.unique(turns.conv_id.to_numpy(), return_inverse=True)
    said = turns.content.notna().to_numpy()
    paths: list[list] = [[] for _ in convs]
    for i, content, chars in zip(index[said].tolist(), turns.content[said], turns.chars[said].tolist()):
        paths[i].append((bytes(content), chars))
    postings: dict[tuple, int] = {}
    ended: dict[int, int] = {}
    for i, path in enumerate(paths):
        for posting in enumerate(path):
            postings[posting] = postings.get(posting, 0) | 1 << i
        ended[len(path)] = ended.get(len(path), 0) | 1 << i
    ids, shard, rows = convs.tolist(), int(convs[0]), []
    stack = [((1 << len(convs)) - 1, 0, ROOT, None, 0)]
    while stack:
        members, depth, key, parent, chars = stack.pop()
        ends = members & ended.get(depth, 0)
        rest = members & ~ends
        rows.append((shard, key, parent, depth, ids[(members & -members).bit_length() - 1], members.bit_count(), chars, rest != 0, listed(ends, ids)))
        while rest:
            turn = paths[(rest & -rest).bit_length() - 1][depth]
            child = members & postings[depth, turn]
            rest &= ~child
            stack.append((child, depth + 1, hashlib.blake2b(key + turn[0], digest_size=16).digest(), key, turn[1]))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in NODE.split(", ")])


def listed(bits: int, ids: list[int]) -> str | None:
    """The ids of all set bits, ascending and joined by commas; None if no bit is set."""
    found = []
    while bits:
        found.append(str(ids[(bits & -bits).bit_length() - 1]))
        bits &= bits - 1
    return ",".join(found) or None


def subtree_sums(nodes: pd.DataFrame) -> pd.DataFrame:
    """What the nodes that belong to this shard add to each of the shard's nodes and all nodes above."""
    nodes = nodes.sort_values("depth", kind="stable").reset_index(drop=True)
    place = {key: i for i, key in enumerate(map(bytes, nodes.key))}
    above = np.array([-1 if parent is None else place[bytes(parent)] for parent in nodes.parent])
    own, depth = nodes.own.to_numpy(), nodes.depth.to_numpy()
    children = np.bincount(above[own & (above >= 0)], minlength=len(nodes))
    leaves = (own & ~nodes.inner.to_numpy()).astype(np.int64)
    saved = np.where(own, (nodes.n_convs - 1) * nodes.chars, 0).astype(np.int64)
    edges = np.searchsorted(depth, np.arange(1, depth[-1] + 2))
    for a, b in zip(edges[-2::-1], edges[:0:-1]):
        np.add.at(leaves, above[a:b], leaves[a:b])
        np.add.at(saved, above[a:b], saved[a:b])
    convs = nodes.conv_id.to_numpy()
    parent = pd.Series(convs[above]).where(own & (above >= 0)).astype("Int64")
    return pd.DataFrame({"key": nodes.key, "depth": depth, "conv_id": convs, "n_convs": nodes.n_convs, "parent_conv_id": parent,
                         "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def end_digests(nodes: DataFrame) -> DataFrame:
    """(key, ends_sha256): the digest of all conversations that end at a node, read shard by shard, never as one list."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, None
        for batch in batches:
            done = []
            for now, ends in zip(map(bytes, batch.key), batch.ends):
                if now != key:
                    if key is not None:
                        done.append((key, digest.hexdigest()))
                    key, digest = now, hashlib.sha256(ends.encode())
                else:
                    digest.update(b"," + ends.encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if key is not None:
            yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"])

    ends = nodes.where("ends is not null").select("key", "shard", "ends")
    return ends.repartition("key").sortWithinPartitions("key", "shard").mapInPandas(run, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_size: int = SHARD) -> DataFrame:
    """One row for each distinct sequence of first turns of ``turns`` (conv_id, turn, role, text), the empty one included.

    conv_id is the smallest of the conversations that begin with it, n_convs their number and parent_conv_id that of
    the sequence without its last turn. n_children counts the sequences with one more turn, n_leaves those without a
    longer one, itself included, and saved_tokens the code points saved below and here if each sequence is
    kept once. ends_sha256 digests the ids of the conversations that have no further turn, ascending and
    joined by commas.

    Turns are in order of turn, nulls first, then of content; a repeated row is a turn of its own. Null roles and texts
    count as empty; rows without a conv_id are left out. ``conversations`` (conv_id) adds those that may have no
    turn. An empty table gives an empty result. A task holds digests of one shard, or of one longer conversation.
    """
    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in shards(batches, shard_size):
            yield shard_nodes(shard)

    rows = stored(turn_table(turns, conversations), "turns")
    found = stored(rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "content").mapInPandas(grow, NODE), "shard-nodes")
    same = Window.partitionBy("key")
    # Shards ascend by conv_id: a node belongs to the first one that has it.
    joined = found.select("shard", "key", "parent", "depth", F.min("conv_id").over(same).alias("conv_id"), F.sum("n").over(same).alias("n_convs"), "chars",
                          F.max("inner").over(same).alias("inner"), (F.col("shard") == F.min("shard").over(same)).alias("own"))
    summed = joined.groupBy("shard").applyInPandas(subtree_sums, SUMS)
    total = summed.groupBy("key", "depth", "conv_id", "n_convs").agg(
        *[F.max("parent_conv_id").alias("parent_conv_id")], *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    nothing = hashlib.sha256(b"").hexdigest()
    return total.join(end_digests(found), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
