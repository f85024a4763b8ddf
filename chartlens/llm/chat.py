"""Format conversations as training text, assembled column by column.

A turn is ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Control strings inside roles and
texts get a backslash after their first character (one more if they have some), which reading takes out
again. For a batch of turns, numpy computes all segment lengths and offsets, and every byte is copied once
into the buffer of the resulting Arrow column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: What common chat templates treat as control strings, after the first character.
CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
#: Longer segments are copied one by one; shorter ones together, by index.
LONG = 4096


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"(<|\[)(\\*)" + CONTROL, r"\1\\\2\3")


def unescape(text: str) -> str:
    return re.sub(r"(<|\[)\\(\\*)" + CONTROL, r"\1\2\3", text)


def escape_role(roles: pa.Array) -> pa.Array:
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def gather(source: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The segments of ``source`` one behind another, and where each begins."""
    begin = np.cumsum(length) - length
    out = np.empty(int(length.sum()), np.uint8)
    short = length < LONG
    size = length[short]
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(begin[short], size) + within] = source[np.repeat(start[short], size) + within]
    for a, b, n in zip(*(x[~short].tolist() for x in (start, begin, length))):
        out[b:b + n] = source[a:a + n]
    return out, begin


def assemble(turns: pa.Table) -> pa.RecordBatch:
    """One row (conv_id, turns, text, loss) for each conversation of ``turns``, whose rows lie together."""
    fixed = [OPEN, "\n", CLOSE]
    column = lambda name: pc.fill_null(turns[name].combine_chunks(), "")
    parts = [escape_role(column("role")), escape(column("text"))]
    source, at = [np.frombuffer("".join(fixed).encode(), np.uint8)], [0, len(OPEN), len(OPEN) + 1]
    first, length, letters = (np.empty((len(turns), 5), np.int64) for _ in range(3))
    for i, text, begin in zip((0, 2, 4), fixed, at):
        first[:, i], length[:, i], letters[:, i] = begin, len(text), len(text)
    for i, part in zip((1, 3), parts):
        part = part.cast(pa.large_string())
        edges = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
        first[:, i], length[:, i] = edges[:-1] + sum(map(len, source)), np.diff(edges)
        letters[:, i] = pc.utf8_length(part).to_numpy()
        source.append(np.frombuffer(part.buffers()[2] or b"", np.uint8))
    out, begin = gather(np.concatenate(source), first.ravel(), length.ravel())

    opens = np.flatnonzero(starts(turns))
    edges = np.append(begin[opens * 5], len(out)).astype(np.int32)
    text = pa.Array.from_buffers(pa.string(), len(opens), [None, pa.py_buffer(edges), pa.py_buffer(out)])
    place = (np.cumsum(letters) - letters.ravel()).reshape(-1, 5)
    conversation = np.cumsum(starts(turns)) - 1
    learned = np.flatnonzero(pc.fill_null(pc.equal(turns["role"], "assistant"), False).to_numpy())
    begin = place[learned, 3] - place[opens, 0][conversation[learned]]
    spans = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (begin, begin + letters[learned, 3])], ["start", "end"])
    edges = np.searchsorted(conversation[learned], np.arange(len(opens) + 1)).astype(np.int32)
    sizes = np.diff(np.append(opens, len(turns))).astype(np.int64)
    return pa.RecordBatch.from_arrays([turns["conv_id"].combine_chunks().take(pa.array(opens)), pa.array(sizes), text,
                                       pa.ListArray.from_arrays(pa.array(edges), spans)], ["conv_id", "turns", "text", "loss"])


def starts(turns: pa.Table) -> np.ndarray:
    """Whether each row begins a conversation; one without a conv_id always does."""
    ids, null = pc.fill_null(turns["conv_id"], 0).to_numpy(), pc.is_null(turns["conv_id"]).to_numpy()
    return np.append(True, (ids[1:] != ids[:-1]) | null[1:] | null[:-1])[:len(ids)]


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns, text, loss) of every conversation of ``turns`` (conv_id, turn, role, text).

    ``loss`` lists where the texts of assistant turns lie in ``text`` (start, end; code points, end
    exclusive). Turns are in order of turn, then role and text, nulls first; a repeated row is a turn of
    its own. Null roles and texts count as empty, and each turn without a conv_id is a conversation of its
    own, formatted where it is read. A task holds one batch of turns and the conversation that it ends in.
    """
    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            if len(table):
                last = int(np.flatnonzero(starts(table))[-1])
                rest = table.slice(last)
                if last:
                    yield assemble(table.slice(0, last))
        if rest is not None:
            yield assemble(rest)

    turns = turns.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text")
    joined = turns.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return (joined.union(turns.where("conv_id is null")).select("conv_id", "role", "text")
            .mapInArrow(form, "conv_id long, turns long, text string, loss array<struct<start:int,end:int>>"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn of a formatted conversation, as they were before formatting."""
    parts = (part[len(OPEN):].partition("\n") for part in text.split(CLOSE)[:-1])
    return [(unescape_role(role), unescape(said)) for role, _, said in parts]
