"""Conversations from reply trees, formatted for training with a loss mask.

Messages point at the message they reply to.  Self-joins that double their
reach give every leaf its path to the root: after k joins all ancestors up to
2**k steps away are there.  The paths of a tree are ranked by their messages'
mean score, and each chosen path becomes one text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfold.llm.storage import stored
from quantfold.llm.text import slices

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates use for control; inside texts they are broken up by a backslash.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
_TURN = re.compile(re.escape(START) + r"((?:[^\\\n]|\\.)*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def escape(text: str) -> str:
    """A backslash before every backslash and after the first character of control strings."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The text of (role, text) turns, and the spans of it that the loss covers."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role).replace("\n", "\\\n") + "\n", escape(text)
        if role == learn and body:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def reply_paths(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Root-to-leaf paths of reply trees.

    Takes ``conv_id``, ``node`` (unique in it), ``parent`` (null at a root),
    ``role``, ``text`` and ``score``; the first two are not null.  Returns
    ``conv_id``, ``leaf``, ``rank`` (1 has the highest mean score, ties go to
    the smaller leaf), ``score`` and ``turns``, root first.  ``best`` keeps that
    many paths of each conversation.  A parent that is missing makes its reply
    a root.  Rows without ``conv_id`` or ``node`` are left out.  Messages that reply to each other in a circle raise ``ValueError``.
    """
    messages = messages.where("conv_id is not null and node is not null")
    nodes = stored(messages.select("conv_id", "node", "parent"), "messages")
    replies = nodes.where("parent is not null").join(
        nodes.select("conv_id", F.col("node").alias("parent")), ["conv_id", "parent"])
    leaves = nodes.join(replies.select("conv_id", F.col("parent").alias("node")), ["conv_id", "node"], "left_anti")
    paths = leaves.select("conv_id", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("distance"))
    hops = stored(replies.select("conv_id", "node", F.col("parent").alias("up")), "hops")
    reach, most = 1, None
    while not hops.isEmpty():
        most = most or nodes.count()
        if reach > 2 * most:
            raise ValueError("messages reply to each other in a circle")
        further = paths.join(hops, ["conv_id", "node"]).select(
            "conv_id", "leaf", F.col("up").alias("node"), (F.col("distance") + reach).alias("distance"))
        paths = stored(paths.union(further), "paths")
        after = hops.select("conv_id", F.col("node").alias("up"), F.col("up").alias("next"))
        hops = stored(hops.join(after, ["conv_id", "up"]).select("conv_id", "node", F.col("next").alias("up")), "hops")
        reach *= 2
    told = paths.join(messages.select("conv_id", "node", "role", "text", "score"), ["conv_id", "node"])
    turn = F.struct((-F.col("distance")).alias("place"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    whole = told.groupBy("conv_id", "leaf").agg(F.avg("score").alias("score"), F.array_sort(F.collect_list(turn)).alias("turns"))
    order = Window.partitionBy("conv_id").orderBy(F.desc_nulls_last("score"), "leaf")
    ranked = whole.withColumn("rank", F.row_number().over(order))
    return ranked if best is None else ranked.where(F.col("rank") <= best)


def format_paths(paths: DataFrame) -> DataFrame:
    """``conv_id``, ``leaf``, ``formatted`` text and ``mask``: spans of it (characters) that the loss covers."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            masks = [[{"start": a, "end": b} for a, b in mask] for _, mask in done]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("leaf"), pa.array([d[0] for d in done], pa.string()),
                 pa.array(masks, span)], ["conv_id", "leaf", "formatted", "mask"])

    return paths.select("conv_id", "leaf", "turns").mapInArrow(
        run, "conv_id long, leaf long, formatted string, mask array<struct<start:long,end:long>>")


def threads(conversations: DataFrame) -> DataFrame:
    """Flat conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees without branches.

    Each row replies to the one before it; rows of one turn go by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.select("conv_id", "turn", "role", "text", F.row_number().over(order).cast("long").alias("node"))
            .withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0)))
