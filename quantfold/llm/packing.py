"""Best-fit packing of token sequences by fitted length patterns.

Documents longer than a sequence are cut into full pieces; what is left has
one of ``capacity`` lengths, so the whole packing problem is a histogram.
Patterns of two to four lengths that fill a sequence exactly are fitted to
it by non-negative least squares, their counts rounded down, and the lengths
left over packed best fit, longest first.  The plan is small whatever the
number of documents; Spark numbers the pieces of each length and looks up
their places in it.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quantfold.llm.storage import stored
from quantfold.llm.text import slices

END = 2
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(rank_file: str | None = None) -> tuple[bytes, str]:
    """The contents of a rank file and of the tokenizer file (``.json``) beside it."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(rank_file, "rb") as file:
        ranks = file.read()
    with open(os.path.splitext(rank_file)[0] + ".json", encoding="utf-8") as file:
        return ranks, file.read()


@cache
def encoder(vocabulary: tuple[bytes, str]) -> Callable[[str], list[int]]:
    """Token ids by the byte-level tokenizer; an added token's string in a text is that token.

    The fast encoder gives up on runs of some hundred thousand blanks; those
    texts take the slower one, which knows no such limit and gives the same ids.
    """
    ranks, whole = vocabulary
    added = json.loads(whole)["added_tokens"]
    if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added):
        raise ValueError("added tokens that depend on the text around them are not supported")
    added = {token["content"]: token["id"] for token in added}
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    table = {token: rank for token, rank in table.items() if rank not in added.values()}
    fast = tiktoken.Encoding(f"{zlib.crc32(ranks)}", pat_str=SPLIT, mergeable_ranks=table, special_tokens=added)
    slow = cache(lambda: Tokenizer.from_str(whole))

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return slow().encode(text, add_special_tokens=False).ids

    return encode


def token_count(spark: SparkSession, rank_file: str | None = None, text: str = "text") -> Column:
    """The tokens a document takes in a sequence: those of its text and the end token."""
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(rank_file))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = encoder(vocabulary.value)
        return pa.array([len(encode(value.as_py() or "")) + 1 for value in texts], pa.int64())

    return count(F.col(text))


def pack_documents(docs: DataFrame, rank_file: str | None = None, capacity: int = 1024) -> DataFrame:
    """Places of all documents' pieces in sequences of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A document is its
    text's tokens and an end token; a null text counts as empty.  Returns per
    piece ``doc_id``, ``piece``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  The first piece
    of a long document takes what full pieces leave.  ``rank_file`` defaults to
    the byte-level vocabulary in the folder ``TOKENIZER_DIR`` names; it is read
    once here, with the tokenizer file beside it, and travels with the tasks.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(rank_file))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*encode(text or ""), END], "<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    return place_pieces(pieces, capacity)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``."""
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1024)).cast("int")
    pieces = pieces.withColumn("part", part)
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = counts.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
                           .alias("before"))
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = pieces.sparkSession.createDataFrame(
        plan_places(histogram, capacity),
        "length long, slots array<struct<first:long,end:long,sequence:long,offset:long>>")
    numbered = (pieces.join(before, ["length", "part"])
                .withColumn("number", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
                            + F.col("before") - 1))
    slot = F.expr("filter(slots, s -> s.first <= number and number < s.end)[0]")
    return (numbered.join(F.broadcast(places), "length").withColumn("slot", slot)
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("slot.sequence") + F.col("number") - F.col("slot.first")).alias("sequence_id"),
                    F.col("slot.offset").alias("offset")))


def plan_places(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int, int, int]]]]:
    """Per length the runs of its pieces: (first, end, sequence of the first, offset)."""
    fitted = fit_patterns({n: c for n, c in histogram.items() if n < capacity}, capacity)
    left = Counter(histogram)
    for pattern, count in fitted.items():
        for length in pattern:
            left[length] -= count
    plan = [*fitted.items(), *best_fit(left, capacity).items()]
    used, sequence, slots = Counter(), 0, defaultdict(list)
    for pattern, count in plan:
        offset = 0
        for length in pattern:
            slots[length].append((used[length], used[length] + count, sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    return sorted(slots.items())


def candidate_patterns(lengths: list[int], capacity: int, most: int = 6000) -> list[tuple[int, ...]]:
    """Patterns of two to four of the lengths that fill a sequence exactly, the simplest first."""
    there, out = set(lengths), []
    for parts in (2, 3, 4):
        stride = 1 if parts == 2 else max(1, len(lengths) // (64 if parts == 3 else 20))
        heads = [()]
        for _ in range(parts - 1):
            heads = [(*head, n) for head in heads for n in (lengths if parts == 2 else lengths[::stride])
                     if (not head or n <= head[-1]) and sum(head) + n < capacity]
        out += [(*head, rest) for head in heads if 0 < (rest := capacity - sum(head)) <= head[-1] and rest in there]
    return out[:most]


def fit_patterns(histogram: dict[int, int], capacity: int, rounds: int = 300) -> dict[tuple[int, ...], int]:
    """Whole repeat counts of patterns that together use no length more often than it occurs."""
    lengths = sorted((n for n, c in histogram.items() if c > 0), reverse=True)
    patterns = candidate_patterns(lengths, capacity)
    if not patterns:
        return {}
    row = {n: i for i, n in enumerate(lengths)}
    uses = np.zeros((len(lengths), len(patterns)), np.float32)
    for column, pattern in enumerate(patterns):
        for length in pattern:
            uses[row[length], column] += 1
    target = np.array([histogram[n] for n in lengths], np.float64)
    scale = target.max()
    bound = float(uses.sum(axis=0).max() * uses.sum(axis=1).max())
    counts = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(rounds):  # accelerated projected gradient for min |uses x - target|, x >= 0
        following = np.maximum(0, ahead - uses.T @ (uses @ ahead - target / scale) / bound)
        quicker = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = following + (pace - 1) / quicker * (following - counts)
        counts, pace = following, quicker
    left, fitted = Counter(histogram), {}
    for column in np.argsort(-counts, kind="stable"):
        need = Counter(patterns[column])
        count = min(int(counts[column] * scale), *(left[n] // k for n, k in need.items()))
        if count > 0:
            fitted[patterns[column]] = count
            for length, k in need.items():
                left[length] -= k * count
    return fitted


def best_fit(histogram: dict[int, int], capacity: int) -> dict[tuple[int, ...], int]:
    """Longest first, each piece into the fullest sequence with room; equal sequences are handled together."""
    rooms: list[int] = []
    open_: dict[int, Counter] = defaultdict(Counter)
    for length in sorted((n for n, c in histogram.items() if c > 0), reverse=True):
        count = histogram[length]
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                pattern, room, have, each = (), capacity, count, capacity // length
                have = -(-count // each)
            else:
                room = rooms[at]
                pattern, have = next(iter(open_[room].items()))
                each = room // length
            full, rest = divmod(min(count, have * each), each)
            for copies, held in ((full, each), (1 if rest else 0, rest)):
                if copies:
                    space = room - held * length
                    if not open_[space]:
                        insort(rooms, space)
                    open_[space][pattern + (length,) * held] += copies
                    count -= copies * held
                    if pattern:
                        open_[room][pattern] -= copies
            if pattern and open_[room][pattern] == 0:
                del open_[room][pattern]
                if not open_[room]:
                    rooms.remove(room)
    out: dict[tuple[int, ...], int] = {}
    for patterns in open_.values():
        for pattern, copies in patterns.items():
            out[pattern] = out.get(pattern, 0) + copies
    return out
