"""Near-duplicate documents by shingle sets, found through a multi-index over signatures.

A document's set holds its distinct word shingles.  Its signature has
``CHUNKS * SYMBOLS`` min-hash symbols.  Two signatures that differ in fewer
than ``2 * CHUNKS`` symbols have, by the pigeonhole principle, a chunk with
at most one differing symbol; each chunk is therefore indexed once for each
symbol left out, and all such pairs meet under some key.  At a similarity of
0.85 a pair misses all keys about once in ten thousand times.

Documents that meet are gathered into groups, and links inside a group are
confirmed on the full sets.  Equal sets are one member.  Groups of more than
``BLOCK`` documents or ``BLOCK_SHINGLES`` shingles are cut into blocks, each pair
of which is one task's work, so no large group ever meets in one task whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.llm.graph import components
from quantfold.llm.storage import stored
from quantfold.llm.text import groups_by_key, mix, shingle_codes, slices, texts, word_codes

CHUNKS = 6
SYMBOLS = 6
BLOCK = 512
BLOCK_SHINGLES = 2_000_000

_rng = np.random.default_rng(7)
_HASHES = _rng.integers(1, 2**63, CHUNKS * SYMBOLS, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _rng.integers(1, 2**63, (CHUNKS, SYMBOLS), np.uint64) * np.uint64(2) + np.uint64(1)
_SALTS = _rng.integers(1, 2**63, (CHUNKS, SYMBOLS), np.uint64)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted codes of the distinct shingles of a text in ASCII lower case.

    A text with fewer words than ``width`` has its whole word sequence as one
    shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    return np.unique(shingle_codes(word_codes(words), min(width, len(words)))) if words else np.empty(0, np.uint64)


def index_keys(members: np.ndarray) -> np.ndarray:
    """The index keys of a non-empty set: one per chunk and symbol left out of it."""
    lowest = np.full(CHUNKS * SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(members), 4096):
        np.minimum(lowest, (members[start:start + 4096, None] * _HASHES).min(axis=0), out=lowest)
    parts = mix(lowest).reshape(CHUNKS, SYMBOLS) * _PLACES
    return mix(parts.sum(axis=1, keepdims=True, dtype=np.uint64) - parts + _SALTS).ravel().view(np.int64)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by ``100 * shared >= percent * united`` shingles.

    Takes ``doc_id`` (unique, not null) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, itself included) and ``kept`` (true for that document).
    Null, empty and blank texts link with nothing.  A row without an id belongs
    to the group of its exact copies, if any, else it is kept; repeated rows get
    the same result.
    """
    docs = docs.select("doc_id", "text")
    features = stored(docs.mapInArrow(_features(width), "doc_id long, n_shingles long, digest binary, keys array<long>"),
                      "signatures")
    classes = features.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = features.join(classes, [features.digest == classes.digest, features.doc_id == classes.first_id], "left_semi")

    keys = firsts.select(F.explode("keys").alias("key"), "doc_id")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).where("n > 1")
    meets = keys.join(shared, "key").where("low < doc_id").select(F.col("doc_id").alias("a"), F.col("low").alias("b"))
    held = firsts.select(F.col("doc_id").alias("node"), "n_shingles").dropDuplicates(["node"])
    links = _confirm(docs, components(meets).join(held, "node"), width, percent)
    joined = components(links)

    groups = (classes.join(joined, classes.first_id == joined.node, "left")
              .select("digest", F.coalesce("component", "first_id").alias("found")))
    return (features.join(groups, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _features(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, digests, keys = [], [], []
            for text in texts(batch):
                members = shingle_set(text, width)
                sizes.append(len(members))
                digests.append(xxhash.xxh3_128_digest(members.tobytes()) if len(members) else None)
                keys.append(index_keys(members) if len(members) else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "keys"])
    return run


def _confirm(docs: DataFrame, gathered: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that join each group's truly linked documents, from their full sets."""
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = gathered.groupBy("component").agg(blocks.alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.expr("filter(sequence(0, greatest(blocks - 1, 1)), x -> x <> block)")
    tasks = (gathered.join(sizes, "component").withColumn("block", block)
             .select("component", F.col("node").alias("doc_id"), "block", F.explode(others).alias("other"))
             .select("component", "doc_id", F.least("block", "other").alias("low_block"),
                     F.greatest("block", "other").alias("high_block")))
    key = ["component", "low_block", "high_block"]
    rows = tasks.join(docs, "doc_id").repartition(*key).sortWithinPartitions(*key)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groups_by_key(batches, key):
            ids = np.array([row["doc_id"] for row in group], np.int64)
            sets = [shingle_set(row["text"].encode(), width) for row in group]
            low = linked_lows(sets, ids, percent)
            joined = low < ids
            if joined.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(low[joined])], ["a", "b"])

    return rows.mapInArrow(run, "a long, b long")


def linked_lows(sets: list[np.ndarray], ids: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the smallest id among those it reaches over exact links."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    dense = np.cumsum(count > 1) - 1
    shared = count[column] > 1
    owner, column = owner[shared], dense[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        here = slice(*np.searchsorted(column, [start, start + 4096]))
        rows, place = np.unique(owner[here], return_inverse=True)
        held = np.zeros((len(rows), 4096), np.float32)
        held[place, column[here] - start] = 1
        overlap[np.ix_(rows, rows)] += held @ held.T
    overlap = overlap.astype(np.int64)
    linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    low = ids.copy()
    while True:
        reached = np.where(linked, low[None, :], np.iinfo(np.int64).max).min(axis=1)
        reached = np.minimum(reached, low)
        if (reached == low).all():
            return low
        low = reached
