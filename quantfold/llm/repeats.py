"""Removal of passages that an earlier document already holds.

A window is a run of consecutive words of one document.  Every word covered
by a window that also starts in a document with a smaller id is removed.
The anchor of a window is the smallest code among its short word runs, so
equal windows have equal anchors, and neighbouring windows mostly share one.
Consecutive windows with one anchor travel as one packed string to the
anchor's bucket, where sorting finds equal windows exactly.

Only anchors that occur in at least two documents travel.  The windows of an
anchor with more documents than ``crowded`` could fill a task.  Those travel as
128-bit digests: equal runs of windows are reduced to their first document,
and what is left is compared window by window, all in partial aggregations
and joins, which Spark splits.  Both ways find the same windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.llm.storage import stored
from quantfold.llm.text import groups_by_key, shingle_codes, slices, sliding_min, texts, word_codes

ANCHOR_WORDS = 8
CROWDED = 2_000


def remove_repeats(docs: DataFrame, window: int = 50, crowded: int = CROWDED) -> DataFrame:
    """Documents without the passages that an earlier document holds.

    Takes ``doc_id`` (unique, not null) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the words
    left, joined by one space).  Windows are judged on the input, not on what
    is left.  Null, empty and short texts keep all their words; of exact copies
    the one with the smallest id stays whole.  A row without an id is not
    compared and keeps all its words; repeated rows get the same result.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs, window, crowded)
    per_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "end_word")).alias("spans"))
    joined = docs.join(per_doc, "doc_id", "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, found in zip(texts(batch), batch.column("spans").to_pylist()):
                words = (text or b"").split()
                if not found:
                    rows.append((len(words), 0, b" ".join(words)))
                    continue
                gone = np.zeros(len(words) + 1, np.int64)
                for span in found:
                    gone[span["first_word"]] += 1
                    gone[span["end_word"]] -= 1
                keep = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
                rows.append((len(words), len(words) - len(keep), b" ".join([words[i] for i in keep])))
            n_words, n_removed, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_spans(docs: DataFrame, window: int = 50, crowded: int = CROWDED) -> DataFrame:
    """Word spans ``(doc_id, first_word, end_word)`` that windows of earlier documents cover.

    Spans of one document may overlap; ``end_word`` is exclusive.
    """
    docs = docs.where("doc_id is not null")
    anchors = stored(docs.mapInArrow(_anchors(window), "anchor long, doc_id long"), "anchors")
    shared = (anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"),
                                            F.max("doc_id").alias("high")).where("low < high"))
    wanted = (anchors.join(shared, "anchor").groupBy("doc_id")
              .agg(F.collect_list(F.when(F.col("n") <= crowded, F.col("anchor"))).alias("packed"),
                   F.collect_list(F.when(F.col("n") > crowded, F.col("anchor"))).alias("single")))
    travelling = stored(docs.join(wanted, "doc_id").mapInArrow(
        _travelling(window), "anchor long, doc_id long, first int, packed binary, windows array<binary>"), "windows")

    buckets = travelling.where("packed is not null").drop("windows").repartition("anchor").sortWithinPartitions("anchor")
    spans = buckets.mapInArrow(_compare(window), "doc_id long, first_word int, end_word int")

    return spans.union(_crowded_spans(travelling.where("windows is not null").select("windows", "doc_id", "first"), window))


def _crowded_spans(runs: DataFrame, window: int) -> DataFrame:
    """The same spans from runs of window digests, whatever the number of documents that share them."""
    distinct = runs.groupBy("windows").agg(F.min("doc_id").alias("low"))
    copies = (runs.join(distinct, "windows").where("low < doc_id")
              .select("doc_id", F.col("first").alias("first_word"), (F.col("first") + F.size("windows") + window - 1).alias("end_word")))
    single = distinct.select("windows", F.col("low").alias("doc_id"), F.posexplode("windows").alias("place", "content"))
    earliest = single.groupBy("content").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    repeated = (single.join(earliest, "content").where("low < doc_id")
                .groupBy("windows", "doc_id").agg(F.collect_set("place").alias("places")))
    own = (runs.join(repeated, ["windows", "doc_id"]).select("doc_id", "first", F.explode("places").alias("place"))
           .select("doc_id", (F.col("first") + F.col("place")).alias("first_word"),
                   (F.col("first") + F.col("place") + window).alias("end_word")))
    return copies.union(own)


def _window_anchors(words: list[bytes], window: int) -> np.ndarray:
    if len(words) < window:
        return np.empty(0, np.int64)
    short = min(ANCHOR_WORDS, window)
    return sliding_min(shingle_codes(word_codes(words), short), window - short + 1).view(np.int64)


def _anchors(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.unique(_window_anchors((text or b"").split(), window)) for text in texts(batch)]
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(ids)], ["anchor", "doc_id"])
    return run


def _travelling(window: int):
    """Packed runs of windows with a wanted anchor; of crowded anchors, the windows' digests."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 128):
            out = []
            for doc_id, text, packed, single in zip(batch.column("doc_id").to_pylist(), texts(batch),
                                                    batch.column("packed").to_pylist(),
                                                    batch.column("single").to_pylist()):
                words = (text or b"").split()
                anchors = _window_anchors(words, window)
                if not len(anchors):
                    continue
                packed, single = set(packed), set(single)
                starts = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1, [len(anchors)]]).tolist()
                for first, end in zip(starts, starts[1:]):
                    anchor = int(anchors[first])
                    if anchor in packed:
                        out.append((anchor, doc_id, first, b" ".join(words[first:end + window - 1]), None))
                    elif anchor in single:
                        digests = [xxhash.xxh3_128_digest(b" ".join(words[k:k + window])) for k in range(first, end)]
                        out.append((anchor, doc_id, first, None, digests))
            if out:
                columns = zip(*out)
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["anchor", "doc_id", "first", "packed", "windows"])
    return run


def _compare(window: int):
    """Within each bucket, sort the windows and report those an earlier document also has."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans: list[tuple[int, int, int]] = []
        for _, rows in groups_by_key(batches, ["anchor"]):
            spans += _bucket_spans(rows, window)
            if len(spans) > 10_000:
                yield _span_batch(spans)
                spans = []
        if spans:
            yield _span_batch(spans)
    return run


def _span_batch(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
    doc_id, first, end = zip(*spans)
    return pa.RecordBatch.from_arrays([pa.array(doc_id, pa.int64()), pa.array(first, pa.int32()),
                                       pa.array(end, pa.int32())], ["doc_id", "first_word", "end_word"])


def _bucket_spans(rows: list[dict], window: int) -> list[tuple[int, int, int]]:
    same: dict[bytes, list[tuple[int, int]]] = {}
    for row in rows:
        same.setdefault(row["packed"], []).append((row["doc_id"], row["first"]))
    spans = []
    windows = []
    for text, places in same.items():
        n_words = text.count(b" ") + 1
        low = min(places)[0]
        spans += [(doc_id, first, first + n_words) for doc_id, first in places if doc_id > low]
        if len(same) > 1:
            starts = [0, *accumulate(len(word) + 1 for word in text.split(b" "))]
            windows += [(text[starts[k]:starts[k + window] - 1], low, k, text) for k in range(n_words - window + 1)]
    windows.sort(key=lambda w: w[:2])
    previous, lowest = None, 0
    for content, doc_id, k, text in windows:
        if content != previous:
            previous, lowest = content, doc_id
        elif lowest < doc_id:
            spans += [(d, first + k, first + k + window) for d, first in same[text] if d == doc_id]
    return spans
