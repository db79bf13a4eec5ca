"""Katz backoff language model: how likely each text is, given the n-grams of the training texts.

Documents are gathered into slices of some 800,000 tokens, which stay
where they are.  What a slice needs to know of the whole corpus (how often
its n-grams occur, how much probability its contexts leave) it asks of
tables split by n-gram: it sends each of its distinct n-grams once, with its
own counts, and the total comes back.  So an n-gram that every document holds
is sent once a slice, and no task meets more than its share.  One of the
slices that hold an n-gram is told to add it to its context's sums, which
makes the backoff weights exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.llm.storage import stored
from quantfold.llm.text import shingle_codes, slices, texts, word_codes

SLICE = 3 << 18  # tokens
SHARE = 1 << 21  # n-grams of all slices that one task adds up
CUT = 5  # counts up to this are discounted
BEGIN, END = b"\n", b" "  # no word holds white space
ANSWERS = "slice long, bucket long, n long, totals binary, first binary, tally array<long>"


def planes(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte, all first bytes before all second ones: bytes that are mostly equal compress to
    nothing.  Fractions stay as they are, since the same few come up again and again."""
    if values.dtype.kind == "f":
        return np.ascontiguousarray(values).tobytes()
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def numbers(data: bytes, kind: type) -> np.ndarray:
    if np.dtype(kind).kind == "f":
        return np.frombuffer(data, kind)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def gather(docs: DataFrame, held_out: str) -> DataFrame:
    """Slices: per row some documents' ids, lengths and tokens (places in the slice's list of word codes)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, tokens, rows = {}, [], []

        def slice_() -> pa.RecordBatch:
            codes = word_codes(list(places))
            ids, held, lengths = zip(*rows)
            held, lengths = pa.array([held], pa.list_(pa.bool_())), pa.array([lengths], pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(pa.int64())), held, lengths, pa.array([codes.tobytes()]),
                 pa.array([planes(np.array(tokens, np.uint32))])], ["ids", "held", "lengths", "codes", "tokens"])

        for batch in slices(batches):
            for doc_id, held, text in zip(batch.column("doc_id").to_pylist(), batch.column("held").to_pylist(), texts(batch)):
                words = (text or b"").lower().split()
                words.append(END)
                tokens += [places.setdefault(word, len(places)) for word in words]
                rows.append((doc_id, held, len(words)))
                if len(tokens) >= SLICE:
                    yield slice_()
                    places, tokens, rows = {}, [], []
        if rows:
            yield slice_()

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held"), "text").mapInArrow(
        run, "ids array<long>, held array<boolean>, lengths array<long>, codes binary, tokens binary")
    return stored(rows.withColumn("slice", F.monotonically_increasing_id()), "slices")


class Slice:
    """A slice's tokens and what it was told of their n-grams."""

    def __init__(self, row: dict, order: int):
        self.ids, self.row = row["ids"], row
        self.lengths = np.array(row["lengths"])
        self.trains = np.repeat(~np.array(row["held"]), self.lengths)
        codes = np.frombuffer(row["codes"], np.uint64)[numbers(row["tokens"], np.uint32)]
        # Begin marks before each document, so that no n-gram reaches into the one before.
        pad = order - 1
        self.at = np.arange(len(codes)) + pad * np.repeat(np.arange(1, len(self.lengths) + 1), self.lengths)
        self.codes = np.full(len(codes) + pad * len(self.lengths), word_codes([BEGIN])[0])
        self.codes[self.at] = codes
        self.seen: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def grams(self, width: int, back: int = 0) -> np.ndarray:
        """Per token the code of the ``width`` words that end ``back`` words before it."""
        codes = self.codes if width == 1 else shingle_codes(self.codes, width)
        return codes[self.at - back - width + 1]

    def distinct(self, width: int, back: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct codes of ``grams``, a token where each occurs, and each token's place among them."""
        if (width, back) not in self.seen:
            self.seen[width, back] = np.unique(self.grams(width, back), return_index=True, return_inverse=True)
        return self.seen[width, back]

    def told(self, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
        """Totals of the distinct codes asked for, in their order, and which of them are this slice's to add up."""
        parts = sorted(self.row[name], key=lambda part: part["bucket"])
        first = [np.unpackbits(np.frombuffer(part["first"], np.uint8), count=part["n"]).astype(bool) for part in parts]
        totals = [numbers(part["totals"], kind).reshape(-1, part["n"]) for part in parts]
        return np.concatenate(totals, axis=1), np.concatenate(first)


@dataclass(frozen=True)
class Level:
    """Discounts of one order's counts, and its totals."""

    factors: np.ndarray
    tokens: int
    distinct: int
    kept: float

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.factors[np.minimum(counts, CUT + 1)]


def good_turing(tally: list[int]) -> Level:
    """Good-Turing discounts from (tokens, distinct, how many n-grams occur once, twice, ...).

    The counts of counts are smoothed by a power law, as they are few and
    uneven beyond the first; counts above ``CUT`` are taken as they are.
    """
    tokens, distinct, *times = tally
    seen = [(np.log(r), np.log(n)) for r, n in enumerate(times, 1) if n]
    slope = min(np.polyfit(*zip(*seen), 1)[0], -1.1) if len(seen) > 1 else -2.0
    r = np.arange(1, CUT + 1)
    far = (CUT + 1) ** (slope + 1)
    factors = np.concatenate([[0.0], (((r + 1) / r) ** (slope + 1) - far) / (1 - far), [1.0]])
    lost = sum(n * i * (1 - f) for i, (n, f) in enumerate(zip(times[:CUT], factors[1:]), 1))
    return Level(factors, tokens, distinct, tokens - lost)


def room(total: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """The denominator of a context: its total, or one more where discounting leaves nothing for unseen words."""
    return np.where(total - kept > 1e-9 * total, total, total + 1)


def backoff(sums: np.ndarray) -> np.ndarray:
    """Denominator and backoff weight of contexts, from the totals of their n-grams' counts, discounted counts
    and chances after a shorter context; a context without n-grams leaves all to the shorter one."""
    total, kept, covered = sums
    whole = np.maximum(room(total, kept), 1)
    return np.array([whole, np.where(total > 0, (1 - kept / whole) / np.where(total > 0, 1 - covered, 1), 1)])


def chances(part: Slice, levels: list[Level], order: int) -> np.ndarray:
    """Per token its probability after the ``order - 1`` words before it."""
    level = levels[order - 1]
    _, _, place = part.distinct(order)
    counts = part.told(f"counts_{order}", np.int64)[0][0][place]
    if order == 1:
        whole = float(room(np.float64(level.tokens), np.float64(level.kept)))
        return np.where(counts > 0, level.discounted(counts), whole - level.kept) / whole
    shorter = chances(part, levels, order - 1)
    _, _, place = part.distinct(order - 1, back=1)
    whole, weight = part.told(f"contexts_{order}", np.float64)[0][:, place]
    return np.where(counts > 0, level.discounted(counts) / whole, weight * shorter)


def split(codes: np.ndarray, values: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Sorted codes, as steps from one to the next, and their values by bucket; buckets are ranges of codes."""
    ends = np.searchsorted(codes, np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64))
    for bucket, (start, end) in enumerate(zip([0, *ends], [*ends, len(codes)])):
        if start < end:
            yield bucket, planes(np.diff(codes[start:end], prepend=np.uint64(0))), planes(values[:, start:end])


def totals(asked: DataFrame, kind: type, answer: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``answer`` to the sums over all slices of the values sent with each code, told to every slice that sent it.

    One slice is told to be the first that has a code.  ``tally`` describes
    the first sums of a bucket, on one of its rows.
    """
    def add(table: pa.Table) -> pa.Table:
        codes = [np.cumsum(numbers(value.as_py(), np.uint64), dtype=np.uint64) for value in table.column("codes")]
        ends = np.cumsum([0, *map(len, codes)])
        values = np.concatenate([numbers(value.as_py(), kind).reshape(-1, len(own))
                                 for value, own in zip(table.column("values"), codes)], axis=1)
        distinct, first, place = np.unique(np.concatenate(codes), return_index=True, return_inverse=True)
        sums = np.array([np.bincount(place, value, len(distinct)) for value in values])
        is_first = np.zeros(len(place), bool)
        is_first[first] = True
        times = np.bincount(np.minimum(sums[0], CUT + 2).astype(int), minlength=CUT + 3)
        tally = [int(sums[0].sum()), int((sums[0] > 0).sum()), *times[1:CUT + 2].tolist()]
        sums = answer(sums)
        parts = [place[a:b] for a, b in zip(ends, ends[1:])]
        return pa.table([table.column("slice"), table.column("bucket"), pa.array(list(map(len, codes)), pa.int64()),
                         pa.array([planes(sums[:, p]) for p in parts]),
                         pa.array([np.packbits(is_first[a:b]).tobytes() for a, b in zip(ends, ends[1:])]),
                         pa.array([tally] + [None] * (len(parts) - 1), pa.list_(pa.int64()))],
                        names=["slice", "bucket", "n", "totals", "first", "tally"])

    return asked.groupBy("bucket").applyInArrow(add, ANSWERS)


def score_texts(docs: DataFrame, held_out: str, order: int = 2) -> DataFrame:
    """Log10 probability of every text under a Katz model of the texts that are not held out.

    ``held_out`` is a SQL condition on the columns of ``docs``.  Tokens are words with A-Z in lower case, and an end after each document; a
    null text is only an end.  Returns per row ``doc_id``, ``held_out`` (false
    where it is null), ``n_tokens``, ``n_known`` (tokens that occur
    in training), ``train_tokens``, ``base_score`` (each word by its own
    frequency, with one added to all counts) and ``score``.  All unseen words
    share one chance.  Repeated rows count each time; no rows give no rows.
    """
    parts = gather(docs, held_out)
    size = parts.agg(F.sum(F.length("tokens") / 4)).first()[0]
    buckets = 1 + int(size or 0) // SHARE
    levels: list[Level] = []

    def each(known: DataFrame, tell: Callable[[Slice], pa.RecordBatch], schema: str) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield tell(Slice(batch.slice(i, 1).to_pylist()[0], order))
        return known.mapInArrow(run, schema)

    def asking(part: Slice, codes: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        bucket, codes, values = zip(*split(codes, values, buckets))
        return pa.RecordBatch.from_arrays([pa.array([part.row["slice"]] * len(bucket), pa.int64()), pa.array(bucket, pa.int64()),
                                           pa.array(codes), pa.array(values)], ["slice", "bucket", "codes", "values"])

    def answered(known: DataFrame, answers: DataFrame, name: str) -> DataFrame:
        told = answers.groupBy("slice").agg(F.collect_list(F.struct("bucket", "n", "totals", "first")).alias(name))
        return known.join(told, "slice")

    known = parts
    for width in range(1, order + 1):
        def counts(part: Slice) -> pa.RecordBatch:
            codes, _, place = part.distinct(width)
            return asking(part, codes, np.bincount(place[part.trains], minlength=len(codes))[None].astype(np.int32))

        def contexts(part: Slice) -> pa.RecordBatch:
            """What the n-grams that are this slice's to add up take of their contexts' probability."""
            _, at, _ = part.distinct(width)
            (times,), first = part.told(f"counts_{width}", np.int64)
            codes, _, place = part.distinct(width - 1, back=1)
            own = first & (times > 0)
            at, times = at[own], times[own]
            taken = times, levels[-1].discounted(times), chances(part, levels, width - 1)[at]
            return asking(part, codes, np.array([np.bincount(place[at], v, len(codes)) for v in taken]))

        request = "slice long, bucket long, codes binary, values binary"
        answers = stored(totals(each(parts, counts, request), np.int32, lambda sums: sums.astype(np.int64)), f"counts-{width}")
        tally = answers.agg(*[F.sum(F.get("tally", F.lit(i))) for i in range(CUT + 3)]).first()
        levels.append(good_turing([n or 0 for n in tally]))
        known = answered(known, answers, f"counts_{width}")
        if width > 1:
            sums = stored(totals(each(known, contexts, request), np.float64, backoff), f"contexts-{width}")
            known = answered(known, sums, f"contexts_{width}")

    def scores(part: Slice) -> pa.RecordBatch:
        _, _, place = part.distinct(1)
        times = part.told("counts_1", np.int64)[0][0][place]
        base = np.log10((times + 1) / (levels[0].tokens + levels[0].distinct + 1))
        starts = np.cumsum(part.lengths) - part.lengths
        sums = [np.add.reduceat(v, starts) for v in ((times > 0).astype(np.int64), base, np.log10(chances(part, levels, order)))]
        return pa.RecordBatch.from_arrays(
            [pa.array(part.ids, pa.int64()), pa.array(part.row["held"], pa.bool_()), pa.array(part.lengths), *map(pa.array, sums)],
            ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scored = each(known, scores, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(levels[0].tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
