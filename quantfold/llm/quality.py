"""Quality rules: a linear-chain conditional random field labels lines as content or boilerplate.

The field scores each line from the make-up of its characters and words and
each step between lines from their two labels.  Viterbi decoding finds the
best labels of a whole document; the share of its words on content lines
decides whether it stays.  Weights are fitted on a bounded sample of labelled
documents, whose lines all take the document's label.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.llm.text import shingle_codes, slices, texts, word_codes

SYMBOLS = b"#*$%&|<>"
TRAINING_DOCS = 1_500
TRAINING_LINES = 64

#: Character classes whose share in a line is a feature.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", SYMBOLS, b"!?", b".,;:", b" \t\v\f\r"]
_CLASS_OF = np.zeros(256, np.uint8)
for _number, _characters in enumerate(_CLASSES, 1):
    _CLASS_OF[list(_characters)] = _number
N_FEATURES = len(_CLASSES) + 4


@dataclass(frozen=True)
class LineModel:
    """Weights of the field: a content score per feature, and one per (label, next label); content is 1."""

    weights: np.ndarray
    steps: np.ndarray

    def labels(self, features: np.ndarray) -> list[int]:
        """The best label sequence of one document's lines (Viterbi)."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        junk, content, back = 0.0, 0.0, []
        for i, score in enumerate((features @ self.weights).tolist()):
            if i:
                a, b = junk + s00 >= content + s10, junk + s01 > content + s11
                junk, content = (junk + s00 if a else content + s10), (junk + s01 if b else content + s11)
                back.append((0 if a else 1, 0 if b else 1))
            content += score
        label = int(content >= junk)
        out = [label]
        for choice in reversed(back):
            label = choice[label]
            out.append(label)
        return out[::-1]


def line_features(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A feature row per line of all documents, and each document's number of lines."""
    n_lines = np.array([text.count(b"\n") + 1 for text in documents])
    joined = b"\n".join(documents) + b"\n"
    codes = np.frombuffer(joined, np.uint8)
    ends = np.flatnonzero(codes == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    length = np.maximum(ends - starts, 1)
    kinds = _CLASS_OF[codes]
    rows = np.empty((len(ends), N_FEATURES))
    for number in range(1, len(_CLASSES) + 1):
        rows[:, number - 1] = np.add.reduceat(kinds == number, starts, dtype=np.int64) / length
    words = [line.split() for line in joined.split(b"\n")[:-1]]
    count = np.array([len(w) for w in words])
    rows[:, -4] = np.array([len(set(w)) for w in words]) / np.maximum(count, 1)
    rows[:, -3] = np.minimum(count, 20) / 20
    rows[:, -2] = np.minimum(length / np.maximum(count, 1), 20) / 20
    rows[:, -1] = 1
    return rows, n_lines


def fit_line_model(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCS) -> LineModel | None:
    """Fit the field on at most ``sample`` documents of each label (``doc_id``, ``quality`` 0 or 1).

    The first ``TRAINING_LINES`` lines of each are used, for fitting only.
    Without documents of both labels there is nothing to learn: ``None``.
    """
    labels = labels.select("doc_id", "quality").where("quality in (0, 1)")
    chosen = None
    for value in (0, 1):
        part = labels.where(F.col("quality") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.union(part)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            rows, n_lines = line_features([text or b"" for text in texts(batch)])
            parts = [part[:TRAINING_LINES].ravel() for part in np.split(rows, np.cumsum(n_lines)[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(parts, pa.list_(pa.float64()))],
                                             ["quality", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("quality", "text").mapInArrow(run, "quality int, features array<double>").collect())
    if len({row["quality"] for row in rows}) < 2:
        return None
    return _fit([(row["quality"], np.reshape(row["features"], (-1, N_FEATURES))) for row in rows])


def _fit(documents: list[tuple[int, np.ndarray]], rounds: int = 200, rate: float = 0.1) -> LineModel:
    """Maximise the conditional likelihood of the labels by gradient steps (Adam).

    Labels never change within a training document though they do in others,
    so the step weights are held closer to zero than the feature weights.
    """
    hold = np.array([1e-4] * N_FEATURES + [3e-2] * 4)
    n, longest = len(documents), max(len(rows) for _, rows in documents)
    features, there = np.zeros((n, longest, N_FEATURES)), np.zeros((n, longest), bool)
    for i, (_, rows) in enumerate(documents):
        features[i, :len(rows)], there[i, :len(rows)] = rows, True
    truth = np.array([label for label, _ in documents])
    share = 1 / np.where(truth == 1, (truth == 1).sum(), (truth == 0).sum())
    share = share[:, None] / there.sum(axis=1, keepdims=True) / 2
    observed = np.einsum("nt,ntf->f", share * there * truth[:, None], features)
    pairs = there[:, 1:] & there[:, :-1]
    seen = np.zeros((2, 2))
    for label in (0, 1):
        seen[label, label] = (share * pairs)[truth == label].sum()
    theta, speed, size = np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4)
    for step in range(1, rounds + 1):
        weights, steps = theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2)
        unary = np.stack([np.zeros((n, longest)), features @ weights], axis=2)
        ahead, behind = unary.copy(), np.zeros_like(unary)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1])
        for t in range(longest - 2, -1, -1):
            after = unary[:, t + 1] + behind[:, t + 1]
            behind[:, t] = np.where(pairs[:, t, None], np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1]), 0)
        total = np.logaddexp(*(ahead[:, 0] + behind[:, 0]).T)
        content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * there
        expected = np.einsum("nt,ntf->f", share * content, features)
        both = np.exp(ahead[:, :-1, :, None] + steps + (unary + behind)[:, 1:, None, :] - total[:, None, None, None])
        expected_steps = np.einsum("nt,ntab->ab", share * pairs, np.where(pairs[:, :, None, None], both, 0))
        slope = np.concatenate([observed - expected, (seen - expected_steps).ravel()]) - hold * theta
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        theta = theta + rate * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
    return LineModel(theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2))


def judge_quality(docs: DataFrame, model: LineModel | None, least_words: int = 50, most_repeated: int = 50,
                  least_content: float = 0.5) -> DataFrame:
    """Counts and verdict per document.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in three-word runs found twice or more),
    ``base_failed`` (fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them repeated), ``content_share`` and ``kept``.
    A null text counts as empty.  Without a model only the base rules decide.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            documents = [text or b"" for text in texts(batch)]
            features, n_lines = line_features(documents)
            rows = [(*_counts(text), _content_share(text, part, model))
                    for text, part in zip(documents, np.split(features, np.cumsum(n_lines)[:-1]))]
            *counts, share = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(share, pa.float64())],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share"])

    judged = docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
             " content_share double")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_share") >= least_content))


def _counts(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    codes = np.frombuffer(text, np.uint8)
    characters = int(np.count_nonzero((codes & 0xC0) != 0x80)) - int(np.count_nonzero((codes == 32) | ((codes >= 9) & (codes <= 13))))
    symbols = sum(text.count(bytes([s])) for s in SYMBOLS)
    seen: set[bytes] = set()
    copies = 0
    for line in text.split(b"\n"):
        if line in seen:
            copies += 1
        elif line.strip():
            seen.add(line)
    repeated = 0
    if len(words) > 3:
        _, place, count = np.unique(shingle_codes(word_codes(words), 3), return_inverse=True, return_counts=True)
        often = count[place] > 1
        if often.any():
            covered = np.zeros(len(words), bool)
            for shift in range(3):
                covered[shift:shift + len(often)] |= often
            repeated = int(covered.sum())
    return len(words), characters, symbols, copies, repeated


def _content_share(text: bytes, features: np.ndarray, model: LineModel | None) -> float:
    if model is None:
        return 1.0
    labels = model.labels(features)
    if all(labels):
        return 1.0
    words = [len(line.split()) for line in text.split(b"\n")]
    return sum(n for n, label in zip(words, labels) if label) / max(1, sum(words))
