"""Personal data in texts: patterns, and a skip-chain conditional random field beside them.

The patterns find e-mail addresses, IP addresses, card and phone numbers in
their full form.  The field labels all words with a digit or an ``@``; other
words cannot be personal data of these kinds.  Neighbouring words share a
potential, and all mentions of one number or name, however far apart, share one
with a common node.  That node is settled where a pattern finds a mention, so a
number written out once is recognised wherever it comes again in a shorter form.
Loopy message passing runs over all documents of a batch at once, in arrays
of some 200 bytes a word.  The field is fitted by pseudo-likelihood on what the
patterns find in a bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.llm.text import slices

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCS = 4_000
CERTAINTY = 0.95
PASSES = 10
#: So many words are looked at, or messages computed, at a time.
PIECE = 1 << 16
#: How strongly similar words pull each other to one kind before any are seen.
SIMILAR_PRIOR = 4.0

#: An address's local part is read once even when no domain follows, so long words cost linear time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    """Whether the check digit of a card number fits."""
    total = 0
    for place, digit in enumerate(reversed(number)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find, in order; kinds index ``KINDS``."""
    if not _TELLING.search(text):
        return []
    found = [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]] if "@" in text else []
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(part) < 4 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text)
              if m.end() - m.start() >= 14 and 14 <= len(d := digits(m[0])) <= 19 and passes_luhn(d)]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(found)


@dataclass(frozen=True)
class EntityModel:
    """Log-potentials: word features to labels, and label pairs of neighbouring and of similar words.

    Label 0 is no personal data, label k is ``KINDS[k - 1]``.
    """

    unary: np.ndarray
    neighbours: np.ndarray
    similar: np.ndarray


def telling_words(text: str) -> np.ndarray:
    """(place among all words, start, end) of the words with a digit or an ``@``."""
    if not _TELLING.search(text):
        return np.empty((0, 3), np.int64)
    places = (x for i, m in enumerate(_WORD.finditer(text)) if _TELLING.search(m[0]) for x in (i, m.start(), m.end()))
    return np.fromiter(places, np.int64).reshape(-1, 3)


def word_labels(words: np.ndarray, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """The label of every word: that of the first span it lies in or touches, else 0."""
    labels = np.zeros(len(words), np.int8)
    for start, kind, end in spans:
        inside = labels[np.searchsorted(words[:, 2], start, "right"):np.searchsorted(words[:, 1], end)]
        inside[inside == 0] = kind + 1
    return labels


def word_features(word: str) -> list[float]:
    number = digits(word)
    n, parts = len(number), word.strip(".,;:!?()\"'").split(".")
    return [1, "@" in word, "." in word.partition("@")[2], len(parts) == 4 and all(p.isdigit() for p in parts),
            n == 0, n <= 2, n <= 4, n <= 9, n <= 13, n <= 19, word[0] == "+", "(" in word, "-" in word,
            any(c.isalpha() for c in word), 14 <= n <= 19 and passes_luhn(number),
            all(len(p) < 4 and int(p) <= 255 for p in parts if p.isdecimal() and p.isascii())]


def written_form(word: str) -> str:
    """What mentions of the same number or name have in common: the last seven digits, else the word itself."""
    number = digits(word)
    return number[-7:] if len(number) >= 5 else word.strip(".,;:!?()\"'").lower()


def links(texts: list[str], words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Over the joined words of all texts: which have the next one right behind them, and the group of mentions each is in."""
    near, groups, at = [], [], 0
    for text, found in zip(texts, words):
        seen: dict[str, int] = {}
        forms = (seen.setdefault(written_form(text[start:end]), len(seen)) for _, start, end in found)
        groups.append(np.fromiter(forms, np.int64, len(found)) + at)
        near.append(np.append(np.diff(found[:, 0]) == 1, False)[:len(found)])
        at += len(seen)
    return np.flatnonzero(np.concatenate(near)), np.concatenate(groups)


def following_mentions(groups: np.ndarray) -> np.ndarray:
    """Pairs of each word and the next one of its group."""
    order = np.argsort(groups, kind="stable")
    again = groups[order[1:]] == groups[order[:-1]]
    return np.stack([order[:-1][again], order[1:][again]], axis=1)


def _sent(scores: np.ndarray, potential: np.ndarray) -> np.ndarray:
    """Messages of nodes with these label scores over edges with one potential."""
    out = np.empty_like(scores)
    for start in range(0, len(scores), PIECE):
        part = scores[start:start + PIECE]
        message = np.exp(part - part.max(axis=1, keepdims=True)) @ np.exp(potential)
        out[start:start + PIECE] = np.log(message / message.sum(axis=1, keepdims=True))
    return out


def beliefs(model: EntityModel, own: np.ndarray, near: np.ndarray, groups: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Label probabilities of every word by loopy message passing.

    ``own`` holds the words' scores.  Words ``near`` are linked with the next
    one, and all words of a group with the group's node, whose label is settled
    by the first of them that has one in ``labels``.
    """
    _, groups, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    settled = np.zeros(len(sizes), np.int8)
    told = np.flatnonzero(labels)[::-1]
    settled[groups[told]] = labels[told]
    members = np.flatnonzero(sizes[groups] > 1)
    group = groups[members]
    known = settled[group] > 0
    fixed = _sent(np.where(np.eye(own.shape[1], dtype=bool), 0, -80).astype(own.dtype), model.similar.astype(own.dtype))[settled[group[known]]]
    ahead, back = (np.zeros((len(near), own.shape[1]), own.dtype) for _ in range(2))
    up, down = (np.zeros((len(members), own.shape[1]), own.dtype) for _ in range(2))
    neighbours, similar = model.neighbours.astype(own.dtype), model.similar.astype(own.dtype)

    def total() -> np.ndarray:
        scores = own.copy()
        scores[near + 1] += ahead
        scores[near] += back
        scores[members] += down
        return scores

    for _ in range(PASSES if len(near) or len(members) else 0):
        scores = total()
        nodes = np.stack([np.bincount(group, up[:, k], len(sizes)) for k in range(own.shape[1])], axis=1).astype(own.dtype)
        to_members = _sent(nodes[group] - up, similar)
        to_members[known] = fixed
        up = (up + _sent(scores[members] - down, similar)) / 2
        ahead, back = (ahead + _sent(scores[near] - back, neighbours)) / 2, (back + _sent(scores[near + 1] - ahead, neighbours)) / 2
        down = (down + to_members) / 2
    scores = total()
    chance = np.exp(scores - scores.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def fit_entity_model(docs: DataFrame, sample: int = SAMPLE_DOCS) -> EntityModel | None:
    """Fit the field on at most ``sample`` documents; ``None`` when none has a word it could label."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [text for text in batch.column("text").to_pylist() if text and _TELLING.search(text)]
            words = [telling_words(text) for text in found]
            if not sum(map(len, words)):
                continue
            near, groups = links(found, words)
            features = np.array([word_features(text[a:b]) for text, ws in zip(found, words) for _, a, b in ws], np.float64)
            labels = np.concatenate([word_labels(ws, pattern_spans(text)) for text, ws in zip(found, words)])
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (
                labels.astype(np.int64), features.ravel(), np.stack([near, near + 1], axis=1).ravel(),
                following_mentions(groups).ravel())], ["labels", "features", "near", "alike"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text")
            .mapInArrow(run, "labels array<long>, features array<double>, near array<long>, alike array<long>").collect())
    if not rows:
        return None
    near, alike, at = [], [], 0
    for row in rows:
        near.append(np.reshape(row["near"], (-1, 2)).astype(np.int64) + at)
        alike.append(np.reshape(row["alike"], (-1, 2)).astype(np.int64) + at)
        at += len(row["labels"])
    labels = np.concatenate([row["labels"] for row in rows]).astype(np.int64)
    features = np.concatenate([row["features"] for row in rows]).reshape(len(labels), -1)
    return _fit(features, labels, np.concatenate(near), np.concatenate(alike))


def _fit(features: np.ndarray, labels: np.ndarray, near: np.ndarray, alike: np.ndarray, rounds: int = 400) -> EntityModel:
    """Maximise each word's label probability given the labels of the words it is linked with.

    A word that no pattern found though it is similar to one that was found
    may well be personal data; its label is unknown, and it is left out.
    """
    n, k = len(labels), len(KINDS) + 1
    truth = np.eye(k)[labels]

    def around(pairs: np.ndarray) -> np.ndarray:
        out = np.zeros((n, k))
        np.add.at(out, pairs[:, 0], truth[pairs[:, 1]])
        np.add.at(out, pairs[:, 1], truth[pairs[:, 0]])
        return out

    f, similar = features.shape[1], around(alike)
    known = ((labels > 0) | (similar[:, 1:].sum(axis=1) == 0))[:, None]
    inputs = np.concatenate([features, around(near), similar], axis=1)
    prior, speed, size = (np.zeros((inputs.shape[1], k)) for _ in range(3))
    prior[f + k:] = np.diag([0.0] + [SIMILAR_PRIOR] * len(KINDS))
    theta = prior.copy()
    for step in range(1, rounds + 1):
        scores = inputs @ theta
        chance = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
        slope = inputs.T @ (known * (truth - chance)) / n - 1e-3 * (theta - prior)
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        theta = theta + 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
    near_potential, alike_potential = theta[f:f + k], theta[f + k:]
    return EntityModel(theta[:f], (near_potential + near_potential.T) / 2, (alike_potential + alike_potential.T) / 2)


def entities(documents: list[str], model: EntityModel | None) -> list[list[tuple[int, int, int, bool]]]:
    """Per text (start, kind, end, found by a pattern), in order."""
    based = [pattern_spans(text) for text in documents]
    out = [[(*span, True) for span in spans] for spans in based]
    words = [telling_words(text) for text in documents]
    if model is None or not sum(map(len, words)):
        return out
    labels = [word_labels(ws, spans) for ws, spans in zip(words, based)]
    own = [np.array([word_features(text[a:b]) for _, a, b in ws[start:start + PIECE]], np.float32) @ model.unary.astype(np.float32)
           for text, ws in zip(documents, words) for start in range(0, len(ws), PIECE)]
    chances = beliefs(model, np.concatenate(own), *links(documents, words), np.concatenate(labels))
    at = 0
    for found, ws, known in zip(out, words, labels):
        best = chances[at:at + len(ws)].argmax(axis=1)
        sure = chances[at:at + len(ws)].max(axis=1) >= CERTAINTY
        last = None
        for k in np.flatnonzero((best > 0) & sure & (known == 0)):
            label, (place, start, end) = int(best[k]), ws[k].tolist()
            if last == (label, place - 1):
                found[-1] = (found[-1][0], label - 1, end, False)
            else:
                found.append((start, label - 1, end, False))
            last = (label, place)
        at += len(ws)
        found.sort()
    return out


def find_personal(docs: DataFrame, model: EntityModel | None) -> DataFrame:
    """``doc_id`` and ``entities``: array of ``kind``, ``start``, ``end`` (characters, end exclusive), ``by_pattern``.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text has no entities.  Without a model only the patterns are used.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = entities([text or "" for text in batch.column("text").to_pylist()], model)
            rows = [[{"kind": KINDS[k], "start": s, "end": e, "by_pattern": p} for s, k, e, p in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "entities"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, entities array<struct<kind:string,start:int,end:int,by_pattern:boolean>>")


def redact_personal(docs: DataFrame, model: EntityModel | None) -> DataFrame:
    """The same rows with personal data in ``text`` replaced by its kind in angle brackets."""
    place = docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            out = []
            for text, spans in zip(texts, entities([text or "" for text in texts], model)):
                parts, at = [], 0
                for start, kind, end, _ in spans:
                    if start >= at:
                        parts += [text[at:start], f"<{KINDS[kind]}>"]
                    elif end > at:
                        parts.append(f"<{KINDS[kind]}>")
                    at = max(at, end)
                out.append(text if not spans else "".join(parts) + text[at:])
            yield batch.set_column(place, "text", pa.array(out, pa.string()))

    return docs.mapInArrow(run, docs.schema)
