"""The Katz model compared with dictionaries, its normalisation, and what it is worth on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from corpus import frame, made_up_texts
from pyspark.sql import functions as F

from quantfold.llm import language_model

HELD_OUT = "doc_id % 3 = 0"


class Katz:
    """The same model by dictionaries of word tuples."""

    def __init__(self, texts, order):
        self.counts = [Counter() for _ in range(order + 1)]
        for words in texts:
            words = ["<begin>"] * (order - 1) + words
            for i in range(order - 1, len(words)):
                for width in range(1, order + 1):
                    self.counts[width][tuple(words[i - width + 1:i + 1])] += 1
        self.levels = [None]
        for counts in self.counts[1:]:
            times = Counter(counts.values())
            self.levels.append(language_model.good_turing([sum(counts.values()), len(counts), *[times[r] for r in range(1, 7)]]))
        self.after = defaultdict(list)
        for counts in self.counts[1:]:
            for gram in counts:
                self.after[gram[:-1]].append(gram[-1])
        self.weights = {}

    def kept(self, gram):
        count = self.counts[len(gram)][gram]
        return count * (self.levels[len(gram)].factors[count] if count <= 5 else 1)

    @cache
    def whole(self, context):
        grams = [(*context, word) for word in self.after[context]]
        total, kept = sum(self.counts[len(g)][g] for g in grams), sum(map(self.kept, grams))
        return (total if total - kept > 1e-9 * total else total + 1), kept

    def chance(self, word, context):
        if (*context, word) in self.counts[len(context) + 1]:
            return self.kept((*context, word)) / self.whole(context)[0]
        if not context:
            whole, kept = self.whole(())
            return (whole - kept) / whole
        if context not in self.weights:
            seen = self.after.get(context)
            whole, kept = self.whole(context) if seen else (1, 0)
            self.weights[context] = (1 - kept / whole) / (1 - sum(self.chance(w, context[1:]) for w in seen)) if seen else 1
        return self.weights[context] * self.chance(word, context[1:])


def tokens(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + ["<end>"]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_dictionaries(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "SHARE", 5000)  # several buckets on few rows
    texts = made_up_texts() + ["Only HERE once", "word word unseen-1 unseen-2", "ÀB àb"]
    ids = [(i * 37) % 1009 for i in range(len(texts))]
    trained = [tokens(t) for i, t in zip(ids, texts) if i % 3]
    model = Katz(trained, order)
    for context in random.Random(1).sample(sorted(c for c in model.after if len(c) == order - 1), min(20, 1 if order == 1 else 20)):
        words = [w for (w,) in model.counts[1]] + ["not a word"]
        assert sum(model.chance(w, context) for w in words) == pytest.approx(1, abs=1e-9)
    got = {r["doc_id"]: r for r in language_model.score_texts(frame(spark, texts), HELD_OUT, order).collect()}
    n, known = sum(map(len, trained)), model.counts[1]
    assert len(got) == len(texts)
    for i, text in zip(ids, texts):
        words, r = tokens(text), got[i]
        padded = ["<begin>"] * (order - 1) + words
        want = sum(math.log10(model.chance(w, tuple(padded[j:j + order - 1]))) for j, w in enumerate(words))
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (i % 3 == 0, len(words), n)
        assert r["n_known"] == sum((w,) in known for w in words)
        assert r["base_score"] == pytest.approx(sum(math.log10((known[w,] + 1) / (n + len(known) + 1)) for w in words))
        assert r["score"] == pytest.approx(want, rel=1e-9)


def test_word_order_helps_on_held_out_texts(spark):
    rng = random.Random(4)
    follows = {w: rng.sample(range(200), 4) for w in range(200)}

    def text():
        word, out = rng.randrange(200), []
        for _ in range(80):
            word = rng.choice(follows[word])
            out.append(f"w{word}")
        return " ".join(out)

    scored = language_model.score_texts(frame(spark, [text() for _ in range(300)]), HELD_OUT).where("held_out")
    sums = scored.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base"), F.sum("n_tokens").alias("n")).first()
    assert sums["score"] / sums["n"] > -0.75 > -2 > sums["base"] / sums["n"]  # log10 of 1/4 is -0.6, of 1/200 -2.3


def test_rows_without_ids_repeats_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (1, "a b"), (1, "a b"), (3, "")], "doc_id long, text string")
    rows = language_model.score_texts(docs, HELD_OUT).collect()
    assert sorted((r["doc_id"] or 0, r["held_out"], r["n_tokens"], r["train_tokens"]) for r in rows) == [
        (0, False, 1, 10), (0, False, 3, 10), (1, False, 3, 10), (1, False, 3, 10), (3, True, 1, 10)]
    assert language_model.score_texts(docs.where("false"), HELD_OUT).count() == 0
    assert language_model.score_texts(docs, "true").where("score < 0 or score = 0").count() == 5
