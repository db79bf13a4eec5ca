"""Quality counts against plain loops, Viterbi against all label sequences, and held-out accuracy."""

from __future__ import annotations

import itertools
import os
import re

import numpy as np
import pytest
from corpus import frame, made_up_texts, stored_texts

from quantfold.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text: str) -> tuple:
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = text.split("\n")
    copies = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_equal_brute_force(spark):
    docs = frame(spark, made_up_texts() + ["# a | b\n# a | b\r\n\n\n  \n  \n<é> 😀"])
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in quality.judge_quality(docs, None).collect():
        assert tuple(r)[1:6] + (r["base_failed"],) == expected(text[r["doc_id"]])
        assert r["kept"] != r["base_failed"]


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(3)
    for _ in range(50):
        model = quality.LineModel(rng.normal(size=quality.N_FEATURES), rng.normal(size=(2, 2)))
        features = rng.normal(size=(6, quality.N_FEATURES))

        def score(labels):
            return sum(features[i] @ model.weights * label for i, label in enumerate(labels)) + sum(
                model.steps[a, b] for a, b in zip(labels, labels[1:]))

        best = max(itertools.product((0, 1), repeat=6), key=score)
        assert tuple(model.labels(features)) == best


def test_held_out_accuracy(spark):
    if stored_texts(spark, "sf0.1") is None:
        pytest.skip("no stored documents")
    docs = stored_texts(spark, "sf0.1")
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet"))
    seen = labels.where("doc_id % 2 = 0")
    model = quality.fit_line_model(docs, seen, sample=300)
    judged = quality.judge_quality(docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), model)
    rows = judged.join(labels, "doc_id").where("n_words >= 50").select("quality", "kept").collect()
    good, bad = ([r["kept"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert np.mean(good) > 0.98
    assert np.mean(bad) < 0.1


def test_no_labels(spark):
    docs = frame(spark, ["a"])
    labels = spark.createDataFrame([(0, None, 1), (37, 1, 0)], "doc_id long, quality int, toxic int")
    assert quality.fit_line_model(docs, labels) is None
