"""Repeated passages against a dictionary of all windows."""

from __future__ import annotations

import re

import pytest
from corpus import frame, made_up_texts, stored_texts

from quantfold.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, str]]:
    first: dict[tuple, int] = {}
    words = {doc_id: WORD.findall(text or "") for doc_id, text in rows}
    for doc_id, w in words.items():
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = {}
    for doc_id, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < doc_id:
                gone.update(range(i, i + window))
        out[doc_id] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


@pytest.mark.parametrize("window,crowded", [(50, 10_000), (50, 3), (12, 10_000), (5, 0)])
def test_equals_brute_force(spark, window, crowded):
    docs = frame(spark, made_up_texts())
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"])
           for r in remove_repeats(docs, window, crowded).collect()}
    want = expected([(r["doc_id"], r["text"]) for r in docs.collect()], window)
    assert got == want
    assert any(removed for _, removed, _ in want.values())


def test_stored_documents(spark):
    docs = stored_texts(spark)
    if docs is None:
        pytest.skip("no stored documents")
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeats(docs).collect()}
    assert got == expected([(r["doc_id"], r["text"]) for r in docs.collect()], 50)


def test_long_monotonous_texts(spark):
    texts = ["tick tock " * 4_000, "start " + "tick tock " * 4_000 + "end", "tick " * 60]
    docs = frame(spark, texts)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeats(docs, crowded=20).collect()}
    assert got == expected([(r["doc_id"], r["text"]) for r in docs.collect()], 50)


def test_no_documents(spark):
    assert remove_repeats(frame(spark, ["a"]).where("false")).count() == 0
