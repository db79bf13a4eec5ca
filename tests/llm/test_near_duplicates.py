"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
from corpus import frame, made_up_texts, stored_texts

from quantfold.llm import near_duplicates as nd

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows: list[tuple[int, str | None]], width: int, percent: int) -> dict[int, tuple[int, int, bool]]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall((text or "").translate(lower))
        n = min(width, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(d for d in sets if sets[d])
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = len(sets[a]), len(sets[b])
            if 100 * min(x, y) >= percent * max(x, y):
                shared = len(sets[a] & sets[b])
                if 100 * shared >= percent * (x + y - shared):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def collected(found):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found.collect()}


@pytest.mark.parametrize("width,percent,block,shingles", [
    (3, 85, 512, 2_000_000), (5, 80, 512, 2_000_000), (3, 85, 4, 2_000_000), (3, 85, 512, 1_000)])
def test_equals_brute_force(spark, monkeypatch, width, percent, block, shingles):
    monkeypatch.setattr(nd, "BLOCK", block)
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", shingles)
    docs = frame(spark, made_up_texts(seed=5, n=200))
    want = expected([(r["doc_id"], r["text"]) for r in docs.collect()], width, percent)
    assert collected(nd.near_duplicates(docs, width, percent)) == want
    assert len({c for _, c, _ in want.values()}) < len(want) - 20


def test_stored_documents(spark):
    docs = stored_texts(spark)
    if docs is None:
        pytest.skip("no stored documents")
    want = expected([(r["doc_id"], r["text"]) for r in docs.collect()], 3, 85)
    assert collected(nd.near_duplicates(docs, 3, 85)) == want


def test_signatures_within_the_guaranteed_distance_share_a_key():
    rng = np.random.default_rng(1)
    missed = 0
    for _ in range(300):
        shared = rng.integers(0, 2**63, 850, np.uint64)
        a, b = (np.unique(np.concatenate([shared, rng.integers(0, 2**63, 75, np.uint64)])) for _ in range(2))
        missed += not set(nd.index_keys(a)) & set(nd.index_keys(b))
    assert missed <= 1


def test_no_documents(spark):
    assert nd.near_duplicates(frame(spark, ["a"]).where("false")).count() == 0
