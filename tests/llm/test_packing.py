"""Packing as an exact round trip, with ids from another implementation of the tokenizer."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import frame, made_up_texts
from tokenizers import Tokenizer

from quantfold.llm import jobs, packing


def test_pieces_hold_all_tokens_and_sequences_have_no_gaps(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    texts = made_up_texts() + ["x<|endoftext|>y", "<|endoftext|> <|endoftext|>\n<|endoftext", "  　😀\r\n  don't", "0" * 3000]
    docs = frame(spark, texts)
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, capacity=256).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        own = sorted(pieces[(i * 37) % 1009], key=lambda r: r["piece"])
        for n, r in enumerate(own):
            assert (r["piece"], r["start"]) == (n, at)
            assert n == 0 or r["length"] == 256
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:at].tobytes())
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    total = sum(length for places in sequences.values() for _, length in places)
    assert len(sequences) <= 1.03 * total / 256 + 1


@pytest.mark.parametrize("lengths", [[1], [1024] * 3, [513] * 9, [600, 424, 424, 100], [1] * 3000, [341, 342] * 50])
def test_plan_places_every_piece_once(lengths):
    histogram = Counter(lengths)
    filled = defaultdict(list)
    for length, slots in packing.plan_places(histogram, 1024):
        numbers = []
        for first, end, sequence, offset in slots:
            numbers += range(first, end)
            for i in range(end - first):
                filled[sequence + i].append((offset, length))
        assert sorted(numbers) == list(range(histogram[length]))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024


def test_close_to_the_lower_bound():
    rng = random.Random(1)
    histogram = Counter(rng.randint(1, 1023) for _ in range(50_000))
    sequences = 1 + max(s[2] + s[1] - s[0] - 1 for _, slots in packing.plan_places(histogram, 1024) for s in slots)
    assert sequences <= 1.01 * sum(n * c for n, c in histogram.items()) / 1024


def test_mixing_counts_the_tokens_that_packing_places(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = frame(spark, made_up_texts()).selectExpr("doc_id", "text", "'de' AS lang", "'a' AS source")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    placed = Counter()
    for r in packing.pack_documents(docs).collect():
        placed[r["doc_id"]] += r["length"]
    drawn = {r["doc_id"]: r["tokens"] for r in jobs.source_mix(spark, str(tmp_path)).collect()}
    assert len(drawn) > 50
    assert drawn == {doc_id: placed[doc_id] for doc_id in drawn}


def test_very_long_runs_of_blanks(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    texts = ["a" + " " * 3_000_000 + "b", "\n" * 1_200_000, " \t" * 700_000 + "<|endoftext|>"]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = [np.array([*reference.encode(text, add_special_tokens=False).ids, 2], "<u4") for text in texts]
    docs = frame(spark, texts)
    pieces = packing.pack_documents(docs, capacity=1 << 20).collect()
    for r in pieces:
        ids = want[[0, 37, 74].index(r["doc_id"])]
        assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
    assert sum(r["length"] for r in pieces) == sum(map(len, want))
    assert sorted(r[0] for r in docs.select(packing.token_count(spark)).collect()) == sorted(map(len, want))


def test_no_documents(spark):
    assert packing.pack_documents(frame(spark, ["a"]).where("false")).count() == 0
