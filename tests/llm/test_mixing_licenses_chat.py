"""Source mixes, license notices and formatted reply trees."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from corpus import frame, prose
from pyspark.sql import functions as F

from quantfold.llm import chat, licenses, mixing


def corpus(spark, counts):
    rows = [(i, *path) for i, path in enumerate(p for path, n in counts.items() for p in [path] * n)]
    return spark.createDataFrame(rows, "doc_id long, lang string, source string")


def drawn_tokens(mix):
    out = defaultdict(int)
    for r in mix.collect():
        out[r["lang"], r["source"]] += r["tokens"]
    return out


def test_shortage_goes_to_siblings_first(spark):
    docs = corpus(spark, {("en", "a"): 100, ("en", "b"): 1000, ("de", "c"): 1000, (None, "d"): 100})
    weights = {"lang": {"en": 2, "de": 1}, "source": {}}
    got = drawn_tokens(mixing.mix_sources(docs, weights, ["lang", "source"], 0.2, tokens=F.lit(1).cast("long")))
    # Of 440 tokens the unknown language can give 100, not 110; English gets two thirds of the other 340.
    # There source a gives 100 instead of 113.3, and b takes over the rest.  Budgets end within a document.
    assert got == {("en", "a"): 100, ("en", "b"): 127, ("de", "c"): 114, (None, "d"): 100}


def test_epochs_repeat_and_order_is_seeded(spark):
    docs = corpus(spark, {("en", "a"): 10, ("de", "b"): 500})
    run = lambda seed: mixing.mix_sources(docs, {}, ["lang", "source"], 0.1, epochs=3, seed=seed, tokens=F.lit(1).cast("long"))
    rows = run(1).collect()
    per_doc = defaultdict(set)
    for r in rows:
        per_doc[r["doc_id"]].add(r["epoch"])
    english = [len(e) for d, e in per_doc.items() if d < 10]
    assert sorted(english) == [2] * 4 + [3] * 6
    assert sum(d >= 10 for d in per_doc) == 26
    assert sorted(rows) == sorted(run(1).collect()) != sorted(run(2).collect())


def test_every_document_at_least_once(spark):
    docs = corpus(spark, {("en", "a"): 10, ("de", "b"): 50})
    got = drawn_tokens(mixing.mix_sources(docs, {}, ["lang", "source"], 1.0, epochs=2, tokens=F.lit(1).cast("long"), at_least=1))
    assert got == {("en", "a"): 20, ("de", "b"): 50}


def test_everything_and_nothing(spark):
    docs = corpus(spark, {("en", "a"): 5, ("de", "b"): 7}).withColumn("text", F.lit(None).cast("string"))
    assert mixing.mix_sources(docs, {}, ["lang", "source"], 5.0).count() == 12
    assert mixing.mix_sources(docs, {"lang": {"en": 0}}, ["lang", "source"], 5.0).count() == 7
    assert mixing.mix_sources(docs.where("false"), {}, ["lang", "source"], 1.0).count() == 0


def test_notices_are_found_where_they_stand(spark):
    rng = random.Random(2)
    mit, apache = licenses.NOTICES["MIT"], licenses.NOTICES["Apache-2.0"]
    texts = [prose(rng, 30) + mit + "\n" + prose(rng, 30), f"{apache}\n{apache}\n{apache}", "# Licensed under the\n * Apache License, version 2.0",
             "the license is released", None, "", prose(rng, 3000), "MIT " * 500 + mit]
    rows = {r["doc_id"]: r for r in licenses.find_licenses(frame(spark, texts)).collect()}
    found = [[(n["license"], (text or "")[n["start"]:n["end"]]) for n in rows[i * 37]["notices"]] for i, text in enumerate(texts)]
    assert found == [[("MIT", mit)], [("Apache-2.0", apache)] * 3, [("Apache-2.0", "Licensed under the\n * Apache License, version 2.0")],
                     [], [], [], [], [("MIT", mit)]]


def test_license_texts_and_file_headers_with_small_edits(spark):
    rng = random.Random(4)
    texts, names = [], []
    for name, text in licenses.known_notices():
        words = text.replace("program", "tool").split(" ")
        if len(words) > 30:
            for _ in range(len(words) // 50):
                words[rng.randrange(len(words))] = "edited"
            texts.append(prose(rng, 40) + "\n * ".join(" ".join(words).split("\n")) + "\n" + prose(rng, 40))
            names.append(name)
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0", "CC-BY-SA-4.0"} <= set(names)
    texts += ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
              "Released under the BSD License."]
    rows = {r["doc_id"]: r["license"] for r in licenses.find_licenses(frame(spark, texts)).collect()}
    assert [rows[i * 37 % 1009] for i in range(len(texts))] == [*names, "CC-BY-SA-4.0", "BSD"]


def test_alignment_is_increasing_and_recursive():
    text = "x a b b c y d a".split()
    template = "a b b c d".split()
    assert licenses.align(text, template) == [(1, 0), (4, 3), (6, 4)]
    assert licenses.align("a b q b c".split(), "a b r b c".split()) == [(0, 0), (4, 4)]
    assert licenses.align("one two one three".split(), "one two one three".split()) == [(0, 0), (1, 1), (2, 2), (3, 3)]


def test_template_is_reversible():
    # Made-up turns full of control strings.
    pieces = [*chat.CONTROL, "\\", "\n", "a", "<", "|", "[", "user"]
    rng = random.Random(3)
    for _ in range(500):
        turns = [("".join(rng.choices(pieces, k=rng.randint(0, 3))), "".join(rng.choices(pieces, k=rng.randint(0, 8)))) for _ in range(4)]
        turns.append(("assistant", "".join(rng.choices(pieces, k=5))))
        formatted, mask = chat.format_turns(turns)
        assert chat.read_turns(formatted) == turns
        assert [chat.unescape(formatted[a:b]) for a, b in mask] == [t for r, t in turns if r == "assistant" and t]
        for control in chat.CONTROL:
            assert formatted.count(control) == (len(turns) if control in (chat.START, chat.END) else 0)


def test_paths_of_a_tree(spark):
    rows = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 4.0), (1, 4, 2, 9.0), (1, 5, 2, 1.0), (2, 1, 99, None)]
    rows += [(3, i, i - 1 if i else None, 1.0) for i in range(70)]
    messages = spark.createDataFrame([(c, n, p, "user", f"m{n}", s) for c, n, p, s in rows],
                                     "conv_id long, node long, parent long, role string, text string, score double")
    got = {(r["conv_id"], r["rank"]): [t["text"] for t in r["turns"]] for r in chat.reply_paths(messages).collect()}
    assert got == {(1, 1): ["m1", "m2", "m4"], (1, 2): ["m1", "m3"], (1, 3): ["m1", "m2", "m5"], (2, 1): ["m1"],
                   (3, 1): [f"m{i}" for i in range(70)]}
    circle = spark.createDataFrame([(1, 1, 2, "user", "", 0.0), (1, 2, 1, "user", "", 0.0)], messages.schema)
    with pytest.raises(ValueError):
        chat.reply_paths(circle)
