"""Manifests compared with a hash tree built by plain loops."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from corpus import made_up_texts
from pyspark.sql import functions as F

from quantfold.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, node string, tree int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    told = ["-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}" for name in manifest.FIELDS]
    return digest(*told)


def climb(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and per node the siblings left and right of its ancestors."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + arity, len(nodes))) for i in range(0, len(nodes), arity)]
        for run in runs:
            for i in run:
                for below in under[i]:
                    paths[below].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        nodes, under = [digest(*[nodes[i] for i in run]) for run in runs], [sum((under[i] for i in run), []) for run in runs]
    return nodes[0], paths


def expected(rows, arity: int) -> list[tuple]:
    trees = defaultdict(list)
    for row in rows:
        trees[row["lang"]].append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row), row["doc_id"]))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    grown = {lang: climb([n[2] for n in sorted(trees[lang], key=lambda n: n[:3])], arity) for lang in langs}
    root, tops = climb([grown[lang][0] for lang in langs], arity)
    out = []
    for lang, top in zip(langs, tops):
        for node, path in zip(sorted(trees[lang], key=lambda n: n[:3]), grown[lang][1]):
            out.append((str(node[3]), node[2], grown[lang][0], root, tuple(path + top)))
    return sorted(out)


@pytest.mark.parametrize("arity", [2, 3])
def test_equals_a_tree_built_by_loops(spark, monkeypatch, arity):
    monkeypatch.setattr(manifest, "BLOCK", 8)  # several passes on few rows
    texts = made_up_texts(n=90)
    rows = [((i * 37) % 1009, "s", ["en", None, "", "é", "de", "en"][i % 6], None if i % 11 == 0 else i, t, "x", 1) for i, t in enumerate(texts)]
    rows += [rows[20], rows[20], (7, None, "one", 1, "alone", "", 2), (None, None, None, None, None, None, None), (None, "s", "en", 1, "", "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = [(str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["path"])))
           for r in manifest.manifest(docs, arity).collect()]
    assert sorted(got) == expected(docs.collect(), arity)


def test_changed_rows_do_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", "en", 5, f"text {i}", "", 0) for i in range(2500)], SCHEMA)
    made = manifest.manifest(docs, keep=["n_chars"]).withColumn("same", F.col("doc_id") % 3 != 0)
    claimed = F.when(F.col("same"), F.col("leaf")).otherwise(manifest.row_digest(F.col("doc_id"), F.lit("other")))
    rows = made.select("same", (manifest.folded(claimed, F.col("path")) == F.col("root")).alias("verified"), "n_chars").collect()
    assert len(rows) == 2500 and all(r["same"] == r["verified"] and r["n_chars"] == 5 for r in rows)


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "s", "en", 5, "text", "", 0)], SCHEMA)
    row = manifest.manifest(docs).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["path"] == []
    assert manifest.manifest(docs.where("false")).count() == 0
