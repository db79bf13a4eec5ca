"""All operators and pipeline stages on rows with nulls anywhere, repeats, clashing columns, and on empty tables."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from corpus import made_up_texts

from quantfold.llm import chat, jobs, licenses, mixing, near_duplicates, packing, personal, quality, repeats, secrets, vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, kept int, n long, tokens string"


def odd_documents(spark):
    texts = made_up_texts(seed=9, n=80)
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "s", None, None, 1, None, "x") for i, t in enumerate(texts)]
    rows += [rows[20], rows[20], rows[30]]
    rows += [(None, t, None, None, None, None, None, None, None) for t in (None, texts[40], texts[41], "only here " * 30)]
    return spark.createDataFrame(rows, SCHEMA)


OPERATORS = {
    "repeats": repeats.remove_repeats,
    "mixing": lambda docs: mixing.mix_sources(docs, {}, ["lang", "source"], 1.0),
    "secrets": secrets.find_secrets,
    "near duplicates": near_duplicates.near_duplicates,
    "quality": lambda docs: quality.judge_quality(docs, None),
    "packing": lambda docs: packing.pack_documents(docs).where("piece = 0"),
    "personal data": lambda docs: personal.find_personal(docs, personal.fit_entity_model(docs)),
    "licenses": licenses.find_licenses,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(spark, name):
    docs = odd_documents(spark)
    count = lambda frame: sorted(((r["doc_id"] is None, r["doc_id"] or 0, r["count"]) for r in frame.groupBy("doc_id").count().collect()))
    assert count(OPERATORS[name](docs)) == count(docs)
    assert OPERATORS[name](docs.where("false")).count() == 0


def test_vectors_without_ids_and_repeated(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0]), (None, None), (3, [1.0, 0.1]), (4, [0.0, 1.0])]
    got = vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"] or 0, r["component_id"]) for r in got if r["vec_id"]) == [(1, 1), (1, 1), (3, 1), (4, 4)]
    assert len(got) == 6


def test_messages_with_nulls(spark):
    rows = [(1, 0, "user", None), (1, None, None, "b"), (None, 1, "user", "c"), (1, 0, "user", None)]
    turns = chat.reply_paths(chat.threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    assert [[(t["role"], t["text"]) for t in r["turns"]] for r in turns] == [[("", "b"), ("user", ""), ("user", "")]]


def test_pipeline_stages_take_odd_rows(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    spark.createDataFrame([(50, 1, 0), (60, 0, None), (None, None, 1)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    for docs in (odd_documents(spark), odd_documents(spark).where("false")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, str(tmp_path))
            assert kept.columns == docs.columns
            docs = kept
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()


def test_pipeline_keeps_one_of_each_group_and_removes_what_it_finds(spark, tmp_path):
    clean = [t for t in made_up_texts(seed=11, n=60)[8:] if t and len(t.split()) > 120]
    text = clean[0] + " write to someone@mail.example now"  # a made-up address
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate([text, text, text.replace("now", "soon"), "too short"])],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    rows = docs.collect()
    assert [r["doc_id"] for r in rows] == [0]
    assert "<email>" in rows[0]["text"] and "@" not in rows[0]["text"] and rows[0]["n_chars"] == len(rows[0]["text"])


def test_stored_conversations_read_back(spark):
    folder = os.path.join(os.environ.get("TEST_DATA_DIR", ""), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no stored conversations")
    stored = jobs.corpus_table(spark, folder, "conversations")
    want: dict[int, list] = {}
    for r in stored.collect():
        want.setdefault(r["conv_id"], []).append((r["turn"], r["role"] or "", r["text"] or ""))
    for r in jobs.conversation_texts(stored).collect():
        turns = want.pop(r["conv_id"])
        assert r["n_turns"] == len(turns)
        assert r["loss_chars"] == sum(len(t) for _, role, t in turns if role == "assistant")
    assert not want
