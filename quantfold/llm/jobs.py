"""Corpus jobs over a folder of stored tables: each applies one operator to its whole table.

The results are compact: counts, and digests by which two runs can be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.llm import (chat, language_model, licenses, mixing, near_duplicates, packing, personal, quality, repeats, secrets, vectors,
                           whitening)
from quantfold.llm.text import slices
from quantfold.sources.tables import table_path

#: Target weights of the stored corpus: long texts before short ones, English before other languages.
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {"domain": {"long": 0.7, "short": 0.3}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}
MIX_SHARE = 0.8
LONG_TEXT = 2000


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document, how many of them repeat 50-word passages of earlier documents, and a digest of the rest."""
    kept = repeats.remove_repeats(corpus_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def with_domain(docs: DataFrame) -> DataFrame:
    """Add ``domain``: long or short texts."""
    size = F.length(F.coalesce("text", F.lit("")))
    return docs.withColumn("domain", F.when(size >= LONG_TEXT, "long").otherwise("short"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn to the target weights, in up to two epochs."""
    docs = with_domain(corpus_table(spark, folder, "documents"))
    return mixing.mix_sources(docs, MIX_WEIGHTS, MIX_LEVELS, MIX_SHARE, epochs=2, tokens=packing.token_count(spark))


def span_report(found: DataFrame, kinds: tuple[str, ...], counted: tuple[str, ...]) -> DataFrame:
    """Counts by kind, a digest of the spans that patterns found, and all spans as text."""
    def place(e: Column) -> Column:
        return F.struct(e["start"].alias("start"), F.array_position(F.array(*map(F.lit, kinds)), e["kind"]).alias("order"),
                        e["end"].alias("end"), e["kind"].alias("kind"), e["by_pattern"].alias("by_pattern"))

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda e: F.concat_ws(":", e["kind"], e["start"], e["end"])), ",")

    found = found.select("doc_id", F.array_sort(F.transform("entities", place)).alias("spans"))
    base = F.filter("spans", lambda e: e["by_pattern"])
    base_kinds = F.transform(base, lambda e: e["kind"])
    counts = [(F.size(base_kinds) - F.size(F.array_remove(base_kinds, kind))).cast("long").alias(f"n_{kind}") for kind in counted]
    return found.select("doc_id", *counts, F.sha2(told(base), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document."""
    return span_report(secrets.find_secrets(corpus_table(spark, folder, "documents")), secrets.KINDS, secrets.KINDS[:3])


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked by a cosine of 0.95 or more."""
    return vectors.similar_vectors(corpus_table(spark, folder, "embeddings"), at_least=0.95)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85 percent of their three-word shingles."""
    return near_duplicates.near_duplicates(corpus_table(spark, folder, "documents"), width=3, percent=85)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict per document."""
    docs = corpus_table(spark, folder, "documents")
    return quality.judge_quality(docs, quality.fit_line_model(docs, corpus_table(spark, folder, "labels")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens."""
    return packing.pack_documents(corpus_table(spark, folder, "documents"), capacity=1024)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document."""
    docs = corpus_table(spark, folder, "documents")
    return span_report(personal.find_personal(docs, personal.fit_entity_model(docs)), personal.KINDS, personal.KINDS)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices per document."""
    return licenses.find_licenses(corpus_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors along their four leading components."""
    return whitening.whiten(corpus_table(spark, folder, "embeddings"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is, by word pairs of six sevenths of all documents."""
    return language_model.score_texts(corpus_table(spark, folder, "documents"), "crc32(cast(doc_id AS string)) % 7 = 2")


def conversation_texts(conversations: DataFrame) -> DataFrame:
    """Each conversation formatted for training and read back: turns, text under the loss mask, and length."""
    formatted = chat.format_paths(chat.reply_paths(chat.threads(conversations), best=1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, mask in zip(batch.column("formatted").to_pylist(), batch.column("mask").to_pylist()):
                turns = chat.read_turns(text)
                learned = "".join(chat.unescape(text[span["start"]:span["end"]]) for span in mask)
                rows.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long,"
                                     " loss_sha256 string, formatted_chars long")
