"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes all documents its predecessor kept, as Parquet, and is
written as Parquet for the next.  All but the last return the columns of
``documents``.  A row without an id cannot be referred to: no stage
drops it, and mixing never repeats it.  A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.llm import jobs, mixing, near_duplicates, packing, personal, quality
from quantfold.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    model = quality.fit_line_model(docs, jobs.corpus_table(spark, sf_dir, "labels"))
    rejected = quality.judge_quality(docs, model).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    redacted = personal.redact_personal(docs, personal.fit_entity_model(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources nearer to their target weights: all documents once, and again those of sources that fall short."""
    drawn = mixing.mix_sources(jobs.with_domain(docs), jobs.MIX_WEIGHTS, jobs.MIX_LEVELS, share=1.0, epochs=2,
                               tokens=packing.token_count(spark), at_least=1)
    again = docs.join(drawn.where("epoch = 1").select("doc_id"), "doc_id", "left_semi")
    return docs.unionByName(again.select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each_group),
    ("personal_data", without_personal_data),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = jobs.corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
