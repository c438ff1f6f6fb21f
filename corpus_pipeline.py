"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept.  All but the
last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import decontamination, language_id, packing, similar_texts, site_lines
from tidepool.llm.common import bounded_sample, read, staged

#: Labelled documents that the language model learns from, at most.
LANGUAGE_SAMPLE = 20_000


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the languages that the labelled ones teach."""
    labelled = docs.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    return language_id.keep_known(docs, language_id.train(bounded_sample(labelled, "doc_id", LANGUAGE_SAMPLE)))


def drop_site_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take the lines out of the texts that their source repeats."""
    cleaned = site_lines.drop_boilerplate(docs)
    return cleaned.select(*((F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c)) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return similar_texts.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, read(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into pieces and pack these into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_languages),
    ("site-relative line removal", drop_site_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the table ``documents``; each result is written before the next stage reads it."""
    docs = read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = staged(stage(spark, docs, tables_dir), f"stage{number}")
    return docs
