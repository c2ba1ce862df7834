"""The training-corpus pipeline: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept and is written before the
next one reads it:

1. language: documents in which no language can be told go;
2. near duplicates: one document of each group of copies stays;
3. decontamination: documents that repeat a benchmark passage go;
4. secrets: credentials inside texts are replaced by a mark;
5. packing: documents are laid out, as token ids, in sequences of one length.

All stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.llm import decontamination, language_id, near_duplicates, packing, secret_scan
from motionlens.llm.shared import sample, settle, table


def _aside(docs: DataFrame) -> DataFrame:
    """All columns but the text under other names, so that no operator replaces them."""
    return docs.toDF(*(c if c == "text" else f"kept {c}" for c in docs.columns))


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows set aside."""
    return found.select(*("text" if c == "text" else F.col(f"`kept {c}`").alias(c) for c in docs.columns))


def tell_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are null or hold no letter.  If no document names its language,
    none can be learned, and any text with letters stays."""
    teachers = docs.where("text is not null and lang is not null")
    languages = language_id.learn_languages(
        sample(teachers, language_id.TRAINING_TEXTS, "doc_id", "text"))
    judged = language_id.identify_language(_aside(docs), languages)
    told = F.col("lang_pred") != language_id.UNKNOWN
    return _restored(judged.where(told if languages else F.col("has_letters")), docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that share a window of words with a benchmark item."""
    found = decontamination.find_contamination(_aside(docs), table(spark, sf_dir, "benchmark"))
    return _restored(found.where(F.size("hit_words") == 0), docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets by a mark; ``n_chars`` follows the new text."""
    hidden = secret_scan.redact_secrets(docs)
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lays the documents out in packs, with the token ids of their masked texts."""
    return packing.pack_tokens(docs)


STAGES = [
    ("language_id", tell_language),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
