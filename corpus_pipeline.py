"""From raw documents to token ids: the corpus preparation pipeline.

Each stage takes (spark, docs, source_dir), works on all documents that the
stage before it kept, and returns a DataFrame that is written before the next
stage reads it. All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm import (exact_dedup, language_id, mixing, near_dedup, segment_bpe)
from urbanpulse.session import new_run_dir, shared_dir


def _keep(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id ``decisions`` marks as kept."""
    kept = decisions.filter("kept").select("doc_id").distinct()
    return docs.alias("d").join(kept.alias("k"), F.expr("d.doc_id <=> k.doc_id"), "left_semi")


def identify_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Set lang to the identified language. Documents without a language and
    ambiguous ones go."""
    found = (language_id.identify(docs, language_id.train(docs))
             .filter((F.col("lang_pred") != language_id.UNDETERMINED) & ~F.col("ambiguous"))
             .select("doc_id", "lang_pred").dropDuplicates(["doc_id"]))
    joined = docs.alias("d").join(found.alias("f"), F.expr("d.doc_id <=> f.doc_id"))
    return joined.select(*[F.col("f.lang_pred").alias("lang") if c == "lang" else F.col(f"d.`{c}`")
                           for c in docs.columns])


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest doc_id stays."""
    return _keep(docs, exact_dedup.exact_duplicates(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near duplicates stays."""
    shared_dir(spark)
    return _keep(docs, near_dedup.near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their targets."""
    shared_dir(spark)
    return _keep(docs, mixing.mix_documents(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of each document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return segment_bpe.encode_and_decode(docs, tokenizer).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language", identify_languages),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixture", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
