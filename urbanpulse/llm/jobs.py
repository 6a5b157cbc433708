"""Published corpus jobs: each takes a session and the folder that holds the
tables as ``<table>.parquet`` and returns a DataFrame over all documents."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm import (class_lm, exact_dedup, fill_in_middle as middles, language_id,
                            line_spread, mixing, near_dedup, phrases, quality_rules,
                            repeated_passages as passages, segment_bpe, token_files,
                            words_kept_once)
from urbanpulse.session import new_run_dir, shared_dir

END_OF_TEXT = 2


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def _fold(doc_id: Column | str, folds: int) -> Column:
    """A stable fold number of each document."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of them stays."""
    return exact_dedup.exact_duplicates(_documents(spark, source_dir))


def token_file_index(spark: SparkSession, source_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as bit-packed token ids and list what the files
    hold: start, length and checksum of each document."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = token_files.write_token_files(_documents(spark, source_dir), tokenizer,
                                             new_run_dir(spark, "token_files"), END_OF_TEXT)
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, source_dir: str,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; digests of the ids and decoded texts."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = segment_bpe.encode_and_decode(_documents(spark, source_dir), tokenizer)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def boilerplate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that many sources repeat."""
    shared_dir(spark)
    return line_spread.remove_widespread_lines(_documents(spark, source_dir))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages that occur more than once; a digest of
    what remains."""
    shared_dir(spark)
    cut = passages.remove_repeated_passages(_documents(spark, source_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    shared_dir(spark)
    return near_dedup.near_duplicates(_documents(spark, source_dir))


def class_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is under a class-based language model that six
    of seven documents train."""
    shared_dir(spark)
    documents = _documents(spark, source_dir)
    found = class_lm.score_texts(documents, documents.filter(_fold("doc_id", 7) != 2))
    return found.select("doc_id", (_fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.judge_quality(_documents(spark, source_dir))


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = _documents(spark, source_dir)
    model = language_id.train(documents.filter(_fold("doc_id", 5) != 0))
    found = language_id.identify(documents, model)
    return found.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score",
                        "ambiguous")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents drawn so that sources, languages and topics meet their
    target shares."""
    shared_dir(spark)
    return mixing.mix_documents(_documents(spark, source_dir))


def repeated_word_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages of fifty words that an earlier one
    holds; a digest of what remains."""
    shared_dir(spark)
    kept = words_kept_once.keep_words_once(_documents(spark, source_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    shared_dir(spark)
    return phrases.collocations(_documents(spark, source_dir))


def fill_in_middle(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents rearranged for learning to fill in a missing middle, with
    digests of the output and of the text restored from it."""
    found = middles.fill_in_middle(_documents(spark, source_dir))
    text = middles.restored(F.col("form"), F.col("output"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(text, 256).alias("restored_sha256"))
