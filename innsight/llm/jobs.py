"""The operators over a folder of tables: each function takes (spark, data_dir) and reads whole tables.

Tokenizer files come from the folder that TOKENIZER_DIR names on the driver and on every worker.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import lm_scoring, merge_dropout, mixing, near_duplicates, passages, repeated_strings, repetition, token_counts
from innsight.llm.common import read_documents
from innsight.session import job_dir


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Varied segmentations of every document, and the text that they decode to."""
    encoded = merge_dropout.encode_documents(read_documents(spark, data_dir), vocabulary())
    return merge_dropout.decode_documents(encoded, vocabulary())


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of weighted sources takes."""
    return mixing.mix_sources(read_documents(spark, data_dir))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its recurring passages, as a digest of the kept words."""
    cut = passages.drop_passages(read_documents(spark, data_dir).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def drop_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its recurring byte strings, as a digest."""
    return repeated_strings.drop_strings(read_documents(spark, data_dir)).drop("kept")


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return lm_scoring.score_documents(read_documents(spark, data_dir).withColumn("held_out", held_out), vocabulary())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(read_documents(spark, data_dir))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures of every document and whether it is kept."""
    return repetition.repetition_figures(read_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document; counts are kept beside those of earlier runs over the same folder."""
    cache = f"{job_dir(spark, 'token-counts', data_dir)}/counts"
    return token_counts.count_tokens(read_documents(spark, data_dir), vocabulary(), cache)
