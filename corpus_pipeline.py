"""From raw documents to training tokens: the text operators in turn, each on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.common import read_documents, stored
from innsight.llm.jobs import vocabulary
from innsight.llm.merge_dropout import encode_documents
from innsight.llm.mixing import mixed_documents
from innsight.llm.near_duplicates import keep_one_of_each_group
from innsight.llm.passages import drop_passages
from innsight.llm.repetition import keep_unrepetitive


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat themselves too much, or have hardly any words, go; so do null and empty texts."""
    return keep_unrepetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays. Null and empty texts are equal, so one of them stays."""
    return keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages that recur are cut out of the texts; every document stays, also one left without words. Null stays null."""
    return drop_passages(docs).withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are left out or repeated so that sources come near their target weights.

    Null and empty texts weigh nothing, and stay or go by their place in the seeded order.
    """
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document; a null or empty text has none."""
    return encode_documents(docs, vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
