"""Token counts with a store of earlier counts, so that each distinct text is encoded once per tokenizer."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.common import map_rows

CACHE = "digest binary, version string, n_tokens bigint"


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer's file: counts made with another file are never used."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def load_encoder(path: str):
    """A function from texts to their numbers of tokens, without begin, end or added special tokens."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document: doc_id, n_bytes, n_tokens, over_limit.

    ``tokenizer`` is a file that every worker can read; ``cache`` is a folder in shared storage that
    holds the counts of earlier runs, keyed by the digests of text and tokenizer. Only texts that it
    lacks are encoded, once each however many copies there are, and their counts are appended. A
    null text counts as an empty one; no other change is made before the digest is taken, since any
    could change the count. Repeated rows give repeated results; extra columns are ignored.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    # Two runs at once may both append a text's count; one is enough.
    known = (lambda: spark.read.schema(CACHE).parquet(cache).filter(F.col("version") == version)
             .groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")))

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        count, held, size = load_encoder(tokenizer), [], 0
        for row in rows:
            held.append(row)
            size += len(row[1])
            if size > 1_000_000:
                yield from zip((d for d, _ in held), [version] * len(held), count([t for _, t in held]))
                held, size = [], 0
        if held:
            yield from zip((d for d, _ in held), [version] * len(held), count([t for _, t in held]))

    distinct = texts.groupBy("digest").agg(F.first("text").alias("text"))
    misses = distinct.join(known(), "digest", "left_anti").select("digest", "text")
    map_rows(misses, encode, CACHE, chunk=200).write.mode("append").parquet(cache)
    sizes = texts.select("doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes"))
    return sizes.join(known(), "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
