"""What the text operators share: word splitting, reading documents, stored intermediate tables."""

from __future__ import annotations

import ctypes
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from innsight.session import ship_package, shared_dir

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)
# Ids that are sent to every executor, about 60 MB, so that the texts they pick need not be shuffled.
MOST_SENT = 2_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the session's shared folder, for one run's intermediate tables."""
    return f"{shared_dir(spark)}/innsight/llm/{name}-{uuid.uuid4().hex}"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the written copy.

    Later steps then start from files that outlive any executor, and Spark knows their size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_few(ids: DataFrame, name: str) -> DataFrame:
    """``ids``, written once, for a join with texts that is done where the texts are read unless there are very many ids."""
    ids = stored(ids, name)
    return F.broadcast(ids) if ids.count() <= MOST_SENT else ids


def split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Divide ``docs`` where they are read: those whose doc_id may be among the doc_ids of ``ids``, and those where it is not.

    Every executor gets a bitmap of hashed ids, 16 MB for any number of them, so that only texts of the first part
    need to be shuffled for a join. Ids that share a hash with a wanted one are in the first part too.
    """
    part, bits = free_name(docs, "part"), free_name(docs, "bits")
    code = F.xxhash64("doc_id")
    block, place = F.shiftright(code, 15).bitwiseAND(F.lit(4095)), code.bitwiseAND(F.lit(32767)).cast("int")
    bitmap = ids.select(block.alias(part), place.alias("place")).repartition(part).groupBy(part).agg(F.bitmap_construct_agg("place").alias(bits))
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    among = F.coalesce(F.call_function("getbit", byte, place.bitwiseAND(F.lit(7))) == 1, F.lit(False))
    told = docs.join(F.broadcast(bitmap), block == F.col(part), "left")
    return told.filter(among).select(*docs.columns), told.filter(~among).select(*docs.columns)


def return_memory() -> None:
    """Give memory that this process has freed back to the system; Arrow and the C library would keep it for later use."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)


def map_rows(df: DataFrame, rows: Callable[..., Iterator[tuple]], schema: str, chunk: int = 2000) -> DataFrame:
    """Apply a generator to the rows of each partition, as column lists of at most ``chunk`` rows.

    ``rows`` gets one iterator of column tuples and yields output tuples, so it can keep state for
    its partition; output is sent on in batches of bounded length. Python workers outlive their tasks,
    so each partition ends by giving unused memory back to the system.
    """
    ship_package(df.sparkSession)
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces():
            for batch in batches:
                for start in range(0, batch.num_rows, chunk):
                    yield from zip(*(c.to_pylist() for c in batch.slice(start, chunk).columns))

        out: list[tuple] = []
        for row in rows(pieces()):
            out.append(row)
            if len(out) >= 4 * chunk:
                yield _batch(out, target)
                out = []
        if out:
            yield _batch(out, target)
        del out
        return_memory()

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
