"""Tables kept in buckets, so that a change rewrites only the buckets it touches.

Each bucket of a table is one or several folders of files that are never changed. An update writes new folders for
the buckets it touches, then appends one list that names the folders of every bucket. That list is the commit:
readers follow the latest one, and what a stopped update left behind is never named. All tables of a store
share the list, so they change together.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMITS = "seq int, applied_through timestamp_ntz, name string, bucket bigint, path string"

# Column with the number of a row's bucket.
BUCKET = "_bucket"

# The folders of every bucket of a table.
Folders = dict[int, list[str]]


def dealt(rows: DataFrame, bucket: Column) -> DataFrame:
    """Rows with the number of their bucket, each bucket in one task."""
    return rows.withColumn(BUCKET, bucket.cast("bigint")).repartition(BUCKET)


@dataclass(frozen=True)
class Commit:
    """One state of a store: how far its input was applied, and the folders of every bucket by table."""

    seq: int
    applied_through: dt.datetime
    folders: dict[str, Folders]


class BucketStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> Commit | None:
        """The latest commit. The driver reads one row per folder."""
        try:
            log = self.spark.read.schema(_COMMITS).parquet(f"{self.root}/_commits")
        except AnalysisException:
            return None
        seq = log.agg(F.max("seq")).first()[0]
        if seq is None:
            return None
        rows = log.filter(F.col("seq") == seq).collect()
        folders: dict[str, Folders] = {}
        for row in rows:
            if row["name"] is not None:
                folders.setdefault(row["name"], {}).setdefault(row["bucket"], []).append(row["path"])
        return Commit(seq, rows[0]["applied_through"], folders)

    def read(self, folders: Folders, schema: StructType | str, buckets: list[int] | None = None) -> DataFrame:
        """The rows of the named buckets, or of all; buckets without a folder are empty."""
        wanted = folders if buckets is None else set(buckets) & set(folders)
        paths = [path for bucket in wanted for path in folders[bucket]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, name: str, rows: DataFrame) -> Folders:
        """Write :func:`dealt` rows, each bucket to a folder of its own; readers don't see them before a commit names them."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        rows.write.partitionBy(BUCKET).parquet(path)
        written = self.spark.read.schema(f"{BUCKET} bigint").parquet(path).distinct().collect()
        return {row[0]: [f"{path}/{BUCKET}={row[0]}"] for row in written}

    def commit(self, seq: int, applied_through: dt.datetime, folders: dict[str, Folders]) -> None:
        """Make a new state visible. One file is appended, so readers see all of it or nothing."""
        rows = [(seq, applied_through, None, None, None)]
        rows += [(seq, applied_through, name, bucket, path) for name, listed in folders.items() for bucket, paths in listed.items() for path in paths]
        self.spark.createDataFrame(rows, _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
