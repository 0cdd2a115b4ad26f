"""Staged tables: written once, found again on a rerun, never overwritten in place.

Each stage of a run is written to a fresh attempt folder and, only after Spark commits the
write, recorded in an append-only log table next to it. A rerun with the same ``run_id`` reads
the log and reuses completed stages, so a job restarted after a lost executor or driver resumes
from its last completed stage. Partial attempts are simply never referenced; nothing is deleted.
The log also cuts lineage: later stages read the written table, not the plan that made it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "run_id string, stage string, path string, completed_at timestamp_ntz"


class StageStore:
    """Write-once stage tables below ``root`` with an append-only completion log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_stage_log"

    def completed(self, run_id: str) -> dict[str, str]:
        """Stage name -> path of its latest completed attempt in this run."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return {}
        rows = (log.filter(F.col("run_id") == run_id).groupBy("stage")
                   .agg(F.max_by("path", "completed_at").alias("path")).collect())
        return {r["stage"]: r["path"] for r in rows}

    def unfinished(self, last_stage: str, prefix: str = "") -> str | None:
        """The latest run, among those whose id begins with ``prefix``, if it has not completed ``last_stage``."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return None
        runs = log.filter(F.col("run_id").startswith(prefix)).groupBy("run_id").agg(F.max("completed_at").alias("at"), F.bool_or(F.col("stage") == last_stage).alias("finished"))
        latest = runs.orderBy(F.desc("at"), "run_id").first()
        return latest["run_id"] if latest and not latest["finished"] else None

    def load(self, run_id: str, stage: str) -> DataFrame | None:
        path = self.completed(run_id).get(stage)
        return self.spark.read.parquet(path) if path else None

    def save(self, df: DataFrame, run_id: str, stage: str, partition_by: list[str] | None = None) -> DataFrame:
        path = f"{self.root}/{run_id}/{stage}/attempt-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        entry = self.spark.createDataFrame(
            [(run_id, stage, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return self.spark.read.parquet(path)

    def stage(self, run_id: str, stage: str, build: Callable[[], DataFrame],
              partition_by: list[str] | None = None) -> DataFrame:
        """The completed table of ``stage`` if there is one, else ``build()`` written and read back."""
        done = self.load(run_id, stage)
        if done is not None:
            return done
        return self.save(build(), run_id, stage, partition_by)


def write_stage(df: DataFrame, path: str) -> None:
    """Persist a derived table as Parquet at a new path (fails rather than overwrite)."""
    df.write.mode("errorifexists").parquet(path)


def export_csv(df: DataFrame, path: str) -> str:
    """Write one UTF-8 CSV file with a header, empty fields for nulls and quoted special text.

    The rows meet in one task only for the write, behind a shuffle, so the selection itself runs in
    parallel; an export is a download-sized selection by design.
    """
    (df.repartition(1).write.mode("errorifexists")
       .option("header", True).option("encoding", "UTF-8")
       .option("nullValue", "").option("emptyValue", '""')
       .option("quoteAll", False).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
       .csv(path))
    return path
