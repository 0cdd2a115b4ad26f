"""A versioned model store on shared storage.

Each version is a folder holding the fitted MLlib model, of whatever kind, and the scaler statistics it was
trained with. An append-only registry table lists versions with their training figures, and a second
append-only table holds evaluation metrics per version. Earlier versions are never touched, so any of them can
be loaded again, or be made the one that serves. Times are in UTC, so that the latest entry stays the latest when
clocks change.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PredictionModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.dates import ntz_literal

_REGISTRY_SCHEMA = "model_version string, created_at timestamp_ntz, train_windows bigint, train_rmse double, fitted_through date"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.registry_path = f"{self.root}/_registry"
        self.metrics_path = f"{self.root}/_metrics"

    @staticmethod
    def new_version() -> str:
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"v{now}-{uuid.uuid4().hex[:6]}"

    def save(self, model: PredictionModel, scaler: DataFrame, train_windows: int,
             train_rmse: float, version: str | None = None, fitted_through: dt.date | None = None) -> str:
        """Store a version; ``fitted_through`` is the last day it has learnt from, if it was fitted up to a cutoff."""
        version = version or self.new_version()
        model.write().save(f"{self.root}/{version}/model")
        scaler.write.mode("errorifexists").parquet(f"{self.root}/{version}/scaler")
        self._register(version, int(train_windows), float(train_rmse), fitted_through)
        return version

    def _register(self, version: str, train_windows: int, train_rmse: float, fitted_through: dt.date | None) -> None:
        entry = self.spark.createDataFrame([(version, utc_now(), train_windows, train_rmse, fitted_through)], _REGISTRY_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.registry_path)

    def serve(self, version: str) -> None:
        """Make a stored version the latest one, which jobs use unless they name another."""
        row = self.versions().filter(F.col("model_version") == version).first()
        if row is None:
            raise LookupError(f"no model version {version} stored under {self.root}")
        self._register(version, row["train_windows"], row["train_rmse"], row["fitted_through"])

    def versions(self) -> DataFrame:
        """One row per version, as it was last registered."""
        try:
            entries = self.spark.read.schema(_REGISTRY_SCHEMA).parquet(self.registry_path)
        except AnalysisException:
            return self.spark.createDataFrame([], _REGISTRY_SCHEMA)
        last = entries.groupBy("model_version").agg(F.max_by(F.struct(*entries.columns), "created_at").alias("_entry"))
        return last.select("_entry.*")

    def latest(self) -> str | None:
        row = self.versions().orderBy(F.desc("created_at"), F.desc("model_version")).select("model_version").first()
        return row[0] if row else None

    def load(self, version: str | None = None) -> tuple[PredictionModel, DataFrame, str]:
        version = version or self.latest()
        if version is None:
            raise LookupError(f"no model version stored under {self.root}")
        model = DefaultParamsReader.loadParamsInstance(f"{self.root}/{version}/model", self.spark)
        scaler = self.spark.read.parquet(f"{self.root}/{version}/scaler")
        return model, scaler, version

    def log_metrics(self, metrics: DataFrame, version: str) -> None:
        (metrics.withColumn("model_version", F.lit(version))
                .withColumn("logged_at", ntz_literal(utc_now()))
                .coalesce(1).write.mode("append").parquet(self.metrics_path))

    def metrics(self) -> DataFrame:
        return self.spark.read.parquet(self.metrics_path)
