"""Shared plumbing of the jobs: loading inputs and the stage store of one run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators.cleaning import clean_reservations as clean_rows
from innsight.operators.joins import enrich
from innsight.session import job_dir
from innsight.sources.stages import StageStore
from innsight.sources.tables import read_dimensions, read_reservations, table_path


def store_for(spark: SparkSession, job: str, data_dir: str) -> StageStore:
    """The stage store of one job over one extract location."""
    return StageStore(spark, job_dir(spark, job, data_dir))


def fresh_run_id() -> str:
    """A new run id, for jobs whose every call is a run of its own."""
    return uuid.uuid4().hex[:16]


def clean_from(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Clean bookings of the extract in ``data_dir`` (optionally with extra raw columns)."""
    return clean_rows(read_reservations(spark, data_dir), extra=extra)


def stays_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bookings with only the columns that nightly and daily guest series are made of."""
    return clean_rows(read_reservations(spark, data_dir), columns=["property_id", "arrival", "nights", "guests", "adults", "minors"])


def enriched_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bookings of the extract joined to channel, status and room-type names."""
    channels, statuses, room_types = read_dimensions(spark, data_dir)
    return enrich(clean_from(spark, data_dir), channels, statuses, room_types)


def input_state(spark: SparkSession, data_dir: str) -> str:
    """A short text that changes when a file of the extract or its dimensions is added, removed or rewritten.

    Only names, sizes and times of files are read.
    """
    paths = [table_path(data_dir, name) for name in ("reservations", "channels", "statuses", "room_types")]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    state = files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0] or 0
    return f"{state % 2**64:016x}"


def by_month(bookings: DataFrame) -> DataFrame:
    """Bookings with their ``arrival_month``, dealt so that a month is written in few files however large it is."""
    return bookings.withColumn("arrival_month", F.trunc("arrival", "month")).hint("rebalance", "arrival_month")


def report_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched bookings stored by arrival month, which all reports read.

    The first report over a given state of the input files cleans, joins and stores them; later ones read the
    stored table, and of it only the months of their selection.
    """
    store = store_for(spark, "report_bookings", data_dir)
    return store.stage(input_state(spark, data_dir), "by_month", lambda: by_month(enriched_from(spark, data_dir)), partition_by=["arrival_month"])
