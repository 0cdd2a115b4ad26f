"""Ingestion jobs: bronze and quarantine landing, current bookings, and incremental nightly occupancy.

State lives below the session's shared checkpoint folder, one folder per job and extract. Every
write is either an append of rows proven new, or a set of new buckets named by one commit, so a
stopped job can be rerun without writing anything twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from innsight.functions.dates import ntz_literal
from innsight.operators import ingest
from innsight.session import job_dir
from innsight.sources.buckets import BucketStore, Commit, dealt
from innsight.sources.tables import RESERVATIONS, read_reservations

# Bookings are dealt into buckets by blocks of ids. New bookings and recent changes then touch few blocks, as ids
# are given in sequence. Beyond the greatest number of buckets, several blocks share one.
BLOCK_IDS, BUCKETS = 1 << 16, 8192
# Batches add their versions to the history of a bucket as a folder of their own. When a bucket has so many, they are merged into one.
HISTORY_FOLDERS = 8
OCCUPANCY = "property_id bigint, stay_date date, guests bigint, adults bigint, minors bigint, row_count bigint"


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def land_extract(spark: SparkSession, raw: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Append new distinct accepted rows to ``root``/bronze and new rejected rows to ``root``/quarantine."""
    accepted, rejected = ingest.split_extract(raw)
    bronze_path, quarantine_path = f"{root}/bronze", f"{root}/quarantine"
    bronze = _read_or_none(spark, bronze_path, raw.schema)
    quarantine = _read_or_none(spark, quarantine_path, rejected.schema)
    ingest.new_rows(accepted, bronze).write.mode("append").parquet(bronze_path)
    ingest.new_rows(rejected, quarantine).write.mode("append").parquet(quarantine_path)
    return spark.read.parquet(bronze_path), spark.read.parquet(quarantine_path)


def ingest_reservation_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extract: accepted distinct rows to bronze, rejected distinct rows with reasons to quarantine.

    Returns the quarantine table (booking_id, loaded_at, reason). Rerunning over the same extract
    adds nothing.
    """
    root = job_dir(spark, "ingest_reservation_extract", data_dir)
    _, quarantine = land_extract(spark, read_reservations(spark, data_dir), root)
    return quarantine.select("booking_id", "loaded_at", "reason")


def batch_bounds(raw: DataFrame, batches: int) -> list[dt.datetime]:
    """Upper loaded_at bounds splitting the extract into ``batches`` load-ordered batches (last is the max)."""
    qs = [i / batches for i in range(1, batches)]
    row = raw.agg(F.percentile_approx("loaded_at", qs, 1000).alias("q") if qs else F.lit(None).alias("q"),
                  F.max("loaded_at").alias("hi")).first()
    bounds = sorted({*(row["q"] or []), row["hi"]}) if row["hi"] is not None else []
    return bounds


class BookingState:
    """A table of bookings, and if wanted their nightly occupancy, maintained batch by batch in load order.

    ``merge`` puts a batch into the current rows. A batch rewrites the buckets of booking ids and the months of
    nights that it touches. A rerun continues after the last committed load time.

    With more than one of ``folders``, a batch only adds to its buckets until they have that many folders; readers
    merge them. This suits tables that mostly grow, and cannot be had together with occupancy.
    """

    def __init__(self, spark: SparkSession, root: str, with_occupancy: bool = True, block: int = BLOCK_IDS,
                 merge: Callable[[DataFrame | None, DataFrame, Column | None], DataFrame] = ingest.apply_batch, folders: int = 1):
        if with_occupancy and folders > 1:
            raise ValueError("occupancy needs buckets of one folder")
        self.store = BucketStore(spark, root)
        self.with_occupancy = with_occupancy
        self.merge = merge
        self.folders = folders
        self.bucket = F.pmod(F.floor(F.col("booking_id") / block), F.lit(BUCKETS)).cast("bigint")

    def current(self, schema: StructType = RESERVATIONS) -> DataFrame:
        """The stored bookings. A schema of fewer columns must hold all that ``merge`` needs to settle them."""
        rows = self._read(self.store.latest(), "bookings", schema)
        return rows if self.folders == 1 else self.merge(None, rows.repartition("booking_id"), None)

    def occupancy(self) -> DataFrame:
        return self._read(self.store.latest(), "occupancy", OCCUPANCY)

    def _read(self, commit: Commit | None, name: str, schema: StructType | str, buckets: list[int] | None = None) -> DataFrame:
        return self.store.read(commit.folders.get(name, {}) if commit else {}, schema, buckets)

    def apply(self, batch: DataFrame, upper: dt.datetime) -> None:
        """Merge a batch, which holds all rows loaded up to ``upper`` since the last commit, and commit the result."""
        last = self.store.latest()
        touched = [row[0] for row in batch.select(self.bucket.alias("bucket")).distinct().collect()]
        kept = last.folders if last else {}
        stored = kept.get("bookings", {})
        growing = {b: stored[b] for b in touched if b in stored and len(stored[b]) < self.folders}
        before = self._read(last, "bookings", batch.schema, [b for b in touched if b not in growing])
        merged = self.store.write("bookings", self.merge(before, batch, self.bucket))
        written = {"bookings": {b: growing.get(b, []) + paths for b, paths in merged.items()}}
        if self.with_occupancy:
            after = self.store.read(merged, batch.schema)
            changed = after.filter(F.col("loaded_at") > ntz_literal(last.applied_through)) if last else after
            month = F.year("stay_date") * 12 + F.month("stay_date")
            changes = self.store.write("occupancy-changes", dealt(ingest.occupancy_changes(before, changed), month))
            nights = self._read(last, "occupancy", OCCUPANCY, list(changes))
            refreshed = ingest.refresh_occupancy(nights, self.store.read(changes, OCCUPANCY))
            written["occupancy"] = dict.fromkeys(changes) | self.store.write("occupancy", dealt(refreshed, month))
        folders = {name: {b: paths for b, paths in (kept.get(name, {}) | new).items() if paths} for name, new in written.items()}
        self.store.commit(last.seq + 1 if last else 0, upper, folders)

    def run(self, raw: DataFrame, bounds: list[dt.datetime]) -> None:
        """Apply load-ordered batches (loaded_at in (previous bound, bound]) not applied yet."""
        last = self.store.latest()
        lower = last.applied_through if last else None
        for upper in bounds:
            if lower is None or upper > lower:
                rows = raw.filter(F.col("loaded_at") <= ntz_literal(upper))
                self.apply(rows if lower is None else rows.filter(F.col("loaded_at") > ntz_literal(lower)), upper)
                lower = upper


def _maintain(spark: SparkSession, data_dir: str, job: str, batches: int, columns: list[str] = RESERVATIONS.names, **options) -> BookingState:
    """Bring the state of a job up to date. It stores the named columns of the extract."""
    raw = read_reservations(spark, data_dir).select(*columns)
    state = BookingState(spark, job_dir(spark, job, data_dir), **options)
    state.run(raw, batch_bounds(raw, batches))
    return state


def reservation_upsert(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Current state of every booking after applying the extract in load-ordered batches."""
    state = _maintain(spark, data_dir, "reservation_upsert", batches, ingest.CURRENT_COLUMNS, with_occupancy=False)
    return state.current().select(*ingest.CURRENT_COLUMNS)


def current_occupancy_refresh(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Nightly totals of current bookings, refreshed batch by batch for the nights that changed."""
    return _maintain(spark, data_dir, "current_occupancy_refresh", batches, ingest.OCCUPANCY_COLUMNS).occupancy().drop("row_count")


def booking_history(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Every version of every booking with the time in which it was valid, so that reports can be run as of a past moment."""
    state = _maintain(spark, data_dir, "booking_history", batches, with_occupancy=False, merge=ingest.merge_history, folders=HISTORY_FOLDERS)
    # The rows of a version that differ in none of these columns are the same here.
    shown = StructType([RESERVATIONS[c] for c in ("booking_id", "last_changed_at", "loaded_at", *ingest.VERSION_ORDER)])
    return ingest.version_spans(state.current(shown)).select("booking_id", "version", "valid_from", "valid_to", "property_id", "arrival", "departure", "status_id", "fare")
