"""Preparation jobs: clean and enrich bookings, nightly facts and daily occupancy series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.operators import cleaning, joins, series
from innsight.plans.common import clean_from, enriched_from, fresh_run_id, stays_from, store_for
from innsight.sources.tables import read_dimensions, stack_dimensions


def clean_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bookings, written as the clean stage table and read back."""
    store = store_for(spark, "clean_reservations", data_dir)
    return store.save(clean_from(spark, data_dir), fresh_run_id(), "clean")


def enrich_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bookings with channel, status and room-type names, written as the enriched table."""
    store = store_for(spark, "enrich_reservations", data_dir)
    return store.save(enriched_from(spark, data_dir), fresh_run_id(), "enriched")


def expand_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per night of each clean booking row, written as the nightly table."""
    nights = series.expand_stays(
        clean_from(spark, data_dir),
        carry=["booking_id", "property_id", "status_id", "guests", "adults", "minors"])
    nights = nights.select("booking_id", "property_id", "stay_date", "night", "status_id",
                           "guests", "adults", "minors")
    store = store_for(spark, "expand_stays", data_dir)
    return store.save(nights, fresh_run_id(), "nightly")


def nightly_guest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests, adults and minors per property and occupied night, unadjusted and with gaps."""
    return series.nightly_guest_totals(stays_from(spark, data_dir))


def daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelled daily series per property, written as the occupancy table."""
    occ = series.daily_occupancy(stays_from(spark, data_dir))
    store = store_for(spark, "daily_occupancy", data_dir)
    return store.save(occ, fresh_run_id(), "occupancy")


def daily_guests_unadjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily guests per property without the dip shift: clipped, gap-filled, rounded."""
    return series.daily_occupancy(stays_from(spark, data_dir), shift=None, measures=["guests"])


def level_shift_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nightly level before and during the 2020 dip per property and measure, and the shift."""
    nightly = series.nightly_guest_totals(stays_from(spark, data_dir))
    return series.level_shift_amounts(nightly)


def recover_zero_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration variant of cleaning that takes second-source counts for a zero guest total."""
    clean = clean_from(spark, data_dir, extra=["loaded_at", "alt_adults", "alt_minors"])
    return cleaning.recover_zero_guests(clean).select(
        "booking_id", "loaded_at", "guests", "adults", "minors", "nights")


def orphan_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids used by clean bookings that have no dimension row, with their row counts."""
    channels, statuses, room_types = read_dimensions(spark, data_dir)
    return joins.orphan_dimension_keys(clean_from(spark, data_dir), channels, statuses, room_types)


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three dimension files named by position, written as named tables, in one long table."""
    channels, statuses, room_types = read_dimensions(spark, data_dir)
    store = store_for(spark, "load_dimensions", data_dir)
    run = fresh_run_id()
    channels = store.save(channels, run, "channels")
    statuses = store.save(statuses, run, "statuses")
    room_types = store.save(room_types, run, "room_types")
    return stack_dimensions(channels, statuses, room_types)
