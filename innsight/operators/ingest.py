"""Landing the raw extract: bronze and quarantine tables, and current-state merging of booking versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import is_readable
from innsight.operators.cleaning import DATE_COLUMNS, clean_reservations
from innsight.operators.joins import small_side
from innsight.operators.series import MEASURES, expand_stays
from innsight.sources.buckets import BUCKET, dealt

# Columns of the current-bookings view, in order.
CURRENT_COLUMNS = ["booking_id", "property_id", "reservation_code", "booked_on", "arrival", "departure",
                   "guests", "adults", "minors", "nights", "rooms", "room_type_id", "channel_id", "fare",
                   "country_id", "package_id", "agency_id", "status_id", "last_changed_at", "loaded_at"]
# Columns that decide a booking's nights and guests, and all before them in table order, by which equally late rows are told apart.
OCCUPANCY_COLUMNS = [*CURRENT_COLUMNS[:-2], "alt_adults", "alt_minors", *CURRENT_COLUMNS[-2:]]


def rejection_reason(cols: list[str] = DATE_COLUMNS) -> Column:
    """Comma-joined names of the unreadable date columns, in column order; null when all are readable."""
    parts = [F.when(~is_readable(c), F.lit(c)) for c in cols]
    text = F.concat_ws(",", *parts)
    return F.when(text != "", text)


def split_extract(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) distinct rows; rejected rows carry a ``reason`` column."""
    distinct = raw.dropDuplicates()
    tagged = distinct.withColumn("reason", rejection_reason())
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def new_rows(candidates: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Rows of ``candidates`` not already present in ``existing`` (all columns equal, null equal null)."""
    if existing is None:
        return candidates
    cond = None
    for c in candidates.columns:
        eq = candidates[c].eqNullSafe(existing[c])
        cond = eq if cond is None else cond & eq
    return candidates.join(existing, cond, "left_anti")


# Columns by which rows of one version that were loaded together are told apart, before all others.
VERSION_ORDER = ["property_id", "booked_on", "arrival", "departure", "adults", "minors", "rooms", "room_type_id", "channel_id", "status_id",
                 "alt_adults", "alt_minors", "fare"]


def _row_order(df: DataFrame, first: list[str] = []) -> Column:
    """Latest version first: a known change time beats none, then the later change, then the later load.

    Remaining ties between differing rows go to the greatest row, comparing the columns of ``first``, then the
    others in table order (null below any value), so the choice never depends on arrival or batch order.
    """
    rest = [*first, *[c for c in df.columns if c not in ("last_changed_at", "loaded_at", *first)]]
    return F.struct(F.col("last_changed_at").isNotNull().alias("_known"), "last_changed_at", "loaded_at", *rest)


def _greatest(rows: DataFrame, keys: list[str], first: list[str] = []) -> DataFrame:
    """The greatest row per ``keys`` by :func:`_row_order`, which holds every column, so that a row is shuffled once, not beside its order.

    Rows that are dealt to buckets stay there and are not shuffled again.
    """
    keys = [*[c for c in rows.columns if c == BUCKET], *keys]
    picked = rows.groupBy(*keys).agg(F.max(_row_order(rows, first)).alias("_row"))
    return picked.select(*[F.col(c if c in keys else f"_row.{c}") for c in rows.columns])


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per booking id: its latest version."""
    return _greatest(rows, ["booking_id"])


def _together(stored: DataFrame | None, batch: DataFrame, bucket: Column | None) -> DataFrame:
    rows = batch if stored is None else stored.unionByName(batch)
    return rows if bucket is None else dealt(rows, bucket)


def apply_batch(current: DataFrame | None, batch: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Merge a batch of raw rows into the current bookings. Idempotent and order-independent.

    With ``bucket``, a number that follows from the booking id, the result is dealt by it and ready to be stored. Rows are
    then shuffled once. All rows of a booking meet in one task, where they are sorted, not held.
    """
    return latest_versions(_together(current, batch, bucket))


# Largest number of changed bookings that is broadcast to find their earlier versions.
BATCH_ID_BROADCAST_LIMIT = 1_000_000


def _occupancy_delta(rows: DataFrame, sign: int) -> DataFrame:
    clean = clean_reservations(rows)
    nights = expand_stays(clean, carry=["property_id", *MEASURES])
    return nights.select("property_id", "stay_date",
                         *[(F.coalesce(F.col(m), F.lit(0)) * sign).alias(m) for m in MEASURES],
                         F.lit(sign).cast("bigint").alias("row_count"))


def occupancy_changes(before: DataFrame, changed: DataFrame) -> DataFrame:
    """What changed bookings change in the nightly totals: their old versions' nights taken off, the new versions' added.

    ``before`` has one row per booking, as ``changed`` has. Nights that stay as they are have no row.
    """
    ids = small_side(changed.select("booking_id"), BATCH_ID_BROADCAST_LIMIT)
    both = _occupancy_delta(changed, +1).unionByName(_occupancy_delta(before.join(ids, "booking_id", "left_semi"), -1))
    return _summed(both).filter(F.greatest(*[F.abs(c) for c in (*MEASURES, "row_count")]) > 0)


def _summed(parts: DataFrame) -> DataFrame:
    columns = [*MEASURES, "row_count"]
    return parts.groupBy("property_id", "stay_date").agg(*[F.sum(c).cast("bigint").alias(c) for c in columns])


def refresh_occupancy(occupancy: DataFrame, changes: DataFrame) -> DataFrame:
    """Nightly totals after some changes. ``row_count`` counts the occupying rows; nights without one disappear."""
    return _summed(occupancy.unionByName(changes)).filter(F.col("row_count") > 0)


def merge_history(history: DataFrame | None, batch: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Every version of every booking: one row per booking id and change time. Idempotent and order-independent.

    Rows of one version that differ are settled by load time, then by the columns of VERSION_ORDER. ``bucket`` is that of
    :func:`apply_batch`.
    """
    return _greatest(_together(history, batch, bucket), ["booking_id", "last_changed_at"], VERSION_ORDER)


def version_spans(history: DataFrame) -> DataFrame:
    """Number the versions of each booking by change time (null first) and add the time in which each was valid.

    A booking's versions meet in one window; their number is how often a single booking was changed.
    """
    order = Window.partitionBy("booking_id").orderBy(F.col("last_changed_at").asc_nulls_first())
    return history.withColumns({"version": F.row_number().over(order), "valid_from": F.col("last_changed_at"), "valid_to": F.lead("last_changed_at").over(order)})
