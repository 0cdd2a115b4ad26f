"""Cleaning of raw booking rows.

Every step is a narrow, row-local expression, so the whole of :func:`clean_reservations` is
one shuffle-free stage that Spark fuses into a single whole-stage-codegen span after the scan.
Rows are never deduplicated here: a repeated row stays repeated, as the downstream occupancy
counts every delivered booking row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions.dates import parse_date_text, whole_days_between

DATE_COLUMNS = ["booked_on", "arrival", "departure"]

# The clean table: the analysis columns of a booking, in order (guest name and e-mail dropped).
CLEAN_COLUMNS = [
    "booking_id", "property_id", "booked_on", "arrival", "departure", "guests", "adults",
    "minors", "nights", "rooms", "room_type_id", "channel_id", "fare", "country_id",
    "package_id", "agency_id", "status_id",
]

# Status of a day-use booking: a same-day stay with this status counts as one night.
DAY_USE_STATUS = 9


def parse_dates(df: DataFrame, cols: list[str] = DATE_COLUMNS, strict: bool = False) -> DataFrame:
    """Replace date texts with timestamps.

    Unreadable text becomes null; with ``strict=True`` a non-null text that cannot be read fails
    the job instead, naming the column and the text.
    """
    if not strict:
        return df.withColumns({c: parse_date_text(c) for c in cols})
    out = {}
    for c in cols:
        parsed = parse_date_text(c)
        bad = F.col(c).isNotNull() & parsed.isNull()
        message = F.concat(F.lit(f"unreadable date in {c}: '"), F.col(c), F.lit("'"))
        out[c] = F.when(bad, F.raise_error(message).cast("timestamp_ntz")).otherwise(parsed)
    return df.withColumns(out)


def cast_identifiers(df: DataFrame, cols: list[str] | None = None, prefix: str = "ID_") -> DataFrame:
    """Cast listed (or prefixed) id columns to decimal text without fraction; null stays null."""
    targets = cols if cols is not None else [c for c in df.columns if c.startswith(prefix)]
    return df.withColumns({c: F.col(c).cast("bigint").cast("string") for c in targets})


def fill_from(df: DataFrame, fallbacks: dict[str, str]) -> DataFrame:
    """Fill nulls of each column from its fallback column; zero is a value and is kept."""
    return df.withColumns({c: F.coalesce(F.col(c), F.col(f)) for c, f in fallbacks.items()})


def derive_guests(df: DataFrame) -> DataFrame:
    """guests = adults + minors, null when either is null."""
    return df.withColumn("guests", F.col("adults") + F.col("minors"))


def derive_nights(df: DataFrame, start: str = "arrival", end: str = "departure") -> DataFrame:
    """nights = whole days from arrival to departure, floored."""
    return df.withColumn("nights", whole_days_between(F.col(start), F.col(end)))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def prepare_counts(df: DataFrame) -> DataFrame:
    """The count and date steps of cleaning, without dropping any row."""
    df = fill_from(df, {"adults": "alt_adults", "minors": "alt_minors"})
    df = derive_guests(df)
    df = parse_dates(df)
    return derive_nights(df)


def clean_reservations(raw: DataFrame, keys: list[str] | None = None, extra: list[str] | None = None,
                       columns: list[str] | None = None) -> DataFrame:
    """Raw extract rows to clean bookings.

    Steps, in order: fill adults and minors from their second-source twins, recompute guests,
    parse dates, recompute nights, resolve same-day stays, drop unordered or unreadable dates,
    clamp negative fares, keep the clean columns (plus ``keys`` and ``extra`` columns asked for).
    With ``columns``, only those are kept, and the scan reads no more than they and the filter need.

    The row filter is applied as a generator (each kept row becomes a one-element array that is
    exploded). A plain filter would be pushed below the projections with the date parsing inlined
    into its condition, parsing every date text several times per row; the generator keeps the
    parse to once per text.
    """
    df = prepare_counts(raw)
    same_day = _true(F.col("nights") == 0)
    promoted = same_day & _true(F.col("status_id") == DAY_USE_STATUS) & _true(F.col("guests") > 0)
    keep = (~same_day | promoted) & _true(F.col("arrival") <= F.col("departure"))
    cols = list(columns or CLEAN_COLUMNS)
    for c in (keys or []) + (extra or []):
        if c not in cols:
            cols.append(c)
    values = {c: F.col(c) for c in cols}
    if "nights" in values:
        values["nights"] = F.when(promoted, F.lit(1)).otherwise(F.col("nights"))
    if "fare" in values:
        values["fare"] = F.when(F.col("fare") < 0, F.lit(0.0)).otherwise(F.col("fare"))
    row = F.struct(*[v.alias(c) for c, v in values.items()])
    return df.select(F.explode(F.when(keep, F.array(row))).alias("_clean")).select("_clean.*")


def recover_zero_guests(clean: DataFrame) -> DataFrame:
    """Where guests is 0, use alt_adults + alt_minors of the same row; adults and minors stay.

    ``clean`` must carry ``alt_adults`` and ``alt_minors`` (ask :func:`clean_reservations` for them).
    """
    return clean.withColumn(
        "guests",
        F.when(F.col("guests") == 0, F.col("alt_adults") + F.col("alt_minors")).otherwise(F.col("guests")),
    )
