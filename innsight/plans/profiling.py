"""Profiling and data-quality jobs over the raw extract and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.dates import parse_date_text
from innsight.operators import profiling, series, sketches
from innsight.plans.common import clean_from, input_state, stays_from, store_for
from innsight.sources.tables import MEASURES, TEXT_COLUMNS, read_dimensions, read_reservations

# Measures profiled in box plots and shape statistics: main counts, then second-source twins.
SHAPE_MEASURES = ["guests", "adults", "minors", "nights", "rooms", "fare",
                  "alt_guests", "alt_adults", "alt_minors", "alt_nights", "alt_rooms", "alt_fare"]
SAMPLED_MEASURES = ["guests", "adults", "minors", "nights", "rooms", "fare"]
DISTINCT_COLUMNS = ["booking_id", "property_id", "reservation_code", "guest_name", "guest_email",
                    "postal_code", "agency_id", "package_id"]
FREQUENT_COLUMNS = ["property_id", "guest_name", "guest_email", "currency_code", "postal_code"]
APPROX_QS = [0.25, 0.5, 0.75, 0.9, 0.99]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reservations(spark, data_dir)


def counted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each value occurs in each measure and text column of the extract, stored once for each state of its files.

    The jobs that describe single columns all read this table, so together they scan the extract once.
    """
    store = store_for(spark, "counted_values", data_dir)
    return store.stage(input_state(spark, data_dir), "counts", lambda: profiling.value_counts(_raw(spark, data_dir), MEASURES, TEXT_COLUMNS), partition_by=["kind"])


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of each numeric measure of the extract."""
    return profiling.describe_numeric(_raw(spark, data_dir), MEASURES, counts=counted_values(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values, distinct values and the commonest value of each text column of the extract."""
    return profiling.describe_categorical(_raw(spark, data_dir), TEXT_COLUMNS, counts=counted_values(spark, data_dir))


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type, filled and null counts of every column of the extract."""
    return profiling.column_overview(_raw(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the extract that exactly repeat an earlier row."""
    return profiling.duplicate_count(_raw(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty commonest values (null included) of each text column of the extract."""
    return profiling.top_values(_raw(spark, data_dir), TEXT_COLUMNS[:12], k=20, counts=counted_values(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and values beyond them for each numeric measure of the extract."""
    return profiling.box_stats(_raw(spark, data_dir), SHAPE_MEASURES, counts=counted_values(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric measures over pairwise-complete rows."""
    return profiling.correlation_matrix(_raw(spark, data_dir), MEASURES)


def negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric measures holding negative values, and how many."""
    return profiling.negative_counts(_raw(spark, data_dir), MEASURES)


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and how many columns of the extract are fully filled."""
    return profiling.completeness(_raw(spark, data_dir))


def moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, deviation, range, corrected skewness and kurtosis, and percent null per measure."""
    return profiling.moments(_raw(spark, data_dir), SHAPE_MEASURES, counts=counted_values(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values strictly outside the interquartile fences per measure, counted and as a percentage."""
    return profiling.iqr_outliers(_raw(spark, data_dir), SHAPE_MEASURES, counts=counted_values(spark, data_dir))


def sample_values(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """A seeded sample of up to ``n`` non-null values per property and measure, without replacement."""
    return profiling.sample_values(_raw(spark, data_dir), SAMPLED_MEASURES, ["booking_id", "loaded_at"], n, seed)


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per column of the extract: type, nulls, distinct values, bounds, commonest value."""
    return profiling.profile(_raw(spark, data_dir))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the consistency rules of a booking, with how many rows could be checked."""
    raw = _raw(spark, data_dir)
    arr, dep = parse_date_text("arrival"), parse_date_text("departure")
    rules = [
        ("counts_exceed_total", [F.col("adults"), F.col("minors"), F.col("guests")],
         F.col("adults") + F.col("minors") > F.col("guests")),
        ("alt_counts_exceed_total", [F.col("alt_adults"), F.col("alt_minors"), F.col("alt_guests")],
         F.col("alt_adults") + F.col("alt_minors") > F.col("alt_guests")),
        ("arrival_not_before_departure", [arr, dep], arr >= dep),
    ]
    aggs = []
    for i, (_, operands, cond) in enumerate(rules):
        filled = operands[0].isNotNull()
        for o in operands[1:]:
            filled = filled & o.isNotNull()
        aggs += [F.count_if(filled).alias(f"c{i}"), F.count_if(F.coalesce(cond, F.lit(False))).alias(f"v{i}")]
    row = raw.agg(*aggs)
    structs = [F.struct(F.lit(name).alias("rule"), F.col(f"c{i}").alias("checked"), F.col(f"v{i}").alias("violations"))
               for i, (name, _, _) in enumerate(rules)]
    return row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report of failing row counts per check over the extract and its dimensions."""
    raw = _raw(spark, data_dir)
    channels, statuses, room_types = read_dimensions(spark, data_dir)
    dup = profiling.duplicate_count(raw).select(F.lit("duplicate_rows").alias("check_name"),
                                                F.col("duplicates").alias("failing"))
    unreadable = (parse_date_text("booked_on").isNull() | parse_date_text("arrival").isNull()
                  | parse_date_text("departure").isNull())
    reversed_ = parse_date_text("arrival") > parse_date_text("departure")
    # Orphan checks are left joins to the distinct dimension ids; Spark broadcasts them by size.
    flags = raw.select(
        unreadable.alias("unreadable_dates"), F.coalesce(reversed_, F.lit(False)).alias("reversed_dates"),
        F.coalesce(F.col("fare") < 0, F.lit(False)).alias("negative_fare"),
        (F.col("adults").isNull() & F.col("alt_adults").isNull()).alias("missing_adults"),
        "channel_id", "status_id", "room_type_id")
    for key, dim in (("channel_id", channels), ("status_id", statuses), ("room_type_id", room_types)):
        ids = dim.select(F.col(key).alias(f"_{key}")).filter(F.col(f"_{key}").isNotNull()).distinct()
        flags = flags.join(ids, flags[key] == ids[f"_{key}"], "left")
    flags = flags.select(
        "unreadable_dates", "reversed_dates", "negative_fare", "missing_adults",
        (F.col("channel_id").isNotNull() & F.col("_channel_id").isNull()).alias("orphan_channel"),
        (F.col("status_id").isNotNull() & F.col("_status_id").isNull()).alias("orphan_status"),
        (F.col("room_type_id").isNotNull() & F.col("_room_type_id").isNull()).alias("orphan_room_type"))
    names = ["unreadable_dates", "reversed_dates", "negative_fare", "missing_adults",
             "orphan_channel", "orphan_status", "orphan_room_type"]
    row_checks = flags.agg(*[F.count_if(n).alias(n) for n in names]).unpivot([], names, "check_name", "failing")
    repeated = None
    for key, dim in (("channel_id", channels), ("status_id", statuses), ("room_type_id", room_types)):
        part = dim.groupBy(key).count().filter(F.col("count") > 1).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"))
        repeated = part if repeated is None else repeated.unionByName(part)
    rep = repeated.agg(F.sum("n").cast("bigint").alias("failing")).select(
        F.lit("repeated_dimension_key").alias("check_name"), "failing")
    return dup.unionByName(row_checks).unionByName(rep)


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk test of each property's daily guests, adults and minors."""
    occ = series.daily_occupancy(stays_from(spark, data_dir))
    return profiling.normality_test(occ, ["guests", "adults", "minors"])


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of each measure with a bounded rank error, for very large extracts."""
    return profiling.approx_quantiles(_raw(spark, data_dir), SHAPE_MEASURES, APPROX_QS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct values of id and text columns."""
    return profiling.approx_distinct(_raw(spark, data_dir), DISTINCT_COLUMNS)


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values holding at least 1% of rows in busy columns, found in one pass with bounded count error."""
    raw = _raw(spark, data_dir)
    return sketches.frequent_values(profiling.long_text(raw, FREQUENT_COLUMNS), support=0.01, eps=0.001)


def approx_nightly_guests(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Nightly guests per property from a seeded hash sample of clean rows, scaled by 1 / fraction.

    The sample is taken before the stay expansion, so the expensive generator and shuffle see
    only the sampled rows.
    """
    clean = clean_from(spark, data_dir, extra=["loaded_at"])
    bucket = F.pmod(F.xxhash64(F.lit(seed), "booking_id", "loaded_at"), F.lit(1_000_000))
    chosen = clean.filter(bucket < F.lit(int(fraction * 1_000_000)))
    nights = series.expand_stays(chosen, carry=["property_id", "guests"])
    scale = 1.0 / fraction
    return nights.groupBy("property_id", "stay_date").agg(
        F.rint(F.coalesce(F.sum("guests"), F.lit(0)) * F.lit(scale)).cast("bigint").alias("guests"),
        F.count(F.lit(1)).alias("rows_sampled"))
