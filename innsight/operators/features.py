"""Model features of a daily series: calendar, cyclical, holiday, scaling and training windows.

The model feature order is fixed and the first feature is the target:
guests, adults, minors, weekday_sin, weekday_cos, month_sin, month_cos, day_of_year,
is_weekend, is_holiday.

Everything per series (scaling ranges, sliding windows, the chronological split) is a window
partitioned by the series keys and ordered by day, so the features, the scaler and the windows
share one shuffle on the keys. Rows here are days, a few thousand per series.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.operators.joins import flag_holidays

FEATURES = ["guests", "adults", "minors", "weekday_sin", "weekday_cos", "month_sin", "month_cos",
            "day_of_year", "is_weekend", "is_holiday"]
STEPS = 15
DEFAULT_KEYS = ["property_id"]


def _holidays_of_year(y: Column) -> Column:
    """Mexican statutory holidays of year ``y`` as an array of dates.

    1 January; the first Monday of February (5 February before 2006); the third Monday of March
    (21 March before 2007); 1 May; 16 September; the third Monday of November (20 November
    before 2006); 25 December; and inauguration day in inauguration years: 1 December every six
    years from 1970 to 2018, 1 October every six years from 2024.
    """
    def d(m: int, day: int) -> Column:
        return F.make_date(y, F.lit(m), F.lit(day))

    first_monday_feb = F.next_day(d(1, 31), "Mon")
    third_monday_mar = F.date_add(F.next_day(F.last_day(d(2, 1)), "Mon"), 14)
    third_monday_nov = F.date_add(F.next_day(d(10, 31), "Mon"), 14)
    inauguration = (F.when((y >= 1970) & (y <= 2018) & ((y - 1970) % 6 == 0), d(12, 1))
                     .when((y >= 2024) & ((y - 2024) % 6 == 0), d(10, 1)))
    days = F.array(
        d(1, 1),
        F.when(y < 2006, d(2, 5)).otherwise(first_monday_feb),
        F.when(y < 2007, d(3, 21)).otherwise(third_monday_mar),
        d(5, 1), d(9, 16),
        F.when(y < 2006, d(11, 20)).otherwise(third_monday_nov),
        d(12, 25), inauguration)
    return F.filter(days, lambda x: x.isNotNull())


def holiday_calendar(spark, first_year: int, last_year: int) -> DataFrame:
    """Holiday dates for the years first_year..last_year, one row per distinct date."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    return holidays_for_years(years)


def holidays_for_years(years: DataFrame, year: str = "year") -> DataFrame:
    return years.select(F.explode(_holidays_of_year(F.col(year))).alias("holiday_date")).distinct()


def holiday_calendar_spanning(df: DataFrame, date: str = "stay_date", extra_years: int = 1) -> DataFrame:
    """Holidays for every year from the first to the last year of ``date`` in ``df``, plus extra years.

    The year range is computed by Spark (one aggregate row), never collected.
    """
    span = df.agg(F.year(F.min(date)).alias("lo"), (F.year(F.max(date)) + extra_years).alias("hi"))
    years = span.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("year"))
    return holidays_for_years(years)


def cyclical_encode(df: DataFrame, col: str, period: int) -> DataFrame:
    """Add ``<col>_sin`` and ``<col>_cos``: sine and cosine of 2 pi x / period."""
    angle = F.lit(2 * math.pi) * F.col(col) / period
    return df.withColumns({f"{col}_sin": F.sin(angle), f"{col}_cos": F.cos(angle)})


def calendar_features(df: DataFrame, date: str = "stay_date") -> DataFrame:
    """weekday (Monday 0), month, day of year, weekend flag, and their sine/cosine encodings."""
    days = df.withColumns({
        "weekday": F.weekday(F.col(date)).cast("int"), "month": F.month(F.col(date)).cast("int"),
        "day_of_year": F.dayofyear(F.col(date)).cast("int"),
        "is_weekend": (F.weekday(F.col(date)) >= 5).cast("int"),
    })
    return cyclical_encode(cyclical_encode(days, "weekday", 7), "month", 12)


FEATURE_TABLE_COLUMNS = ["weekday", "month", "day_of_year", "is_weekend", "weekday_sin", "weekday_cos",
                         "month_sin", "month_cos", "is_holiday"]


def is_holiday(date: str = "stay_date") -> Column:
    """1 on a statutory holiday, else 0, from the date alone."""
    return F.coalesce(F.array_contains(_holidays_of_year(F.year(date)), F.col(date)), F.lit(False)).cast("int")


def training_features(occupancy: DataFrame, calendar: DataFrame | None = None,
                      keys: list[str] = DEFAULT_KEYS) -> DataFrame:
    """Occupancy rows with calendar, cyclical and holiday features, in the feature table's order.

    Holidays are the statutory ones unless a ``calendar`` of other dates is given.
    """
    out = calendar_features(occupancy)
    out = out.withColumn("is_holiday", is_holiday()) if calendar is None else flag_holidays(out, calendar)
    return out.select(*keys, "stay_date", "guests", "adults", "minors", *FEATURE_TABLE_COLUMNS)


def fit_minmax(df: DataFrame, cols: list[str] = FEATURES, keys: list[str] = DEFAULT_KEYS) -> DataFrame:
    """Per key and feature: min_value, max_value and the feature's position in the model order."""
    long = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"), F.col(c).cast("double").alias("v"))
        for i, c in enumerate(cols)])).alias("_f")).select(*keys, "_f.*")
    return long.groupBy(*keys, "feature", "position").agg(
        F.min("v").alias("min_value"), F.max("v").alias("max_value")).select(
        *keys, "feature", F.col("position").cast("int"), "min_value", "max_value")


def scale(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo), or x - lo for a constant feature; values outside are not clipped."""
    return F.when(hi == lo, x - lo).otherwise((x - lo) / (hi - lo))


def unscale(s: Column, lo: Column, hi: Column) -> Column:
    return s * (hi - lo) + lo


def wide_stats(stats: DataFrame, cols: list[str] = FEATURES, keys: list[str] = DEFAULT_KEYS) -> DataFrame:
    """One row per key with ``<feature>_min`` and ``<feature>_max`` columns."""
    aggs = []
    for c in cols:
        aggs += [F.max(F.when(F.col("feature") == c, F.col("min_value"))).alias(f"{c}_min"),
                 F.max(F.when(F.col("feature") == c, F.col("max_value"))).alias(f"{c}_max")]
    return stats.groupBy(*keys).agg(*aggs)


def apply_minmax(df: DataFrame, stats: DataFrame, cols: list[str] = FEATURES,
                 keys: list[str] = DEFAULT_KEYS) -> DataFrame:
    """Scale each feature by its key's fitted range (joins one stats row per key)."""
    wide = wide_stats(stats, cols, keys)
    joined = df.join(wide, keys, "left")
    return joined.withColumns({c: scale(F.col(c).cast("double"), F.col(f"{c}_min"), F.col(f"{c}_max"))
                               for c in cols}).drop(*[f"{c}_{s}" for c in cols for s in ("min", "max")])


def invert_minmax(df: DataFrame, stats: DataFrame, col: str, feature: str | None = None,
                  keys: list[str] = DEFAULT_KEYS) -> DataFrame:
    """Undo scaling of ``col`` with its key's range of ``feature`` (default: the column's own name)."""
    feature = feature or col
    w = wide_stats(stats.filter(F.col("feature") == feature), [feature], keys)
    lo, hi = F.col(f"{feature}_min"), F.col(f"{feature}_max")
    return (df.join(w, keys, "left").withColumn(col, unscale(F.col(col), lo, hi))
              .drop(f"{feature}_min", f"{feature}_max"))


def sliding_windows(scaled: DataFrame, features: list[str] = FEATURES, steps: int = STEPS,
                    keys: list[str] = DEFAULT_KEYS, date: str = "stay_date") -> DataFrame:
    """Per key, ordered by day: window i has rows i..i+steps-1 as inputs and row i+steps's target.

    Returns (keys, stay_date of the labelled day, inputs array<array<double>>, label, idx, n)
    where idx is the 0-based window index and n the key's window count.
    """
    part = Window.partitionBy(*keys) if keys else Window.partitionBy()
    order = part.orderBy(date)
    row = F.array(*[F.col(c).cast("double") for c in features])
    out = (scaled.withColumn("_row", row)
                 .withColumn("inputs", F.collect_list("_row").over(order.rowsBetween(-steps, -1)))
                 .withColumn("_rn", F.row_number().over(order))
                 .withColumn("_days", F.count(F.lit(1)).over(part)))
    return out.filter(F.col("_rn") > steps).select(
        *keys, date, "inputs", F.col(features[0]).cast("double").alias("label"),
        (F.col("_rn") - steps - 1).alias("idx"), (F.col("_days") - steps).alias("n"))


def chronological_split(windows: DataFrame, test: float = 0.2, validation: float = 0.1) -> DataFrame:
    """The last ceil(test n) windows are 'test'; of the other m, the first floor((1 - validation) m) train."""
    n = F.col("n")
    n_test = F.ceil(n * F.lit(test))
    m = n - n_test
    n_train = F.floor(m * F.lit(1 - validation))
    split = (F.when(F.col("idx") >= m, F.lit("test"))
              .when(F.col("idx") < n_train, F.lit("train")).otherwise(F.lit("validation")))
    return windows.withColumn("split", split)


def training_windows(features: DataFrame, keys: list[str] = DEFAULT_KEYS, steps: int = STEPS,
                     stats: DataFrame | None = None) -> DataFrame:
    """Scaled windows with labels and a train/validation/test split per key."""
    st = stats if stats is not None else fit_minmax(features, FEATURES, keys)
    scaled = apply_minmax(features, st, FEATURES, keys)
    win = chronological_split(sliding_windows(scaled, FEATURES, steps, keys))
    return win.select(*keys, "stay_date", "inputs", "label", "split")


def weekday_share(series: DataFrame, part: str = "adults", total: str = "guests",
                  keys: list[str] = DEFAULT_KEYS, date: str = "stay_date") -> DataFrame:
    """Per key and weekday, the mean of the daily part/total ratios (days with total 0 skipped)."""
    ratio = F.try_divide(F.col(part).cast("double"), F.nullif(F.col(total).cast("double"), F.lit(0.0)))
    return (series.withColumn("_r", ratio).filter(F.col("_r").isNotNull())
                  .groupBy(*keys, F.weekday(F.col(date)).cast("int").alias("weekday"))
                  .agg(F.avg("_r").alias("adult_share")))


def extend_horizon(series: DataFrame, horizon: int = 30, keys: list[str] = DEFAULT_KEYS,
                   date: str = "stay_date") -> DataFrame:
    """Days last+1 .. last+horizon per key with calendar and holiday features and null measures."""
    if not 1 <= horizon <= 730:
        raise ValueError("horizon must be between 1 and 730 days")
    last = series.groupBy(*keys).agg(F.max(date).alias("_last"))
    future = last.select(*keys, F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias(date))
    future = future.withColumns({m: F.lit(None).cast("bigint") for m in ("guests", "adults", "minors")})
    out = calendar_features(future, date).withColumn("is_holiday", is_holiday(date))
    return out.select(*keys, date, "guests", "adults", "minors", *FEATURE_TABLE_COLUMNS)


def prepare_training_set(series: DataFrame, calendar: DataFrame | None = None, keys: list[str] = DEFAULT_KEYS,
                         steps: int = STEPS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Daily series to (windows with splits, scaler statistics, unscaled feature table)."""
    features = training_features(series, calendar, keys)
    stats = fit_minmax(features, FEATURES, keys)
    windows = training_windows(features, keys, steps, stats)
    return windows, stats, features
