"""Joins of bookings to their dimensions and to small lookup tables.

Dimension and lookup tables are broadcast only behind a row-count check (:func:`small_side`);
above the bound the join falls back to Spark's own choice (sort-merge, or a broadcast when the
optimizer's size statistics allow it), so a dimension that unexpectedly grows cannot blow up
executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is broadcast without further thought.
BROADCAST_ROW_LIMIT = 100_000

DIMENSION_KEYS = {"channel": "channel_id", "status": "status_id", "room_type": "room_type_id"}
ENRICH_COLUMNS = ["channel_code", "channel_name", "status_code", "status_name",
                  "room_type_code", "room_type_name", "capacity", "room_class"]


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _left_null_safe(left: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    d = small_side(dim).withColumnRenamed(key, "_dim_key")
    return left.join(d, left[key].eqNullSafe(d["_dim_key"]), "left").drop("_dim_key")


def enrich(bookings: DataFrame, channels: DataFrame, statuses: DataFrame, room_types: DataFrame) -> DataFrame:
    """Left-join the three dimensions on their ids, null matching null.

    Bookings without a dimension row keep null dimension columns; a dimension id present twice
    yields one row per match. Dimension text is copied as is.
    """
    out = _left_null_safe(bookings, channels, "channel_id")
    out = _left_null_safe(out, statuses, "status_id")
    out = _left_null_safe(out, room_types, "room_type_id")
    return out.select(*bookings.columns, *ENRICH_COLUMNS)


def map_codes(df: DataFrame, col: str, mapping: dict, label: str) -> DataFrame:
    """Label codes through a literal mapping; rows whose code is unmapped or null are dropped."""
    spark = df.sparkSession
    lookup = spark.createDataFrame([(k, v) for k, v in mapping.items()], f"{col} bigint, {label} string")
    return df.join(F.broadcast(lookup), on=col, how="inner")


def flag_holidays(df: DataFrame, calendar: DataFrame, date: str = "stay_date",
                  holiday: str = "holiday_date", flag: str = "is_holiday") -> DataFrame:
    """Add a 0/1 flag for days found in the holiday calendar.

    The calendar has about ten rows per year of data, so its size is bounded by the span of the
    series; it is still checked before broadcasting.
    """
    cal = small_side(calendar.select(F.col(holiday).alias("_hday")).distinct())
    return (df.join(cal, F.col(date) == F.col("_hday"), "left")
              .withColumn(flag, F.col("_hday").isNotNull().cast("int")).drop("_hday"))


def orphan_dimension_keys(clean: DataFrame, channels: DataFrame, statuses: DataFrame,
                          room_types: DataFrame) -> DataFrame:
    """Non-null ids used by bookings with no row in their dimension, with how many rows use each."""
    parts = []
    for name, dim, key in (("channel", channels, "channel_id"), ("status", statuses, "status_id"),
                           ("room_type", room_types, "room_type_id")):
        used = clean.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.count("*").alias("row_count"))
        known = small_side(dim.select(F.col(key).alias("id")).filter(F.col("id").isNotNull()).distinct())
        parts.append(used.join(known, on="id", how="left_anti").select(F.lit(name).alias("dimension"), "id", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
