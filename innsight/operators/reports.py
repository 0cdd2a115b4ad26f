"""Report selections and aggregations over enriched bookings.

All reports are one partial aggregate, a shuffle on the group key and a final aggregate; the
group keys (channel, room type, day, property) have bounded cardinality, so the final stage is
small whatever the number of bookings. Null group keys are left out, as a report cannot show
them. "Bookings" counts rows with a non-null id (not distinct) unless a report says distinct.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.operators.joins import map_codes
from innsight.session import materialize

FACETS = ["channel_name", "status_name", "room_type_name"]
# Status name that marks a cancelled booking, matched exactly.
CANCELLED_LABEL = "RESERVACION CANCELADA"
# Guest-country codes shown in the country report and their display names.
COUNTRY_NAMES = {157: "México", 0: "Sin definir", 38: "Canadá", 232: "Estados Unidos"}


def _midnight(value: str | dt.date) -> Column:
    return F.lit(str(value)[:10]).cast("date").cast("timestamp_ntz")


def filter_date_range(df: DataFrame, col: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Keep rows whose date column lies in [start 00:00, end 00:00], both inclusive.

    If the table is stored by ``arrival_month``, only months that can hold such rows are read: those of the range
    for arrivals, and those up to its end for departures, which never come before the arrival.
    """
    if "arrival_month" in df.columns and col in ("arrival", "departure"):
        month = lambda value: F.trunc(F.lit(str(value)[:10]).cast("date"), "month")
        df = df.filter(F.col("arrival_month") <= month(end))
        if col == "arrival":
            df = df.filter(F.col("arrival_month") >= month(start))
    return df.filter(F.col(col).between(_midnight(start), _midnight(end)))


def filter_facets(df: DataFrame, selections: dict[str, list[str] | None]) -> DataFrame:
    """AND of IN-lists; an empty or missing list means every non-null value (orphans drop)."""
    cond = F.lit(True)
    for col in FACETS:
        values = selections.get(col) or []
        cond = cond & (F.col(col).isin(values) if values else F.col(col).isNotNull())
    for col, values in selections.items():
        if col not in FACETS:
            cond = cond & (F.col(col).isin(values) if values else F.col(col).isNotNull())
    return df.filter(cond)


def select_report(df: DataFrame, date_col: str | None = None, start: str | None = None,
                  end: str | None = None, selections: dict[str, list[str]] | None = None) -> DataFrame:
    """A report selection: an optional date range on one date column and facet value lists."""
    if date_col is not None:
        df = filter_date_range(df, date_col, start, end)
    return filter_facets(df, selections or {})


def _bookings() -> Column:
    return F.count("booking_id")


def _money_sum(col: str = "fare") -> Column:
    return F.coalesce(F.sum(col), F.lit(0.0))


def bookings_by_channel(df: DataFrame) -> DataFrame:
    """Bookings per channel name with each channel's share of all channel-attributed bookings."""
    agg = df.filter(F.col("channel_name").isNotNull()).groupBy("channel_name").agg(_bookings().alias("bookings"))
    share = F.col("bookings") / F.sum("bookings").over(Window.partitionBy())
    return agg.withColumn("share", share).orderBy(F.desc("bookings"), F.asc("channel_name"))


def revenue_by_channel(df: DataFrame) -> DataFrame:
    """Fare total per channel name, highest first."""
    return (df.filter(F.col("channel_name").isNotNull()).groupBy("channel_name")
              .agg(_money_sum().alias("revenue")).orderBy(F.desc("revenue"), F.asc("channel_name")))


def channel_summary(df: DataFrame) -> DataFrame:
    """Bookings, revenue, mean nights and mean guests per channel, ordered by revenue."""
    return (df.filter(F.col("channel_name").isNotNull()).groupBy("channel_name")
              .agg(_bookings().alias("bookings"), _money_sum().alias("revenue"),
                   F.avg("nights").alias("mean_nights"), F.avg("guests").alias("mean_guests"))
              .orderBy(F.desc("revenue"), F.asc("channel_name")))


def top_channel_trend(df: DataFrame, k: int = 5) -> DataFrame:
    """Bookings per booking date for the ``k`` channels with most bookings; no zero fill.

    Bookings are aggregated once per (day, channel); the top channels are chosen from those
    aggregates (rows with no booking date still count towards a channel's total), so the
    bookings are scanned once and only the small aggregate is filtered by the top list.
    """
    per_day = (df.filter(F.col("channel_name").isNotNull() & F.col("booking_id").isNotNull())
                 .groupBy(F.to_date("booked_on").alias("booked_date"), "channel_name")
                 .agg(_bookings().alias("bookings")))
    top = (per_day.groupBy("channel_name").agg(F.sum("bookings").alias("_total"))
                  .orderBy(F.desc("_total"), F.asc("channel_name")).limit(k).select("channel_name"))
    return (per_day.filter(F.col("booked_date").isNotNull())
                   .join(F.broadcast(top), "channel_name", "left_semi")
                   .select("booked_date", "channel_name", "bookings"))


def _kpi_columns() -> list[Column]:
    return [
        F.count_distinct("booking_id").alias("unique_bookings"),
        _money_sum().alias("revenue"),
        F.avg("nights").alias("mean_nights"),
        F.rint(F.avg("guests")).cast("bigint").alias("mean_guests"),
        F.try_divide(F.sum("guests"), F.nullif(F.sum("rooms"), F.lit(0))).cast("double").alias("guests_per_room"),
    ]


def executive_kpis(df: DataFrame) -> DataFrame:
    """One row: distinct bookings, revenue, mean nights, mean guests (half-even) and guests per room."""
    return df.agg(*_kpi_columns())


def cancellation_rate(df: DataFrame, label: str = CANCELLED_LABEL) -> DataFrame:
    """Rows, cancelled rows (exact status label) and their percentage; 0 when there are no rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.count_if(F.col("status_name") == label).alias("cancelled")).withColumn(
        "pct_cancelled",
        F.coalesce(F.try_divide(F.col("cancelled") * F.lit(100.0), F.nullif(F.col("row_count"), F.lit(0))), F.lit(0.0)))


def executive_kpis_by_property(df: DataFrame, label: str = CANCELLED_LABEL, keys: list[str] = ["property_id"]) -> DataFrame:
    """The headline figures and the cancellation percentage for every property in one pass.

    Distinct bookings per property need a shuffle on (property, booking); Spark plans the
    distinct count with an expand-free two-level aggregate because it is the only distinct one.
    """
    return df.groupBy(*keys).agg(
        *_kpi_columns(),
        (F.count_if(F.col("status_name") == label) * F.lit(100.0) / F.count(F.lit(1))).alias("pct_cancelled"),
    )


def bookings_by_date(df: DataFrame) -> DataFrame:
    """Bookings per calendar date of booked_on (null dates left out)."""
    return (df.filter(F.col("booked_on").isNotNull()).groupBy(F.to_date("booked_on").alias("booked_date"))
              .agg(_bookings().alias("bookings")))


def nights_by_room_type(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` room types with the highest mean nights, ties by name."""
    means = df.filter(F.col("room_type_name").isNotNull()).groupBy("room_type_name").agg(F.avg("nights").alias("mean_nights"))
    return top_k(means, [F.desc_nulls_last("mean_nights"), F.asc("room_type_name")], k)


def revenue_by_room_type(df: DataFrame) -> DataFrame:
    """Fare total per room type name, highest first."""
    return (df.filter(F.col("room_type_name").isNotNull()).groupBy("room_type_name")
              .agg(_money_sum().alias("revenue")).orderBy(F.desc("revenue"), F.asc("room_type_name")))


def stay_length_histogram(df: DataFrame, cap: int = 10) -> DataFrame:
    """Stays per night count up to ``cap``; longer stays share bucket ``cap + 1``; empty buckets absent."""
    bucket = F.when(F.col("nights") <= cap, F.col("nights")).otherwise(F.lit(cap + 1)).cast("int")
    return (df.filter(F.col("nights").isNotNull()).groupBy(bucket.alias("bucket"))
              .agg(F.count(F.lit(1)).alias("stays")).orderBy("bucket"))


def guest_composition(df: DataFrame) -> DataFrame:
    """Total adults and total minors as two rows (0 when there is nothing to sum)."""
    totals = df.agg(F.coalesce(F.sum("adults"), F.lit(0)).cast("bigint").alias("adults"),
                    F.coalesce(F.sum("minors"), F.lit(0)).cast("bigint").alias("minors"))
    return totals.unpivot([], ["adults", "minors"], "kind", "persons")


def bookings_by_country(df: DataFrame, mapping: dict[int, str] = COUNTRY_NAMES) -> DataFrame:
    """Bookings per mapped country code; shares are over mapped countries only.

    Aggregates first and labels after, so the lookup join sees one row per country.
    """
    agg = (df.filter(F.col("country_id").isNotNull()).groupBy("country_id")
             .agg(_bookings().alias("bookings")))
    named = map_codes(agg, "country_id", mapping, "country")
    share = F.col("bookings") / F.sum("bookings").over(Window.partitionBy())
    return (named.select("country_id", "country", "bookings").withColumn("share", share)
                 .orderBy(F.desc("bookings"), F.asc("country_id")))


def executive_breakdowns(df: DataFrame, label: str = CANCELLED_LABEL, cap: int = 10) -> DataFrame:
    """All figures of the executive page from one pass over the bookings.

    One row for each booking date (``kind`` 'date'), room type ('room'), length of stay up to ``cap`` ('stay'), guest
    country ('country'), and one for everything ('all'), each with the same sums. Partial aggregation keeps one row
    per group and task. Distinct bookings are counted for 'all' only.
    """
    sets = {"date": F.to_date("booked_on"), "room": F.col("room_type_name"),
            "stay": F.when(F.col("nights") <= cap, F.col("nights")).when(F.col("nights") > cap, cap + 1), "country": F.col("country_id")}
    keyed = df.select("*", *[c.alias(f"_{name}") for name, c in sets.items()])
    keys = [F.col(f"_{name}") for name in sets]
    # The bit of a key is set where it is not grouped by.
    every = 2 ** len(keys) - 1
    kind = F.when(F.grouping_id() == every, "all")
    for place, name in enumerate(sets):
        kind = kind.when(F.grouping_id() == every - 2 ** (len(keys) - 1 - place), name)
    return keyed.groupingSets([[k] for k in keys] + [[]], *keys).agg(
        kind.alias("kind"), F.count_distinct(F.when(F.grouping_id() == every, F.col("booking_id"))).alias("unique_bookings"),
        _bookings().alias("bookings"), F.count(F.lit(1)).alias("row_count"), _money_sum().alias("revenue"), F.avg("nights").alias("mean_nights"),
        *_kpi_columns()[3:], F.sum("adults").alias("adults"), F.sum("minors").alias("minors"), F.count_if(F.col("status_name") == label).alias("cancelled"))


def executive_report(df: DataFrame, k: int = 20, mapping: dict[int, str] = COUNTRY_NAMES) -> DataFrame:
    """Headline figures and every breakdown of some bookings: section, item, value.

    Each section holds what the report of its name gives for the same bookings. Without bookings, only the headline
    figures and the guest composition have rows.
    """
    figures = materialize(executive_breakdowns(df))
    of = lambda kind: figures.filter((F.col("kind") == kind) & (F.col(f"_{kind}").isNotNull()))
    one = df.sparkSession.range(1).join(F.broadcast(figures.filter("kind = 'all'")), how="left")
    share = F.coalesce(F.col("cancelled") * 100.0 / F.col("row_count"), F.lit(0.0))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    headline = {("kpis", "unique_bookings"): zero("unique_bookings"), ("kpis", "revenue"): zero("revenue"), **{("kpis", c): F.col(c) for c in ("mean_nights", "mean_guests", "guests_per_room")},
                ("kpis", "pct_cancelled"): share, ("guest_composition", "adults"): zero("adults"), ("guest_composition", "minors"): zero("minors")}
    rows = F.array(*[F.struct(F.lit(s).alias("section"), F.lit(i).alias("item"), v.cast("double").alias("value")) for (s, i), v in headline.items()])
    out = one.select(F.explode(rows).alias("_r")).select("_r.*")
    longest = of("room").orderBy(F.desc_nulls_last("mean_nights"), F.asc("_room")).limit(k)
    countries = map_codes(of("country").withColumnRenamed("_country", "country_id"), "country_id", mapping, "country")
    for section, table, item, value in (
            ("bookings_by_date", of("date"), "_date", "bookings"), ("nights_by_room_type", longest, "_room", "mean_nights"), ("revenue_by_room_type", of("room"), "_room", "revenue"),
            ("stay_length_histogram", of("stay"), "_stay", "row_count"), ("bookings_by_country", countries, "country", "bookings")):
        out = out.union(table.select(F.lit(section), F.col(item).cast("string"), F.col(value).cast("double")))
    return out


def date_bounds(df: DataFrame, cols: list[str] = ["booked_on", "arrival", "departure"]) -> DataFrame:
    """Minimum and maximum of each date column, plus an 'all' row across them."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    row = df.agg(*aggs)
    mins = [F.col(f"{c}__min") for c in cols]
    maxs = [F.col(f"{c}__max") for c in cols]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min_value"),
                        F.col(f"{c}__max").alias("max_value")) for c in cols]
    structs.append(F.struct(F.lit("all").alias("column_name"), F.least(*mins).alias("min_value"),
                            F.greatest(*maxs).alias("max_value")))
    return row.select(F.explode(F.array(*structs)).alias("b")).select("b.*")


def facet_values(df: DataFrame, cols: list[str] = FACETS) -> DataFrame:
    """Distinct non-null values of each filter column, ranked in binary string order."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("facet"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("f")).select("f.*").filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("facet").orderBy(F.col("value").cast("binary"))
    return long.withColumn("position", F.row_number().over(w).cast("int"))


def top_k(df: DataFrame, by: list[Column], k: int | None = None) -> DataFrame:
    """Sort by the given columns (use ``desc_nulls_last`` etc.) and optionally keep ``k`` rows."""
    out = df.orderBy(*by)
    return out.limit(k) if k is not None else out


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """First and last ``n`` rows under an ascending, nulls-last order, with their 1-based position.

    Each side is a top-k (``TakeOrderedAndProject``) over the whole table; the position of a tail
    row is the row count minus its place from the end.
    """
    asc = [F.col(c).asc_nulls_last() for c in order]
    desc = [F.col(c).desc_nulls_first() for c in order]
    total = df.count()
    head = df.orderBy(*asc).limit(n)
    tail = df.orderBy(*desc).limit(n)
    wa = Window.orderBy(*asc)
    wd = Window.orderBy(*desc)
    head = head.withColumn("position", F.row_number().over(wa).cast("bigint")).withColumn("side", F.lit("head"))
    tail = tail.withColumn("position", (F.lit(total) + 1 - F.row_number().over(wd)).cast("bigint")).withColumn("side", F.lit("tail"))
    return head.unionByName(tail)
