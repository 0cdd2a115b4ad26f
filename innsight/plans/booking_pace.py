"""Pace jobs over the current state of every booking: lead times, cancellations, pickup and room occupancy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.operators.cleaning import clean_reservations
from innsight.operators.ingest import latest_versions
from innsight.operators.reports import CANCELLED_LABEL
from innsight.operators.series import expand_stays, stays_touching
from innsight.plans.common import fresh_run_id, store_for
from innsight.sources.tables import read_dimensions, read_reservations, read_table

# What pace jobs read of a booking. Versions that tie on their change and load times are compared in this order.
VERSION_COLUMNS = ["booking_id", "property_id", "booked_on", "arrival", "departure", "adults", "minors", "rooms",
                   "room_type_id", "channel_id", "status_id", "alt_adults", "alt_minors", "last_changed_at", "loaded_at"]
# Least days before arrival of each lead-time class.
LEAD_BOUNDS = (0, 1, 8, 31, 91)


def _current(raw: DataFrame, columns: list[str]) -> DataFrame:
    """The latest version of every booking, cleaned."""
    return clean_reservations(latest_versions(raw.select(*VERSION_COLUMNS)), columns=columns)


def _not_cancelled(bookings: DataFrame, statuses: DataFrame) -> DataFrame:
    cancelled = statuses.filter(F.col("status_name") == CANCELLED_LABEL).select("status_id")
    return bookings.join(cancelled, "status_id", "left_anti")


def lead_times(raw: DataFrame, channels: DataFrame) -> DataFrame:
    """Current bookings with a channel name and the days from booking to arrival.

    The days are negative for a booking entered after arrival. Bookings without a readable booking
    date or a channel name are left out; a channel id with two names counts under each.
    """
    rows = _current(raw, ["booked_on", "arrival", "channel_id", "status_id"])
    named = channels.filter("channel_name is not null").select("channel_id", "channel_name")
    return (rows.filter("booked_on is not null").join(named, "channel_id")
            .select("channel_name", "status_id", F.trunc("arrival", "month").alias("arrival_month"),
                    F.datediff(F.to_date("arrival"), F.to_date("booked_on")).alias("lead_days")))


def booking_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings by days before arrival per channel and arrival month, and the share on the books by then."""
    channels, _, _ = read_dimensions(spark, data_dir)
    counts = lead_times(read_reservations(spark, data_dir), channels).groupBy("channel_name", "arrival_month", "lead_days").agg(
        F.count(F.lit(1)).alias("bookings"))
    month = Window.partitionBy("channel_name", "arrival_month")
    return (counts.withColumn("on_books", F.sum("bookings").over(month.orderBy(F.desc("lead_days"))))
            .withColumn("share_on_books", F.col("on_books") / F.sum("bookings").over(month)))


def cancellation_by_lead_time(spark: SparkSession, data_dir: str, bounds: tuple[int, ...] = LEAD_BOUNDS) -> DataFrame:
    """Share of bookings that end up cancelled per channel and lead-time class, to size overbooking allowances."""
    channels, statuses, _ = read_dimensions(spark, data_dir)
    lead_from = F.greatest(*[F.when(F.col("lead_days") >= b, b) for b in bounds], F.lit(bounds[0])).cast("int")
    cancelled = statuses.filter(F.col("status_name") == CANCELLED_LABEL).select("status_id", F.lit(1).alias("_cancelled"))
    return (lead_times(read_reservations(spark, data_dir), channels).join(cancelled, "status_id", "left")
            .groupBy("channel_name", lead_from.alias("lead_from"))
            .agg(F.count(F.lit(1)).alias("bookings"), F.count("_cancelled").alias("cancelled"))
            .withColumn("cancelled_share", F.col("cancelled") / F.col("bookings")))


def occupancy_rate_by_room_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied rooms over the rooms a property has, per property, room class and night.

    Every class with rooms or stays has a row for each night from the property's first to its last
    occupied one. The rate is null for a class without rooms and above 1 when overbooked.
    """
    _, statuses, room_types = read_dimensions(spark, data_dir)
    classes = room_types.filter("room_class is not null").select("room_type_id", "room_class")
    bookings = _current(read_reservations(spark, data_dir), ["property_id", "arrival", "nights", "rooms", "room_type_id", "status_id"])
    stays = _not_cancelled(bookings, statuses).join(classes, "room_type_id")
    occupied = expand_stays(stays, carry=["property_id", "room_class", "rooms"]).groupBy("property_id", "room_class", "stay_date").agg(
        F.coalesce(F.sum("rooms"), F.lit(0)).alias("occupied_rooms"))
    available = read_table(spark, data_dir, "room_inventory").join(classes, "room_type_id").groupBy("property_id", "room_class").agg(
        F.coalesce(F.sum("rooms"), F.lit(0)).alias("available_rooms"))
    spans = occupied.groupBy("property_id").agg(F.min("stay_date").alias("first"), F.max("stay_date").alias("last"))
    listed = occupied.select("property_id", "room_class").union(available.select("property_id", "room_class")).distinct()
    nights = listed.join(spans, "property_id").select("property_id", "room_class", F.explode(F.sequence("first", "last")).alias("stay_date"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return (nights.join(occupied, ["property_id", "room_class", "stay_date"], "left").join(available, ["property_id", "room_class"], "left")
            .select("property_id", "room_class", "stay_date", zero("occupied_rooms"), zero("available_rooms"))
            .withColumn("occupancy_rate", F.try_divide("occupied_rooms", "available_rooms")))


def _known_states(raw: DataFrame, known_from: Column) -> DataFrame:
    """The version of each booking that was the current one, from each date at which new rows of it are known: known_from, known_until, version."""
    rest = [c for c in VERSION_COLUMNS if c not in ("last_changed_at", "loaded_at")]
    # Ordered as versions are: a null change time is the oldest, and nulls are below any value.
    version = F.struct("last_changed_at", "loaded_at", *rest)
    by_date = raw.groupBy("booking_id", known_from.alias("known_from")).agg(F.max(version).alias("version"))
    order = Window.partitionBy("booking_id").orderBy("known_from")
    return by_date.select("known_from", F.max("version").over(order).alias("version"), F.lead("known_from").over(order).alias("known_until"))


def booking_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest nights on the books per coming month as known at every month start, and the change since the last one.

    A booking's state only changes in months that deliver a version of it. Each state is therefore
    summed once, with the span of month starts at which it was the current one.
    """
    _, statuses, _ = read_dimensions(spark, data_dir)
    raw = read_reservations(spark, data_dir).select(*VERSION_COLUMNS)
    known_from = F.add_months(F.trunc("loaded_at", "month"), 1)
    states = _known_states(raw, known_from)
    stays = clean_reservations(states.select("version.*", "known_from", "known_until"),
                               columns=["property_id", "arrival", "nights", "guests", "status_id", "known_from", "known_until"])
    nights = expand_stays(_not_cancelled(stays, statuses), carry=["property_id", "guests", "known_from", "known_until"])
    sums = nights.groupBy("property_id", "known_from", "known_until", F.trunc("stay_date", "month").alias("stay_month")).agg(
        F.coalesce(F.sum("guests"), F.lit(0)).alias("guests"))
    end = raw.agg(F.max(known_from).alias("end"))  # one row
    last = F.least("stay_month", "end", F.add_months("known_until", -1))
    seen = (sums.join(F.broadcast(end)).withColumn("last", last).filter("known_from <= last")
            .select("property_id", "stay_month", "guests", "end", F.explode(F.expr("sequence(known_from, last, interval 1 month)")).alias("snapshot_date")))
    now = seen.select("property_id", "snapshot_date", "stay_month", F.col("guests").alias("now"), F.lit(0).alias("before"))
    following = F.add_months("snapshot_date", 1)
    before = (seen.filter((following <= F.col("end")) & (following <= F.col("stay_month")))
              .select("property_id", following, "stay_month", F.lit(0), "guests"))
    return now.union(before).groupBy("property_id", "snapshot_date", "stay_month").agg(
        F.sum("now").cast("bigint").alias("guest_nights"), (F.sum("now") - F.sum("before")).cast("bigint").alias("pickup"))


def pickup_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2019, 12, 1), days: int = 30, weeks: int = 13) -> DataFrame:
    """Guests of each property for the coming nights: those on the books plus what usually still comes in.

    What comes in for a night ``k`` days ahead is the mean, over the last ``weeks`` nights of the same weekday, of the
    guests that each gained after it was ``k`` days ahead itself. Only rows loaded before ``as_of`` count. Each
    state of a booking is expanded once, and adds to a night's figure on the dates between which it was current.
    """
    _, statuses, _ = read_dimensions(spark, data_dir)
    day = F.lit(as_of.isoformat()).cast("date")
    raw = read_reservations(spark, data_dir).select(*VERSION_COLUMNS).filter(F.to_date("loaded_at") < day)
    # A row is known from the first midnight after it was loaded.
    states = _known_states(raw, F.date_add(F.to_date("loaded_at"), 1))
    columns = ["property_id", "arrival", "nights", "guests", "status_id", "known_from", "known_until"]
    first, end = as_of - dt.timedelta(7 * weeks), as_of + dt.timedelta(days)
    stays = stays_touching(clean_reservations(states.select("version.*", "known_from", "known_until"), columns=columns), first.isoformat(), end.isoformat())
    nights = expand_stays(_not_cancelled(stays, statuses), carry=["property_id", "guests", "known_from", "known_until"]).filter(
        F.col("stay_date").between(F.lit(first.isoformat()).cast("date"), F.lit((end - dt.timedelta(1)).isoformat()).cast("date")))

    def held(at: Column) -> Column:
        current = (F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at))
        return F.when(current, F.coalesce("guests", F.lit(0))).otherwise(0)

    ahead = F.datediff("stay_date", day)
    same_weekday = F.filter(F.sequence(F.lit(0), F.lit(days - 1)), lambda k: F.pmod(k - ahead, F.lit(7)) == 0)
    dealt = nights.withColumn("ahead", F.explode(F.when(ahead >= 0, F.array(ahead)).otherwise(same_weekday)))
    past = F.col("stay_date") < day
    sums = dealt.groupBy("property_id", "ahead").agg(
        F.sum(F.when(~past, held(day))).alias("on_books"), F.sum(F.when(past, held(day) - held(F.date_sub("stay_date", F.col("ahead"))))).alias("gained"))
    coming = raw.select("property_id").distinct().select("property_id", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead"))
    known = coming.join(sums, ["property_id", "ahead"], "left").select(
        "property_id", F.date_add(day, F.col("ahead")).alias("stay_date"), F.coalesce("on_books", F.lit(0)).cast("bigint").alias("on_books"),
        (F.coalesce("gained", F.lit(0)) / F.lit(float(weeks))).alias("pickup"))
    return store_for(spark, "pickup_forecast", data_dir).save(known.withColumn("guests", F.col("on_books") + F.col("pickup")), fresh_run_id(), "forecast")


def revenue_per_available_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room nights sold, average nightly rate and revenue per available room for each property, month and currency.

    A booking's fare is spread evenly over its nights. It gives one row for each month it touches, not one per night.
    Amounts are not converted; a currency code counts in upper case without surrounding spaces, and an empty one as null.
    """
    _, statuses, _ = read_dimensions(spark, data_dir)
    current = latest_versions(read_reservations(spark, data_dir).select(*VERSION_COLUMNS, "fare", "currency_code"))
    bookings = clean_reservations(current, columns=["property_id", "arrival", "nights", "rooms", "fare", "status_id"], extra=["currency_code"]).filter("nights > 0")
    first = F.to_date("arrival")
    stays = _not_cancelled(bookings, statuses).select("*", first.alias("first"), F.date_add(first, F.col("nights")).alias("left"))
    months = F.sequence(F.trunc("first", "month"), F.trunc(F.date_sub("left", 1), "month"), F.expr("interval 1 month"))
    parts = stays.withColumn("month", F.explode(months))
    here = F.datediff(F.least("left", F.add_months("month", 1)), F.greatest("first", "month"))
    currency = F.nullif(F.upper(F.trim("currency_code")), F.lit(""))
    sold = parts.groupBy("property_id", "month", currency.alias("currency")).agg(
        F.sum(F.coalesce("rooms", F.lit(0)) * here).cast("bigint").alias("room_nights"),
        F.sum(F.coalesce("fare", F.lit(0.0)) * here / F.col("nights")).alias("revenue"))
    rooms = read_table(spark, data_dir, "room_inventory").groupBy("property_id").agg(F.sum("rooms").alias("rooms"))
    available = (F.coalesce("rooms", F.lit(0)) * F.dayofmonth(F.last_day("month"))).cast("bigint")
    ratio = lambda a, b: F.try_divide(F.col(a), F.nullif(F.col(b), F.lit(0)).cast("double"))
    return (sold.join(rooms, "property_id", "left").withColumn("available_room_nights", available)
            .select("property_id", "month", "currency", "room_nights", "revenue", ratio("revenue", "room_nights").alias("average_rate"),
                    "available_room_nights", ratio("revenue", "available_room_nights").alias("revenue_per_available")))
