"""Stays to daily occupancy series.

A booking occupies the nights from its arrival day for ``nights`` days (the departure day is not
occupied). :func:`expand_stays` turns each booking row into night rows with a generator, for work on
single nights, and :func:`daily_totals` sums them per series key and night. The daily series for modelling
starts from :func:`running_guest_totals`, which needs two rows per booking. Partial aggregation runs in the same
stage, so only one row per (key, day) and task crosses the shuffle, however skewed the bookings are.

After that, rows are days, so the per-series window operators below (level shift,
gap filling, interpolation) partition by the series ``keys`` and hold at most a few thousand rows
per partition. With ``keys=[]`` the whole series is one window partition, which is only sensible
at the day grain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["guests", "adults", "minors"]
DEFAULT_KEYS = ["property_id"]

# The study period of the occupancy model and the 2020 dip it corrects, as [start, end) ranges.
BASELINE = ("2019-02-13", "2020-04-01")
SHOCK = ("2020-04-01", "2021-01-01")
# Inclusive first and last day kept in the modelled series.
PERIOD = ("2019-02-13", "2020-12-31")


def _date(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def expand_stays(df: DataFrame, start: str = "arrival", nights: str = "nights",
                 carry: list[str] | None = None) -> DataFrame:
    """One row per occupied night: ``stay_date`` = calendar day of ``start`` + ``night``.

    Rows with null or non-positive nights give no rows. Each row expands on its own, so
    repeated booking rows are counted each time and numbering restarts at 0.
    """
    cols = carry if carry is not None else [c for c in df.columns if c not in (start, nights)]
    first = F.to_date(F.col(start))
    last = F.date_add(first, F.col(nights) - 1)
    return (
        df.filter(F.col(nights) > 0)
        .select(*cols, F.posexplode(F.sequence(first, last)).alias("night", "stay_date"))
        .withColumn("night", F.col("night").cast("int"))
    )


def daily_totals(nightly: DataFrame, measures: list[str] = MEASURES,
                 keys: list[str] = DEFAULT_KEYS, date: str = "stay_date") -> DataFrame:
    """Sum each measure per key and night; nulls are ignored and an all-null sum is 0."""
    aggs = [F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures]
    return nightly.groupBy(*keys, date).agg(*aggs)


def stays_touching(df: DataFrame, first_day: str, end_day: str, start: str = "arrival",
                   nights: str = "nights") -> DataFrame:
    """Keep bookings with at least one night in [first_day, end_day): a filter before expansion."""
    arrival_day = F.to_date(F.col(start))
    return df.filter((arrival_day < _date(end_day)) &
                     (F.date_add(arrival_day, F.col(nights)) > _date(first_day)))


def level_shift(series: DataFrame, measures: list[str] = MEASURES,
                baseline: tuple[str, str] = BASELINE, shock: tuple[str, str] = SHOCK,
                keys: list[str] = DEFAULT_KEYS, date: str = "stay_date") -> DataFrame:
    """Add mean(baseline days) - mean(shock days) to each shock day, per key and measure.

    Means are over observed days only, so this must run before gap filling. If either range
    has no observed day the series is left unshifted. Measures become doubles.
    """
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    d = F.col(date)
    in_base = (d >= _date(baseline[0])) & (d < _date(baseline[1]))
    in_shock = (d >= _date(shock[0])) & (d < _date(shock[1]))
    out = {}
    for m in measures:
        v = F.col(m).cast("double")
        shift = F.avg(F.when(in_base, v)).over(w) - F.avg(F.when(in_shock, v)).over(w)
        out[m] = F.when(in_shock & shift.isNotNull(), v + shift).otherwise(v)
    return series.withColumns(out)


def level_shift_amounts(series: DataFrame, measures: list[str] = MEASURES,
                        baseline: tuple[str, str] = BASELINE, shock: tuple[str, str] = SHOCK,
                        keys: list[str] = DEFAULT_KEYS, date: str = "stay_date") -> DataFrame:
    """Per key and measure: observed days and mean level before and during the dip, and the shift."""
    d = F.col(date)
    in_base = (d >= _date(baseline[0])) & (d < _date(baseline[1]))
    in_shock = (d >= _date(shock[0])) & (d < _date(shock[1]))
    long = series.select(*keys, date, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])).alias("m")).select(*keys, date, "m.measure", "m.value")
    stats = long.groupBy(*keys, "measure").agg(
        F.count(F.when(in_base, 1)).alias("baseline_days"),
        F.count(F.when(in_shock, 1)).alias("dip_days"),
        F.avg(F.when(in_base, F.col("value"))).alias("baseline_mean"),
        F.avg(F.when(in_shock, F.col("value"))).alias("dip_mean"),
    )
    return stats.withColumn(
        "shift", F.coalesce(F.col("baseline_mean") - F.col("dip_mean"), F.lit(0.0))
    )


def clip_period(series: DataFrame, start: str = PERIOD[0], end: str = PERIOD[1],
                date: str = "stay_date") -> DataFrame:
    """Keep days from start to end, both inclusive."""
    return series.filter(F.col(date).between(_date(start), _date(end)))


def densify(series: DataFrame, keys: list[str] = DEFAULT_KEYS, date: str = "stay_date") -> DataFrame:
    """Add a row with null measures for each missing day between a key's first and last day.

    One pass: each day generates itself and the missing days up to the key's next day (found
    with ``lead`` over the key's days). There is no self-join, so the series is computed once, and
    the window shares its partitioning with the shift and interpolation windows.
    """
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(date)
    others = [c for c in series.columns if c not in (*keys, date)]
    upto = F.coalesce(F.date_sub(F.lead(date).over(w), 1), F.col(date))
    spread = series.withColumn("_upto", upto).select(
        *keys, *others, F.posexplode(F.sequence(F.col(date), F.col("_upto"))).alias("_i", date))
    return spread.select(*keys, date, *[F.when(F.col("_i") == 0, F.col(c)).alias(c) for c in others])


def interpolate(series: DataFrame, measures: list[str] = MEASURES,
                keys: list[str] = DEFAULT_KEYS, date: str = "stay_date") -> DataFrame:
    """Linear fill of null measures between the nearest known neighbours, per key.

    Leading nulls stay null; trailing nulls repeat the last known value. Both neighbours come
    from running frames (one ascending, one descending), which are linear per partition,
    unlike an unbounded-following frame.
    """
    part = Window.partitionBy(*keys) if keys else Window.partitionBy()
    fwd = part.orderBy(F.col(date).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bwd = part.orderBy(F.col(date).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tmp, out = {}, {}
    for m in measures:
        known_day = F.when(F.col(m).isNotNull(), F.col(date))
        tmp[f"_pv_{m}"] = F.last(F.col(m), ignorenulls=True).over(fwd)
        tmp[f"_pd_{m}"] = F.last(known_day, ignorenulls=True).over(fwd)
        tmp[f"_nv_{m}"] = F.last(F.col(m), ignorenulls=True).over(bwd)
        tmp[f"_nd_{m}"] = F.last(known_day, ignorenulls=True).over(bwd)
    df = series.withColumns(tmp)
    for m in measures:
        pv, pd_, nv, nd = (F.col(f"_{p}_{m}") for p in ("pv", "pd", "nv", "nd"))
        slope = (nv - pv).cast("double") / F.datediff(nd, pd_)
        filled = slope * F.datediff(F.col(date), pd_) + pv
        out[m] = (F.when(F.col(m).isNotNull(), F.col(m).cast("double"))
                   .when(pv.isNull(), F.lit(None).cast("double"))
                   .when(nv.isNull() | (nd == pd_), pv.cast("double"))
                   .otherwise(filled))
    return df.withColumns(out).drop(*tmp.keys())


def round_and_reconcile(series: DataFrame, total: str = "guests", parts: tuple[str, str] = ("adults", "minors")) -> DataFrame:
    """Round total and first part half to even; the second part becomes total - first part."""
    first, second = parts
    df = series.withColumns({
        total: F.rint(F.col(total)).cast("bigint"),
        first: F.rint(F.col(first)).cast("bigint"),
    })
    return df.withColumn(second, F.col(total) - F.col(first))


def night_changes(clean: DataFrame, keys: list[str] = DEFAULT_KEYS, measures: list[str] = MEASURES) -> DataFrame:
    """How the nightly totals change from one night to the next: one row per key and day on which they may.

    A stay adds its guests on the day of arrival and takes them off on the day it leaves, so it gives two rows
    however long it is. ``stays`` is the change in the number of stays. Null measures count as 0.
    """
    first = F.to_date("arrival")
    change = lambda day, sign: F.struct(day.alias("stay_date"), *[(F.coalesce(m, F.lit(0)) * sign).alias(m) for m in measures], F.lit(sign).alias("stays"))
    both = F.explode(F.array(change(first, 1), change(F.date_add(first, F.col("nights")), -1))).alias("_change")
    return (clean.filter(F.col("nights") > 0).select(*keys, both).select(*keys, "_change.*")
                 .groupBy(*keys, "stay_date").agg(*[F.sum(c).cast("bigint").alias(c) for c in (*measures, "stays")]))


def nightly_guest_totals(clean: DataFrame, keys: list[str] = DEFAULT_KEYS,
                         measures: list[str] = MEASURES) -> DataFrame:
    """Guests, adults and minors per key and night over every clean row (cancellations included)."""
    nights = expand_stays(clean, carry=[*keys, *measures])
    return daily_totals(nights, measures, keys)


def running_guest_totals(clean: DataFrame, keys: list[str] = DEFAULT_KEYS,
                         measures: list[str] = MEASURES) -> DataFrame:
    """The same as :func:`nightly_guest_totals`, from two rows per booking instead of one per night.

    Running sums of :func:`night_changes` give the totals, which hold until the next change. They need the days of
    a key in one task, so this form suits series that are windowed by key afterwards anyway.
    """
    order = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("stay_date")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = night_changes(clean, keys, measures).select(
        *keys, "stay_date", F.date_sub(F.lead("stay_date").over(order), 1).alias("_until"), *[F.sum(c).over(so_far).alias(c) for c in (*measures, "stays")])
    return levels.filter("stays > 0").select(*keys, F.explode(F.sequence("stay_date", "_until")).alias("stay_date"), *measures)


def daily_occupancy(clean: DataFrame, keys: list[str] = DEFAULT_KEYS,
                    shift: tuple[tuple[str, str], tuple[str, str]] | None = (BASELINE, SHOCK),
                    period: tuple[str, str] | None = PERIOD,
                    measures: list[str] = MEASURES, integer: bool = True) -> DataFrame:
    """Clean bookings to a gap-free daily series per key.

    nightly totals -> level shift (``shift=None`` skips) -> clip to ``period`` (``None`` skips)
    -> fill missing days -> linear interpolation -> rounding (guests and adults half to even,
    minors the remainder) when ``integer`` and all three measures are present, else a half-even
    rounding of each measure.
    """
    # Only nights inside the shift ranges or the period can matter, so bookings with no night in
    # their union are dropped before the expansion (Catalyst cannot infer this through explode).
    if period is not None:
        end_exclusive = (dt.date.fromisoformat(period[1]) + dt.timedelta(days=1)).isoformat()
        ranges = [(period[0], end_exclusive), *(shift or ())]
        clean = stays_touching(clean, min(r[0] for r in ranges), max(r[1] for r in ranges))
    series = running_guest_totals(clean, keys, measures)
    if shift is not None:
        series = level_shift(series, measures, shift[0], shift[1], keys)
    if period is not None:
        series = clip_period(series, *period)
    series = interpolate(densify(series, keys), measures, keys)
    if integer and set(MEASURES) <= set(measures):
        series = round_and_reconcile(series)
    elif integer:
        series = series.withColumns({m: F.rint(F.col(m)).cast("bigint") for m in measures})
    return series.select(*keys, "stay_date", *measures)
