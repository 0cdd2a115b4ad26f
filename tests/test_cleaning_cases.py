"""Hand-worked cleaning and occupancy cases, with odd rows (nulls, reversed dates, same-day stays)."""

import datetime as dt

from pyspark.sql import functions as F

from innsight.operators.cleaning import clean_reservations
from innsight.operators.series import daily_occupancy, interpolate, level_shift, round_and_reconcile
from innsight.sources.tables import RESERVATIONS

FIELDS = ["booking_id", "arrival", "departure", "adults", "alt_adults", "minors", "alt_minors", "status_id", "fare"]
CASES = [
    (1, "2020-01-01", "2020-01-04", 2, 9, 1, 9, 1, 300.0),
    (2, "2020-01-02", "2020-01-03", None, 2, None, 0, 1, 100.0),
    (3, "2020-01-02", "2020-01-02", 1, 0, 0, 0, 9, 50.0),
    (4, "2020-01-02", "2020-01-02", 1, 0, 0, 0, 1, 50.0),
    (5, "2020-01-02", "2020-01-02", 0, 2, 0, 0, 9, 50.0),
    (6, "2020-01-05", "2020-01-03", 2, 0, 0, 0, 1, 80.0),
    (7, None, "2020-01-03", 2, 0, 0, 0, 1, 80.0),
    (8, "2020-01-06", "2020-01-07", 4, 0, 2, 0, 1, -10.0),
    (9, "2020-01-06", "2020-01-07", None, None, 1, 0, 1, None),
]


def _raw(spark, rows=CASES):
    full = []
    for r in rows:
        rec = dict(zip(FIELDS, r))
        full.append(tuple(rec.get(f.name, 7 if f.name == "property_id" else None) for f in RESERVATIONS.fields))
    return spark.createDataFrame(full, RESERVATIONS)


def test_clean_cases(spark):
    got = {r.booking_id: r for r in clean_reservations(_raw(spark)).collect()}
    assert set(got) == {1, 2, 3, 8, 9}
    assert (got[1].guests, got[1].nights) == (3, 3)
    assert (got[2].guests, got[2].nights) == (2, 1)
    assert (got[3].guests, got[3].nights, got[3].departure) == (1, 1, dt.datetime(2020, 1, 2))
    assert (got[8].guests, got[8].nights, got[8].fare) == (6, 1, 0.0)
    assert got[9].guests is None and got[9].fare is None


def test_occupancy_from_cases(spark):
    occ = daily_occupancy(clean_reservations(_raw(spark)), shift=None, period=None)
    got = {r.stay_date.day: (r.guests, r.adults, r.minors) for r in occ.collect()}
    assert got == {1: (3, 2, 1), 2: (6, 5, 1), 3: (3, 2, 1), 4: (4, 3, 1), 5: (5, 3, 2), 6: (6, 4, 2)}


def test_floored_nights_and_odd_texts(spark):
    rows = [(10, "2020-01-01 15:00:00", "2020-01-02 12:00:00", 1, 0, 0, 0, 9, 1.0),
            (11, " 2020-01-01 ", "2020-01-03", 1, 0, 0, 0, 1, 1.0),
            (12, "2020-02-31", "2020-03-03", 1, 0, 0, 0, 1, 1.0),
            (13, "2020-1-5", "2020-01-09", 1, 0, 0, 0, 1, 1.0),
            (14, "2020-01-05T10:00:00", "2020-01-09", 1, 0, 0, 0, 1, 1.0),
            (15, "", "2020-01-09", 1, 0, 0, 0, 1, 1.0)]
    got = {r.booking_id: r.nights for r in clean_reservations(_raw(spark, rows)).collect()}
    assert got == {10: 1, 11: 2}


def test_nights_ignore_daylight_saving(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(20, "2020-03-07 12:00:00", "2020-03-08 12:00:00", 1, 0, 0, 0, 1, 1.0)]
        got = clean_reservations(_raw(spark, rows)).collect()
        assert [(r.booking_id, r.nights) for r in got] == [(20, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_shift_interpolate_round(spark):
    base = dt.date(2019, 3, 1)
    rows = [(1, base, 10), (1, base + dt.timedelta(days=1), 20),
            (1, dt.date(2020, 5, 1), 4), (1, dt.date(2020, 5, 2), 6)]
    df = spark.createDataFrame(rows, "property_id bigint, stay_date date, guests bigint")
    shifted = {r.stay_date: r.guests for r in level_shift(df, ["guests"]).collect()}
    assert [shifted[d] for d in sorted(shifted)] == [10.0, 20.0, 14.0, 16.0]
    gaps = spark.createDataFrame(
        [(1, dt.date(2020, 1, i + 1), v) for i, v in enumerate([None, 1.0, None, None, 4.0, None])],
        "property_id bigint, stay_date date, guests double")
    filled = [r.guests for r in interpolate(gaps, ["guests"]).orderBy("stay_date").collect()]
    assert filled == [None, 1.0, 2.0, 3.0, 4.0, 4.0]
    halves = spark.createDataFrame([(2.5, 1.5, 0.0), (3.5, 2.5, 0.0)], "guests double, adults double, minors double")
    assert [tuple(r) for r in round_and_reconcile(halves).collect()] == [(2, 2, 0), (4, 2, 2)]


def test_repartitioning_changes_nothing(spark, small_dir):
    from innsight.operators.series import nightly_guest_totals
    from innsight.sources.tables import read_reservations
    raw = read_reservations(spark, small_dir)
    a = sorted(map(tuple, nightly_guest_totals(clean_reservations(raw)).collect()))
    b = sorted(map(tuple, nightly_guest_totals(clean_reservations(raw.repartition(13, "booking_id"))).collect()))
    assert a == b
    law = clean_reservations(raw).filter(F.col("nights") > 0).agg(F.sum("nights")).first()[0]
    from innsight.operators.series import expand_stays
    assert expand_stays(clean_reservations(raw)).count() == law
