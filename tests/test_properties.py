"""Property tests of the series operators against plain pandas on random inputs."""

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from innsight.operators.series import interpolate, level_shift

values = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=50)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(values)
def test_interpolation_matches_pandas(spark, vals):
    start = dt.date(2020, 1, 1)
    rows = [(1, start + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "property_id bigint, stay_date date, guests double")
    got = [r.guests for r in interpolate(df, ["guests"]).orderBy("stay_date").collect()]
    expected = pd.Series([np.nan if v is None else float(v) for v in vals]).interpolate(method="linear")
    for g, e in zip(got, expected):
        if np.isnan(e):
            assert g is None
        else:
            assert abs(g - e) < 1e-9


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=200), min_size=2, max_size=12),
       st.lists(st.integers(min_value=0, max_value=200), min_size=2, max_size=12))
def test_shift_aligns_dip_mean_with_baseline_mean(spark, base_vals, dip_vals):
    rows = [(1, dt.date(2019, 3, 1) + dt.timedelta(days=i), v) for i, v in enumerate(base_vals)]
    rows += [(1, dt.date(2020, 5, 1) + dt.timedelta(days=i), v) for i, v in enumerate(dip_vals)]
    df = spark.createDataFrame(rows, "property_id bigint, stay_date date, guests bigint")
    out = level_shift(df, ["guests"]).collect()
    dip = [r.guests for r in out if r.stay_date >= dt.date(2020, 4, 1)]
    base = [r.guests for r in out if r.stay_date < dt.date(2020, 4, 1)]
    assert abs(np.mean(dip) - np.mean(base)) < 1e-9
    assert base == [float(v) for v in base_vals]


def test_reconciled_series_adds_up(spark, small_dir):
    from pyspark.sql import functions as F

    from innsight.operators.cleaning import clean_reservations
    from innsight.operators.series import daily_occupancy
    from innsight.sources.tables import read_reservations
    occ = daily_occupancy(clean_reservations(read_reservations(spark, small_dir)))
    assert occ.filter(F.col("guests") != F.col("adults") + F.col("minors")).count() == 0
    gaps = occ.groupBy("property_id").agg(
        (F.datediff(F.max("stay_date"), F.min("stay_date")) + 1 - F.count(F.lit(1))).alias("missing"))
    assert gaps.filter(F.col("missing") != 0).count() == 0


def test_running_totals_equal_the_sum_over_single_nights(spark, small_dir):
    """Also for long and overlapping stays, null counts, gaps, and nights on which nobody is counted."""
    from innsight.operators.cleaning import clean_reservations
    from innsight.operators.series import daily_totals, expand_stays, night_changes, running_guest_totals
    from innsight.sources.tables import read_reservations
    # Made-up stays: (property, arrival, nights, guests, adults, minors).
    rows = [(1, "2020-01-01", 3, 2, 2, 0), (1, "2020-01-03", 400, None, 1, None), (1, "2021-06-01", 1, 0, 0, 0), (1, "2020-01-01", 3, 2, 2, 0),
            (2, "2020-02-28", 2, 5, None, 5), (2, "2020-03-01", 1, None, None, None), (None, "2020-01-01", 1, 1, 1, 0), (2, "2020-01-01", 0, 9, 9, 9), (2, "2020-01-01", None, 9, 9, 9)]
    stays = spark.createDataFrame(rows, "property_id long, arrival string, nights int, guests long, adults long, minors long").withColumn("arrival", F.col("arrival").cast("timestamp_ntz"))
    for clean in (stays, clean_reservations(read_reservations(spark, small_dir))):
        for keys in (["property_id"], []):
            nights = daily_totals(expand_stays(clean, carry=["property_id", "guests", "adults", "minors"]), keys=keys)
            key = lambda df: sorted(map(str, df.select(*keys, "stay_date", "guests", "adults", "minors").collect()))
            assert key(running_guest_totals(clean, keys)) == key(nights)
    assert night_changes(stays).count() == 11
