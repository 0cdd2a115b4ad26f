import datetime as dt

import pytest

from innsight.operators import profiling
from innsight.operators.requests import payload_status
from innsight.plans import booking_pace as pace
from innsight.plans import preparation, reports
from innsight.sources.tables import RESERVATIONS

D = dt.date


def booking(booking_id, booked_on, arrival, departure, loaded, status_id=1, channel_id=1, **more):
    """An invented booking of two adults in one room at property 1."""
    row = dict.fromkeys(RESERVATIONS.fieldNames()) | dict(
        booking_id=booking_id, property_id=1, booked_on=booked_on, arrival=arrival, departure=departure, adults=2, minors=0,
        rooms=1, room_type_id=1, channel_id=channel_id, status_id=status_id, fare=100.0,
        last_changed_at=dt.datetime.fromisoformat(loaded), loaded_at=dt.datetime.fromisoformat(loaded)) | more
    return tuple(row.values())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("bookings"))
    rows = [
        booking(1, "2019-03-01", "2019-03-01", "2019-03-03", "2019-02-20"),
        booking(2, "2019-02-24", "2019-03-01", "2019-03-02", "2019-02-24"),
        booking(3, "2019-02-24", "2019-03-01", "2019-03-02", "2019-02-24"),
        booking(3, "2019-02-24", "2019-03-01", "2019-03-02", "2019-03-05", status_id=2),  # cancelled later
        booking(3, "2019-02-24", "2019-03-01", "2019-03-02", "2019-03-05", status_id=2),  # delivered again
        booking(4, None, "2019-03-04", "2019-03-05", "2019-02-25", rooms=None),
    ]
    tables = {
        "reservations": (rows, RESERVATIONS),
        "channels": ([(1, "D", "DIRECTO")], "channel_id bigint, channel_code string, channel_name string"),
        "statuses": ([(1, "C", "CONFIRMADA"), (2, "X", "RESERVACION CANCELADA")], "status_id bigint, status_code string, status_name string"),
        "room_types": ([(1, "S", "SENCILLA", 2, "standard"), (2, "T", "SUITE", 4, "suite")],
                       "room_type_id bigint, room_type_code string, room_type_name string, capacity int, room_class string"),
        "room_inventory": ([(1, 1, 1, "A", 1), (2, 1, 1, "B", 1), (3, 1, 2, "A", None)],
                           "inventory_id bigint, property_id bigint, room_type_id bigint, building string, rooms bigint"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_lead_times(spark, folder):
    assert rows_of(pace.booking_lead_time(spark, folder), "arrival_month", "lead_days", "bookings", "on_books", "share_on_books") == [
        (D(2019, 3, 1), 0, 1, 3, 1.0), (D(2019, 3, 1), 5, 2, 2, 2 / 3)]


def test_a_booking_cancelled_later_counts_once(spark, folder):
    assert rows_of(pace.cancellation_by_lead_time(spark, folder), "lead_from", "bookings", "cancelled", "cancelled_share") == [
        (0, 1, 0, 0.0), (1, 2, 1, 0.5)]


def test_pickup_follows_what_was_known(spark, folder):
    # 1 March: 2 x 2 + 2 + 2 + 2 guest nights; on 1 April no coming month has stays.
    assert rows_of(pace.booking_pickup(spark, folder), "snapshot_date", "stay_month", "guest_nights", "pickup") == [
        (D(2019, 3, 1), D(2019, 3, 1), 10, 10)]


def test_occupancy_rate(spark, folder):
    found = rows_of(pace.occupancy_rate_by_room_class(spark, folder).filter("room_class = 'standard'"),
                    "stay_date", "occupied_rooms", "available_rooms", "occupancy_rate")
    assert found == [(D(2019, 3, 1), 2, 2, 1.0), (D(2019, 3, 2), 1, 2, 0.5), (D(2019, 3, 3), 0, 2, 0.0), (D(2019, 3, 4), 0, 2, 0.0)]
    suites = pace.occupancy_rate_by_room_class(spark, folder).filter("room_class = 'suite'").collect()
    assert len(suites) == 4 and all(r.available_rooms == 0 and r.occupancy_rate is None for r in suites)


def test_executive_report_and_selections(spark, folder):
    values = {(r.section, r.item): r.value for r in reports.executive_report(spark, folder).collect()}
    assert values["kpis", "unique_bookings"] == 1 and values["bookings_by_date", "2019-03-01"] == 1
    nothing = reports.executive_report(spark, folder, {"selections": {"channel_name": ["NONE"]}})
    assert {r.section for r in nothing.collect()} == {"kpis", "guest_composition"}
    assert reports.bookings_by_channel(spark, folder, {"selections": {"status_name": ["CONFIRMADA"]}}).first().bookings == 4


def test_nightly_totals_read_only_what_they_need(spark, folder):
    plan = preparation.nightly_guest_totals(spark, folder)._jdf.queryExecution().executedPlan().toString()
    read = plan.rsplit("ReadSchema: struct<", 1)[1]
    assert "fare" not in read and "agency_id" not in read and "booked_on" not in read


def test_payloads_with_stray_text_are_malformed(spark):
    texts = ['{"data": 1}', ' {"data": 1} ', '{"data": 1} x', '{"data": 1}] x', '{"data": 1}, {"a": 1}', '{"data": 1}} x', "   ", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, payload string")
    assert [r[0] for r in df.orderBy("i").select(payload_status(df.payload)[0]).collect()] == ["no_data"] * 2 + ["malformed"] * 5 + ["missing"]


def test_profiles_of_empty_and_large_values(spark):
    df = spark.createDataFrame([(12345678.5, 1.0), (20000000.0, 2.0)], "a double, b double")
    first = profiling.profile(df).filter("column_name = 'a'").first()
    assert (first.min_text, first.max_text) == ("12345678.5", "20000000.0")
    none = df.limit(0)
    for figures in (profiling.describe_numeric, profiling.box_stats, profiling.iqr_outliers, profiling.moments):
        assert figures(none, ["a", "b"]).count() == 2
    assert profiling.correlation_matrix(none, ["a", "b"]).count() == 4
    assert profiling.approx_quantiles(none, ["a", "b"], [0.5, 0.9]).count() == 4


def current_at(rows, when):
    """The current version of each booking among (row, loaded) pairs known before a midnight."""
    best = {}
    for r in rows:
        if r.loaded_at < dt.datetime.combine(when, dt.time()):
            key = (r.last_changed_at is not None, r.last_changed_at, r.loaded_at)
            if r.booking_id not in best or key > best[r.booking_id][0]:
                best[r.booking_id] = key, r
    return [r for _, r in best.values()]


def test_pickup_forecast_against_snapshots(spark, tmp_path):
    """Invented bookings that are entered, changed and cancelled at random, counted snapshot by snapshot."""
    import random
    draw, rows, as_of = random.Random(6), [], D(2019, 12, 1)
    for i in range(260):
        arrival = D(2019, 8, 20) + dt.timedelta(draw.randrange(150))
        entered = dt.datetime.combine(arrival - dt.timedelta(draw.randrange(60)), dt.time(draw.choice([0, 9])))
        for version in range(draw.choice([1, 1, 2, 3])):
            loaded = entered + dt.timedelta(11 * version)
            rows.append(booking(i, None, str(arrival), str(arrival + dt.timedelta(draw.randrange(1, 6))), str(loaded), status_id=draw.choice([1, 1, 1, 2]),
                                adults=draw.choice([1, 2, 5, None]), property_id=1 + i % 2))
    rows.append(booking(900, None, "2018-01-01", "2018-01-02", "2018-01-01", property_id=3))
    rows.append(booking(901, None, "2019-12-05", "2019-12-07", "2019-12-01", property_id=4))
    table = spark.createDataFrame(rows + rows[:9], RESERVATIONS)
    table.write.parquet(f"{tmp_path}/reservations.parquet")
    for name, schema, data in (("channels", "a long, b string, c string", []), ("statuses", "a long, b string, c string", [(2, "X", "RESERVACION CANCELADA")]),
                               ("room_types", "a long, b string, c string, d int, e string", [])):
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    given = table.distinct().collect()

    def held(prop, night, when):
        return sum((r.adults or 0) for r in current_at(given, when)
                   if r.property_id == prop and r.status_id != 2 and D.fromisoformat(r.arrival) <= night < D.fromisoformat(r.departure))

    found = {(r.property_id, r.stay_date): r for r in pace.pickup_forecast(spark, str(tmp_path)).collect()}
    assert found.keys() == {(p, as_of + dt.timedelta(k)) for p in (1, 2, 3) for k in range(30)}
    for prop, k in ((1, 0), (1, 6), (2, 7), (1, 17), (2, 29), (3, 3)):
        night = as_of + dt.timedelta(k)
        like = [s for s in (as_of - dt.timedelta(n) for n in range(1, 92)) if s.weekday() == night.weekday()]
        pickup = sum(held(prop, s, as_of) - held(prop, s, s - dt.timedelta(k)) for s in like) / 13
        row = found[prop, night]
        assert (row.on_books, row.pickup) == (held(prop, night, as_of), pytest.approx(pickup)) and row.guests == row.on_books + row.pickup


def test_revenue_per_available_room(spark, small_dir):
    """Months add up to what single nights give, and a stay's parts to its fare."""
    from pyspark.sql import functions as F

    from innsight.operators.cleaning import clean_reservations
    from innsight.operators.ingest import latest_versions
    from innsight.operators.series import expand_stays
    from innsight.sources.tables import read_reservations
    found = pace.revenue_per_available_room(spark, small_dir).collect()
    stays = clean_reservations(latest_versions(read_reservations(spark, small_dir)), extra=["currency_code"]).join(
        spark.read.parquet(f"{small_dir}/statuses.parquet").filter("status_name = 'RESERVACION CANCELADA'"), "status_id", "left_anti")
    nights = expand_stays(stays.withColumn("fare", F.coalesce("fare", F.lit(0.0)) / F.nullif("nights", F.lit(0))), carry=["property_id", "rooms", "fare", "currency_code"])
    expected, rooms = {}, {}
    for r in nights.collect():
        key = r.property_id, r.stay_date.replace(day=1), (r.currency_code or "").strip(" ").upper() or None
        sold, revenue = expected.get(key, (0, 0.0))
        expected[key] = sold + (r.rooms or 0), revenue + r.fare
    for r in spark.read.parquet(f"{small_dir}/room_inventory.parquet").collect():
        rooms[r.property_id] = rooms.get(r.property_id, 0) + (r.rooms or 0)
    assert {(r.property_id, r.month, r.currency): (r.room_nights, r.revenue) for r in found} == {k: (n, pytest.approx(v)) for k, (n, v) in expected.items()}
    for r in found:
        days = ((r.month + dt.timedelta(31)).replace(day=1) - r.month).days
        assert r.available_room_nights == rooms.get(r.property_id, 0) * days
        assert r.average_rate == (pytest.approx(r.revenue / r.room_nights) if r.room_nights else None)
        assert r.revenue_per_available == (pytest.approx(r.revenue / r.available_room_nights) if r.available_room_nights else None)
