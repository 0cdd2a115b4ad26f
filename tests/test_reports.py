import pytest

from innsight.plans import reports as rep
from innsight.plans import reports_sql as sql
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (rep.filter_reservations, sql.FILTER_RESERVATIONS_SQL),
    (rep.export_filtered_csv, sql.EXPORT_FILTERED_CSV_SQL),
    (rep.bookings_by_channel, sql.BOOKINGS_BY_CHANNEL_SQL),
    (rep.revenue_by_channel, sql.REVENUE_BY_CHANNEL_SQL),
    (rep.channel_summary, sql.CHANNEL_SUMMARY_SQL),
    (rep.top_channel_trend, sql.TOP_CHANNEL_TREND_SQL),
    (rep.executive_kpis, sql.EXECUTIVE_KPIS_SQL),
    (rep.cancellation_rate, sql.CANCELLATION_RATE_SQL),
    (rep.bookings_by_date, sql.BOOKINGS_BY_DATE_SQL),
    (rep.nights_by_room_type, sql.NIGHTS_BY_ROOM_TYPE_SQL),
    (rep.revenue_by_room_type, sql.REVENUE_BY_ROOM_TYPE_SQL),
    (rep.stay_length_histogram, sql.STAY_LENGTH_HISTOGRAM_SQL),
    (rep.guest_composition, sql.GUEST_COMPOSITION_SQL),
    (rep.bookings_by_country, sql.BOOKINGS_BY_COUNTRY_SQL),
    (rep.executive_kpis_by_property, sql.EXECUTIVE_KPIS_BY_PROPERTY_SQL),
    (rep.date_bounds, sql.DATE_BOUNDS_SQL),
    (rep.facet_values, sql.FACET_VALUES_SQL),
    (rep.reservation_preview, sql.RESERVATION_PREVIEW_SQL),
    (rep.load_report_table, sql.LOAD_REPORT_TABLE_SQL),
    (rep.key_mapping, sql.KEY_MAPPING_SQL),
    (rep.dependency_violations, sql.DEPENDENCY_VIOLATIONS_SQL),
    (rep.top_key_pairs, sql.TOP_KEY_PAIRS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, small_dir, job, statement):
    assert_same_rows(job(spark, small_dir), duckdb_frame(small_dir, statement))


def test_kpi_labels(spark, small_dir):
    row = rep.executive_kpi_labels(spark, small_dir).collect()[0]
    kpi = rep.executive_kpis(spark, small_dir).collect()[0]
    assert row.guests_label == str(kpi.mean_guests)
    assert row.revenue_label.startswith("$")


def test_compact_number_examples(spark):
    from pyspark.sql import functions as F

    from innsight.functions.labels import compact_number, occupancy_label
    df = spark.createDataFrame([(999.0,), (1500.0,), (2400000.0,), (None,)], "x double")
    got = [r[0] for r in df.select(compact_number(F.col("x"))).collect()]
    assert got == ["999", "1.5K", "2.4M", None]
    df2 = spark.createDataFrame([(1.234,), (0.5,)], "x double")
    assert [r[0] for r in df2.select(occupancy_label(F.col("x"))).collect()] == ["1.23", "50.0%"]


def test_stay_length_histogram_example(spark):
    from innsight.operators.reports import stay_length_histogram
    df = spark.createDataFrame([(1,), (10,), (11,), (30,)], "nights int")
    assert [tuple(r) for r in stay_length_histogram(df).collect()] == [(1, 1), (10, 1), (11, 2)]


def test_empty_selection_reports(spark):
    from innsight.operators import reports
    schema = "booking_id bigint, fare double, nights int, guests bigint, rooms bigint, adults bigint, minors bigint, status_name string"
    empty = spark.createDataFrame([], schema)
    k = reports.executive_kpis(empty).collect()[0]
    assert k.unique_bookings == 0 and k.revenue == 0.0 and k.mean_nights is None and k.guests_per_room is None
    c = reports.cancellation_rate(empty).collect()[0]
    assert (c.row_count, c.cancelled, c.pct_cancelled) == (0, 0, 0.0)
    g = {r.kind: r.persons for r in reports.guest_composition(empty).collect()}
    assert g == {"adults": 0, "minors": 0}


def test_compact_labels_round_like_exact_binary_values(spark):
    from pyspark.sql import functions as F

    from innsight.functions.labels import compact_number

    def compact_py(x):
        if x >= 1e6:
            return format(x / 1e6, ".1f") + "M"
        if x >= 1e3:
            return format(x / 1e3, ".1f") + "K"
        return str(int(x))
    values = [0.0, 7.0, 999.0, 1000.0, 1049.0, 1050.0, 1150.0, 1250.0, 1350.0, 999949.0, 999950.0,
              1_000_000.0, 1_250_000.0, 2_450_000.0, 123_456_789.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(compact_number(F.col("x"))).collect()]
    assert got == [compact_py(v) for v in values]
    assert got[values.index(1250.0)] == "1.2K"


@pytest.mark.parametrize("channels", [["DIRECTO", "PORTAL WEB"], [], ["no such channel"]])
def test_executive_report_equals_its_single_reports(spark, small_dir, channels):
    selection = {"date_col": "booked_on", "start": "2019-01-01", "end": "2019-12-31", "selections": {"channel_name": channels}}
    found = {(r.section, r.item): r.value for r in rep.executive_report(spark, small_dir, selection).collect()}
    expected = {("kpis", c): v for c, v in rep.executive_kpis(spark, small_dir, selection).first().asDict().items()}
    expected["kpis", "pct_cancelled"] = rep.cancellation_rate(spark, small_dir, selection).first().pct_cancelled
    for job, item, value in ((rep.bookings_by_date, "booked_date", "bookings"), (rep.nights_by_room_type, "room_type_name", "mean_nights"),
                             (rep.revenue_by_room_type, "room_type_name", "revenue"), (rep.stay_length_histogram, "bucket", "stays"),
                             (rep.guest_composition, "kind", "persons"), (rep.bookings_by_country, "country", "bookings")):
        expected |= {(job.__name__, str(r[item])): r[value] for r in job(spark, small_dir, selection).collect()}
    assert found == {k: pytest.approx(v) if v is not None else None for k, v in expected.items()}
