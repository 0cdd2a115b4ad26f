"""Physical-plan checks: broadcast dimension joins, pushed-down filters, pruned scans, JVM-only plans."""

import re

import pytest

from innsight.operators import reports
from innsight.operators.cleaning import clean_reservations
from innsight.operators.joins import enrich
from innsight.operators.series import nightly_guest_totals
from innsight.sources.tables import read_dimensions, read_reservations

PYTHON_NODES = r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Show scan details (pushed filters, read schema) without truncation while a test runs."""
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_dimension_joins_are_broadcast(spark, small_dir):
    channels, statuses, room_types = read_dimensions(spark, small_dir)
    plan = _plan(enrich(clean_reservations(read_reservations(spark, small_dir)), channels, statuses, room_types))
    assert len(re.findall("BroadcastHashJoin", plan)) == 3
    assert "SortMergeJoin" not in plan


def test_date_range_is_pushed_to_the_scan(spark, small_dir, tmp_path):
    channels, statuses, room_types = read_dimensions(spark, small_dir)
    enriched = enrich(clean_reservations(read_reservations(spark, small_dir)), channels, statuses, room_types)
    path = str(tmp_path / "enriched")
    enriched.write.parquet(path)
    selected = reports.select_report(spark.read.parquet(path), "arrival", "2019-06-01", "2019-12-31",
                                     {"channel_name": ["DIRECTO"]})
    plan = _plan(selected)
    pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan).group(1)
    assert "arrival" in pushed and "channel_name" in pushed


def test_nightly_totals_scan_is_pruned_and_jvm_only(spark, small_dir):
    plan = _plan(nightly_guest_totals(clean_reservations(read_reservations(spark, small_dir))))
    schema = re.search(r"ReadSchema: (struct<[^\n]*)", plan).group(1)
    assert "guest_name" not in schema and "notes" not in schema and "arrival" in schema
    assert not re.search(PYTHON_NODES, plan)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_reports_and_profiles_stay_in_the_jvm(spark, small_dir):
    from innsight.plans import profiling
    from innsight.plans import reports as report_jobs
    for job in (report_jobs.executive_kpis_by_property, report_jobs.bookings_by_channel,
                profiling.describe_numeric, profiling.top_values, profiling.moments):
        assert not re.search(PYTHON_NODES, _plan(job(spark, small_dir))), job.__name__


def test_selection_reads_only_its_months(spark, small_dir):
    from innsight.plans.common import report_bookings
    stored = report_bookings(spark, small_dir)
    half = reports.select_report(stored, "arrival", "2019-06-01", "2019-11-30")
    months = re.search(r"PartitionFilters: \[(.*?)\], ", _plan(half))[1]
    assert "(arrival_month" in months and ">= 2019-06-01)" in months and "<= 2019-11-01)" in months
    rows = stored.filter("date(arrival) between '2019-06-01' and '2019-11-30' and channel_name is not null and status_name is not null and room_type_name is not null")
    later = rows.filter("arrival > timestamp_ntz'2019-11-30 00:00:00'").count()
    assert half.count() == rows.count() - later > 0
    left = reports.select_report(stored, "departure", "2019-06-01", "2019-11-30")
    assert "<= 2019-11-01)" in re.search(r"PartitionFilters: \[(.*?)\], ", _plan(left))[1]


def test_reports_follow_the_extract(spark, small_dir, tmp_path):
    """Rows added to the extract are in the next report, and the stored bookings are used until then."""
    from innsight.plans.common import input_state
    from innsight.plans.reports import bookings_by_channel
    for name in ("channels", "statuses", "room_types"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    raw, target = read_reservations(spark, small_dir), str(tmp_path / "reservations.parquet")
    total = lambda: sum(r.bookings for r in bookings_by_channel(spark, str(tmp_path)).collect())
    raw.write.parquet(target)
    state, once = input_state(spark, str(tmp_path)), total()
    assert input_state(spark, str(tmp_path)) == state and total() == once > 0
    raw.write.mode("append").parquet(target)
    assert input_state(spark, str(tmp_path)) != state and total() == 2 * once
