import datetime as dt

import pytest
from pyspark.sql import functions as F

from innsight.operators import ingest
from innsight.plans import ingestion as ing
from innsight.plans import ingestion_sql as sql
from innsight.session import job_dir
from innsight.sources.tables import read_reservations
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (ing.ingest_reservation_extract, sql.INGEST_RESERVATION_EXTRACT_SQL),
    (ing.reservation_upsert, sql.RESERVATION_UPSERT_SQL),
    (ing.current_occupancy_refresh, sql.CURRENT_OCCUPANCY_REFRESH_SQL),
    (ing.booking_history, sql.BOOKING_HISTORY_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_ingestion_matches_reference_sql(spark, small_dir, job, statement):
    assert_same_rows(job(spark, small_dir), duckdb_frame(small_dir, statement))


def test_landing_is_idempotent_and_complete(spark, small_dir, tmp_path):
    raw = read_reservations(spark, small_dir)
    root = str(tmp_path / "landing")
    bronze, quarantine = ing.land_extract(spark, raw, root)
    counts = (bronze.count(), quarantine.count())
    assert counts[0] + counts[1] == raw.distinct().count()
    bronze2, quarantine2 = ing.land_extract(spark, raw, root)
    assert (bronze2.count(), quarantine2.count()) == counts


def test_upsert_independent_of_batching(spark, small_dir, tmp_path):
    raw = read_reservations(spark, small_dir)
    one = ing.BookingState(spark, str(tmp_path / "one"), with_occupancy=True)
    one.run(raw, ing.batch_bounds(raw, 1))
    many = ing.BookingState(spark, str(tmp_path / "many"), with_occupancy=True)
    bounds = ing.batch_bounds(raw, 6)
    many.run(raw, bounds[:3])
    many.run(raw, bounds)          # resumes after the third bound
    many.run(raw, bounds)          # nothing left to apply
    assert many.store.latest().seq == len(bounds) - 1
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(one.current()) == key(many.current())
    assert key(one.occupancy()) == key(many.occupancy())
    # Reapplying an already applied batch changes nothing.
    again = ingest.apply_batch(many.current(), raw.filter(F.col("loaded_at") <= F.lit(bounds[0].isoformat(sep=" ")).cast("timestamp_ntz")))
    assert key(again) == key(many.current())


def test_refresh_equals_full_recompute(spark, small_dir, tmp_path):
    from innsight.operators.cleaning import clean_reservations
    from innsight.operators.series import nightly_guest_totals
    raw = read_reservations(spark, small_dir)
    state = ing.BookingState(spark, str(tmp_path / "occ"))
    state.run(raw, ing.batch_bounds(raw, 5))
    full = nightly_guest_totals(clean_reservations(state.current()))
    inc = state.occupancy().select("property_id", "stay_date", "guests", "adults", "minors")
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, inc.collect()))


def test_late_older_version_never_wins(spark):
    cols = ", ".join(f"{c} {t}" for c, t in [("booking_id", "bigint"), ("fare", "double"),
                                               ("last_changed_at", "timestamp_ntz"), ("loaded_at", "timestamp_ntz")])
    t = lambda d: dt.datetime(2020, 1, d)
    newer = spark.createDataFrame([(1, 200.0, t(5), t(6)), (2, 10.0, None, t(2))], cols)
    older_late = spark.createDataFrame([(1, 100.0, t(3), t(9)), (2, 20.0, t(1), t(3))], cols)
    cur = ingest.apply_batch(ingest.apply_batch(None, newer), older_late)
    got = {r.booking_id: r.fare for r in cur.collect()}
    assert got == {1: 200.0, 2: 20.0}


def test_a_batch_rewrites_only_what_it_touches(spark, small_dir, tmp_path):
    """Bookings whose ids and nights lie in few buckets leave the folders of all others as they are."""
    raw = read_reservations(spark, small_dir)
    state = ing.BookingState(spark, str(tmp_path / "state"), block=50)
    state.run(raw, ing.batch_bounds(raw, 1))
    before = state.store.latest()
    one = state.current().filter("adults > 0 and arrival like '2019-07-1%' and nights between 1 and 9").orderBy("booking_id").first()
    later = before.applied_through + dt.timedelta(days=1)
    changed = spark.createDataFrame([one], raw.schema).withColumns({
        "adults": F.lit(40).cast("bigint"), "last_changed_at": F.lit("2031-01-01").cast("timestamp_ntz"), "loaded_at": F.lit(later.isoformat(sep=" ")).cast("timestamp_ntz")})
    state.apply(changed, later)
    after = state.store.latest()
    moved = {name: [b for b, path in after.folders[name].items() if before.folders[name].get(b) != path] for name in after.folders}
    assert moved["bookings"] == [one.booking_id // 50 % ing.BUCKETS] and len(before.folders["bookings"]) > 3
    assert 1 <= len(moved["occupancy"]) <= 2 < len(before.folders["occupancy"])
    rows = {r.booking_id: r.adults for r in state.current().collect()}
    assert rows.pop(one.booking_id) == 40 and len(rows) + 1 == raw.select("booking_id").distinct().count()


def test_history_takes_versions_in_any_order(spark, small_dir, tmp_path):
    raw = read_reservations(spark, small_dir)
    shuffled = raw.withColumn("part", F.pmod(F.xxhash64("booking_id", "fare", "loaded_at"), F.lit(3)))
    history = None
    for part in (2, 0, 1, 1):
        history = ingest.merge_history(history, shuffled.filter(F.col("part") == part).drop("part"))
    key = lambda df: sorted(map(str, df.collect()))
    assert key(history) == key(ingest.merge_history(None, raw))


def test_bookings_are_shuffled_once_per_batch(spark, small_dir):
    """The merged rows are dealt to their buckets already, so storing them needs no shuffle of its own."""
    raw = read_reservations(spark, small_dir)
    for merge in (ingest.apply_batch, ingest.merge_history):
        merged = merge(raw, raw, F.floor(F.col("booking_id") / 50))
        merged.write.format("noop").mode("overwrite").save()
        assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        plain = merge(None, raw)
        assert sorted(map(str, merged.drop("_bucket").collect())) == sorted(map(str, plain.collect()))


@pytest.mark.parametrize("job, columns", [(ing.reservation_upsert, ingest.CURRENT_COLUMNS), (ing.current_occupancy_refresh, ingest.OCCUPANCY_COLUMNS)])
def test_current_bookings_store_only_the_columns_of_their_job(spark, small_dir, job, columns):
    job(spark, small_dir)
    folders = ing.BookingState(spark, job_dir(spark, job.__name__, small_dir)).store.latest().folders["bookings"]
    assert spark.read.parquet(*[path for paths in folders.values() for path in paths]).columns == columns


def test_history_grows_by_folders_that_are_merged_in_time(spark, small_dir, tmp_path):
    """A batch leaves earlier versions where they are, until a bucket has three folders; exact copies count once throughout."""
    raw = read_reservations(spark, small_dir)
    state = ing.BookingState(spark, str(tmp_path / "history"), with_occupancy=False, merge=ingest.merge_history, folders=3)
    bounds, sizes, first = ing.batch_bounds(raw, 5), [], None
    for i in range(len(bounds)):
        state.run(raw, bounds[:i + 1])
        (paths,) = state.store.latest().folders["bookings"].values()
        first = first or paths[0]
        sizes.append(len(paths))
        assert (first in paths) == (i < 3)
    assert sizes == [1, 2, 3, 1, 2]
    assert sorted(map(str, state.current().collect())) == sorted(map(str, ingest.merge_history(None, raw).collect()))
