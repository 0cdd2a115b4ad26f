import pytest

from innsight.plans import preparation as prep
from innsight.plans import preparation_sql as sql
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (prep.clean_reservations, sql.CLEAN_RESERVATIONS_SQL),
    (prep.enrich_reservations, sql.ENRICH_RESERVATIONS_SQL),
    (prep.expand_stays, sql.EXPAND_STAYS_SQL),
    (prep.nightly_guest_totals, sql.NIGHTLY_GUEST_TOTALS_SQL),
    (prep.daily_occupancy, sql.DAILY_OCCUPANCY_SQL),
    (prep.daily_guests_unadjusted, sql.DAILY_GUESTS_UNADJUSTED_SQL),
    (prep.level_shift_amounts, sql.LEVEL_SHIFT_AMOUNTS_SQL),
    (prep.recover_zero_guests, sql.RECOVER_ZERO_GUESTS_SQL),
    (prep.orphan_dimension_keys, sql.ORPHAN_DIMENSION_KEYS_SQL),
    (prep.load_dimensions, sql.LOAD_DIMENSIONS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, job, statement):
    assert_same_rows(job(spark, small_dir), duckdb_frame(small_dir, statement))
