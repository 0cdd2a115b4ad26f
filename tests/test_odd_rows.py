"""The SQL-checked jobs again, on the small copy of the tables with nulls, repeated rows and keys."""

import os

import pytest

from tests.compare import assert_same_rows, duckdb_frame
from tests.test_ingestion import CASES as INGESTION
from tests.test_modelling import CASES as MODELLING
from tests.test_preparation import CASES as PREPARATION
from tests.test_profiling import CASES as PROFILING
from tests.test_reports import CASES as REPORTS

CASES = PREPARATION + REPORTS + PROFILING + MODELLING + INGESTION


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, job, statement):
    assert_same_rows(job(spark, odd_dir), duckdb_frame(odd_dir, statement), rel=1e-6)
