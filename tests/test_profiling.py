import math

import numpy as np
import pytest

from innsight.plans import profiling as prof
from innsight.plans import profiling_sql as sql
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (prof.describe_numeric, sql.DESCRIBE_NUMERIC_SQL),
    (prof.describe_categorical, sql.DESCRIBE_CATEGORICAL_SQL),
    (prof.column_overview, sql.COLUMN_OVERVIEW_SQL),
    (prof.completeness, sql.COMPLETENESS_SQL),
    (prof.duplicate_count, sql.DUPLICATE_COUNT_SQL),
    (prof.top_values, sql.TOP_VALUES_SQL),
    (prof.iqr_outliers, sql.IQR_OUTLIERS_SQL),
    (prof.box_stats, sql.BOX_STATS_SQL),
    (prof.moments, sql.MOMENTS_SQL),
    (prof.correlation_matrix, sql.CORRELATION_MATRIX_SQL),
    (prof.negative_counts, sql.NEGATIVE_COUNTS_SQL),
    (prof.rule_violations, sql.RULE_VIOLATIONS_SQL),
    (prof.quality_checks, sql.QUALITY_CHECKS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_reference_sql(spark, small_dir, job, statement):
    assert_same_rows(job(spark, small_dir), duckdb_frame(small_dir, statement), rel=1e-6)


def test_moments_and_fences_examples(spark):
    from innsight.operators.profiling import iqr_outliers, moments
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 9, 20]], "x double")
    m = moments(df, ["x"]).collect()[0]
    assert math.isclose(m.skew, 1.772623, rel_tol=1e-6)
    assert math.isclose(m.kurtosis, 2.839771, rel_tol=1e-6)
    o = iqr_outliers(df, ["x"]).collect()[0]
    assert (o.q1, o.q3, o.outliers) == (2.0, 7.5, 1)
    const = spark.createDataFrame([(5.0,)] * 4 + [(None,)], "x double")
    c = moments(const, ["x"]).collect()[0]
    assert c.skew == 0.0 and c.kurtosis == 0.0 and c.pct_null == 20.0


def test_profile_table_counts(spark, small_dir):
    prof_rows = {r.column_name: r for r in prof.profile_table(spark, small_dir).collect()}
    ov = {r.column_name: r for r in prof.column_overview(spark, small_dir).collect()}
    cat = {r.column_name: r for r in prof.describe_categorical(spark, small_dir).collect()}
    assert set(prof_rows) == set(ov)
    for name, r in prof_rows.items():
        assert (r.non_null, r.nulls) == (ov[name].non_null, ov[name].nulls)
    for name, r in cat.items():
        assert prof_rows[name].distinct_count == r.distinct_count
        assert prof_rows[name].top == r.top and prof_rows[name].top_count == r.freq


def test_sample_values_sizes(spark, small_dir):
    from pyspark.sql import functions as F
    s = prof.sample_values(spark, small_dir, n=7, seed=3)
    again = prof.sample_values(spark, small_dir, n=7, seed=3)
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, again.collect()))
    raw = spark.read.parquet(f"{small_dir}/reservations.parquet")
    got = {(r.property_id, r.column_name): r["count"] for r in s.groupBy("property_id", "column_name").count().collect()}
    for c in prof.SAMPLED_MEASURES:
        for r in raw.filter(F.col(c).isNotNull()).groupBy("property_id").count().collect():
            assert got[(r.property_id, c)] == min(7, r["count"])


def test_approximations_within_bounds(spark, small_dir):
    from pyspark.sql import functions as F
    raw = spark.read.parquet(f"{small_dir}/reservations.parquet")
    for r in prof.approx_numeric_quantiles(spark, small_dir).collect():
        vals = np.array([x[0] for x in raw.select(F.col(r.column_name).cast("double")).dropna().collect()])
        assert r.n == len(vals)
        below, at_or_below = (vals < r.value).sum(), (vals <= r.value).sum()
        assert below <= math.ceil((r.q + 0.01) * r.n) and at_or_below >= math.floor((r.q - 0.01) * r.n)
    for r in prof.approx_distinct_counts(spark, small_dir).collect():
        exact = raw.select(r.column_name).dropna().distinct().count()
        assert abs(r.estimate - exact) <= 0.05 * exact
    n = raw.count()
    got = {(r.column_name, r.value): r.row_count for r in prof.approx_top_values(spark, small_dir).collect()}
    for c in prof.FREQUENT_COLUMNS:
        for r in raw.select(F.col(c).cast("string").alias("v")).dropna().groupBy("v").count().collect():
            if r["count"] >= 0.01 * n:
                assert abs(got[(c, r.v)] - r["count"]) <= 0.001 * n
            if r["count"] < 0.009 * n:
                assert (c, r.v) not in got


def test_frequent_values_hot_key(spark):
    """One value holding a third of all rows, spread over many partitions, is found exactly enough."""
    from innsight.operators.sketches import frequent_values
    rows = [("c", "hot" if i % 3 == 0 else f"v{i % 500}") for i in range(30000)]
    long = spark.createDataFrame(rows, "column_name string, value string").repartition(16)
    got = {r.value: r.row_count for r in frequent_values(long, support=0.01, eps=0.001).collect()}
    assert abs(got["hot"] - 10000) <= 30
    assert all(v == "hot" for v in got)


def test_normality_job_shape(spark, small_dir):
    rows = prof.normality_test(spark, small_dir).collect()
    assert rows and all(r.measure in ("guests", "adults", "minors") for r in rows)
    for r in rows:
        if r.w is not None:
            assert 0 < r.w <= 1 and 0 <= r.p <= 1 and r.normal == (r.p > 0.05)


def test_exact_quantiles_number_values_across_ranges(spark):
    from innsight.operators import profiling

    # Made-up values: many copies of one value, a long tail, nulls, and a column without values.
    values = [5.0] * 700 + [i * 0.37 - 90 for i in range(900)] + [None] * 40
    df = spark.createDataFrame([(v, None) for v in values], "a double, b double")
    shares = {f"q{i}": i / 20 for i in range(21)}
    found = profiling.exact_quantiles(df, ["a", "b"], shares).collect()
    expected = np.quantile([v for v in values if v is not None], list(shares.values()))
    assert [r.column_name for r in found] == ["a"] and np.allclose([found[0][name] for name in shares], expected)


def test_profile_writes_numbers_in_plain_digits(spark):
    """Whole floating-point numbers keep one decimal place, so that they can be told from integers."""
    from innsight.operators import profiling
    df = spark.createDataFrame([(350.0, 7, 1e15), (0.25, 7, 1e-7)], "a double, b long, c double")
    rows = {r.column_name: (r.min_text, r.max_text) for r in profiling.profile(df).collect()}
    assert rows == {"a": ("0.25", "350.0"), "b": ("7", "7"), "c": ("0.0000001", "1000000000000000.0")}


def test_profile_counts_each_column_on_its_own(spark):
    """No task counts the values of all columns together, which would take as much memory as its rows times all columns."""
    import datetime as dt

    from innsight.operators import profiling
    df = spark.createDataFrame([(1, "b", dt.date(2020, 1, 2)), (1, "a", None), (None, "é", dt.date(2019, 5, 1))], "a long, b string, c date")
    result = profiling.profile(df)
    assert "Generate" not in result._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in result.collect()] == [
        ("a", "bigint", 2, 1, 1, "1", "1", 1.0, "1", 2), ("b", "string", 3, 0, 3, "a", "é", None, "a", 1),
        ("c", "date", 2, 1, 2, "2019-05-01", "2020-01-02", None, "2019-05-01", 1)]
