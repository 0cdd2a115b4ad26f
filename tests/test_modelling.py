import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from innsight.operators import features as feat
from innsight.operators import forecast as fc
from innsight.operators import requests as req
from innsight.plans import modelling as mod
from innsight.plans import modelling_sql as sql
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (mod.holiday_calendar, sql.HOLIDAY_CALENDAR_SQL),
    (mod.training_features, sql.TRAINING_FEATURES_SQL),
    (mod.scaler_stats, sql.SCALER_STATS_SQL),
    (mod.naive_forecast_metrics, sql.NAIVE_FORECAST_METRICS_SQL),
    (mod.weekday_adult_share, sql.WEEKDAY_ADULT_SHARE_SQL),
    (mod.extend_horizon, sql.EXTEND_HORIZON_SQL),
    (mod.project_revenue, sql.PROJECT_REVENUE_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_modelling_matches_reference_sql(spark, small_dir, job, statement):
    assert_same_rows(job(spark, small_dir), duckdb_frame(small_dir, statement), rel=1e-6)


def test_holiday_rules_change_in_2006_and_2007(spark):
    days = {r.holiday_date for r in feat.holiday_calendar(spark, 2000, 2007).collect()}
    assert dt.date(2005, 2, 5) in days and dt.date(2006, 2, 6) in days
    assert dt.date(2006, 3, 21) in days and dt.date(2007, 3, 19) in days
    assert dt.date(2005, 11, 20) in days and dt.date(2006, 11, 20) in days
    assert dt.date(2000, 12, 1) in days and dt.date(2006, 12, 1) in days
    cal2024 = {r.holiday_date for r in feat.holiday_calendar(spark, 2024, 2024).collect()}
    assert dt.date(2024, 10, 1) in cal2024 and dt.date(2024, 12, 1) not in cal2024


def _series(spark, days: int, key: int = 1):
    start = dt.date(2019, 1, 1)
    rows = [(key, start + dt.timedelta(days=i), 10 + i % 7, 6 + i % 3, 4 + i % 7 - i % 3) for i in range(days)]
    return spark.createDataFrame(rows, "property_id bigint, stay_date date, guests bigint, adults bigint, minors bigint")


def test_window_counts_and_split(spark):
    w = feat.training_windows(feat.training_features(_series(spark, 688)))
    counts = {r.split: r["count"] for r in w.groupBy("split").count().collect()}
    assert counts == {"train": 484, "validation": 54, "test": 135}
    short = feat.training_windows(feat.training_features(_series(spark, 15)))
    assert short.count() == 0


def test_window_contents(spark):
    features = feat.training_features(_series(spark, 40))
    stats = feat.fit_minmax(features)
    scaled = feat.apply_minmax(features, stats).orderBy("stay_date").collect()
    rows = {r.stay_date: r for r in feat.training_windows(features, stats=stats).collect()}
    i = 7
    win = rows[scaled[i + 15].stay_date]
    expected = [[float(scaled[j][c]) for c in feat.FEATURES] for j in range(i, i + 15)]
    assert np.allclose(np.array(win.inputs), np.array(expected))
    assert math.isclose(win.label, scaled[i + 15].guests)


def test_minmax_round_trip_and_constant(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 6.0), (2, 3.0), (2, 3.0)], "property_id bigint, x double")
    stats = feat.fit_minmax(df, ["x"])
    scaled = feat.apply_minmax(df, stats, ["x"]).collect()
    assert sorted((r.property_id, r.x) for r in scaled) == [(1, 0.0), (1, 1.0), (2, 0.0), (2, 0.0)]
    w = feat.wide_stats(stats, ["x"])
    back = feat.apply_minmax(df, stats, ["x"]).join(w, "property_id").select(
        "property_id", feat.unscale(F.col("x"), F.col("x_min"), F.col("x_max")).alias("x"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_metrics_example(spark):
    scored = spark.createDataFrame([(1, 100.0, 110.0, "test"), (1, 200.0, 180.0, "test")],
                                   "property_id bigint, label double, prediction double, split string")
    stats = spark.createDataFrame([(1, "guests", 0, 0.0, 1.0)],
                                  "property_id bigint, feature string, position int, min_value double, max_value double")
    m = fc.holdout_metrics(scored, stats).collect()[0]
    assert (m.n_windows, m.mae) == (2, 15.0)
    assert math.isclose(m.rmse, 15.8113883, rel_tol=1e-7) and math.isclose(m.mape, 0.1)


def test_price_example(spark):
    df = spark.createDataFrame([(10.4,), (None,)], "g double")
    rows = fc.price(df).collect()
    assert (rows[0].guests, rows[0].revenue) == (10, 12480.0)
    assert rows[1].guests is None and rows[1].revenue is None


def test_fitted_model_beats_last_value(spark, small_dir):
    windows = feat.training_windows(feat.training_features(mod._occupancy(spark, small_dir)))
    model, n, train_rmse = fc.fit_forecaster(windows)
    assert n == windows.filter(F.col("split") == "train").count() and train_rmse > 0
    model_rmse = fc.rmse(fc.predict(windows, model), "test")
    naive_rmse = fc.rmse(fc.last_value(windows), "test")
    assert model_rmse <= 1.1 * naive_rmse


def test_ridge_recovers_a_linear_rule(spark):
    """The model learns a label that is an exact linear function of the window."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(400):
        x = rng.random((15, 10))
        rows.append((float(0.6 * x[-1, 0] + 0.3 * x[-7, 0] + 0.05), x.tolist(), "train"))
    df = spark.createDataFrame(rows, "label double, inputs array<array<double>>, split string")
    model, _, train_rmse = fc.fit_forecaster(df, reg_param=1e-8)
    assert train_rmse < 1e-3


def _fixed_model(spark, coef, intercept):
    from pyspark.ml.linalg import Vectors
    from pyspark.ml.regression import LinearRegression
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(300):
        x = rng.random(150)
        rows.append((Vectors.dense(x), float(x @ coef + intercept)))
    df = spark.createDataFrame(rows, ["features", "label"])
    return LinearRegression(regParam=0.0, solver="normal", standardization=False).fit(df)


def test_recursive_forecast_matches_brute_force(spark):
    coef = np.zeros(150)
    coef[140] = 0.5   # last day's guests
    coef[70] = 0.3    # guests eight days before
    coef[143] = 0.1   # last day's weekday sine
    model = _fixed_model(spark, coef, 0.1)
    occ = _series(spark, 60)
    features = feat.training_features(occ)
    stats = feat.fit_minmax(features)
    shares = feat.weekday_share(occ)
    got = {r.stay_date: r.g for r in fc.recursive_forecast(features, stats, shares, model, horizon=10).collect()}
    # Brute force, in plain Python.
    st = {r.feature: (r.min_value, r.max_value) for r in stats.collect()}
    sc = lambda v, f: v - st[f][0] if st[f][1] == st[f][0] else (v - st[f][0]) / (st[f][1] - st[f][0])
    hist = features.orderBy("stay_date").collect()[-15:]
    state = [[sc(float(r[f]), f) for f in feat.FEATURES] for r in hist]
    share = {r.weekday: r.adult_share for r in shares.collect()}
    cal = {r.stay_date: r for r in feat.extend_horizon(occ, 10).collect()}
    coef_fit, b = model.coefficients.toArray(), model.intercept
    for day in sorted(cal):
        s = float(np.array(state[-15:]).ravel() @ coef_fit + b)
        g = s * (st["guests"][1] - st["guests"][0]) + st["guests"][0]
        a = g * share.get(cal[day].weekday, 0.0)
        state.append([sc(g, "guests"), sc(a, "adults"), sc(g - a, "minors")] +
                     [sc(float(cal[day][f]), f) for f in feat.FEATURES[3:]])
        assert math.isclose(got[day], g, rel_tol=1e-9), day


def test_moving_average_brute_force(spark):
    occ = _series(spark, 20).union(_series(spark, 10, key=2))
    got = fc.moving_average_forecast(occ, horizon=5).collect()
    assert {r.property_id for r in got} == {1}
    vals = [float(r.guests) for r in occ.filter("property_id = 1").orderBy("stay_date").collect()]
    for r in sorted(got, key=lambda r: r.stay_date):
        g = sum(vals[-15:]) / 15
        vals.append(g)
        assert math.isclose(r.g, g, rel_tol=1e-12)
    flat = spark.createDataFrame([(3, dt.date(2020, 1, 1) + dt.timedelta(days=i), 10) for i in range(15)],
                                 "property_id bigint, stay_date date, guests bigint")
    priced = fc.price(fc.moving_average_forecast(flat, 3)).collect()
    assert all((r.guests, r.revenue) == (10, 12000.0) for r in priced)


def _status_py(payload):
    if payload is None or payload == "":
        return "missing", None
    try:
        obj = json.loads(payload)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    data = obj.get("data")
    if not isinstance(data, list):
        return "no_data", None
    if len(data) != 15 or not all(isinstance(r, list) and len(r) == 10 for r in data):
        return "bad_shape", len(data)
    ok = all(isinstance(x, (int, float)) and not isinstance(x, bool) for r in data for x in r)
    return ("ok" if ok else "not_numeric"), len(data)


def test_validate_requests_brute_force(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/score_requests.parquet")
    # Made-up payloads for the test, covering each status.
    good = json.dumps({"data": [[0.5] * 10] * 15})
    extra = spark.createDataFrame([
        (1, None, None, None), (2, None, None, "  "), (3, None, None, "[1, 2]"), (4, None, None, '{"data": [[1'),
        (5, None, None, '{"inputs": [[1]]}'), (6, None, None, '{"Data": []}'), (7, None, None, '{"data": 3}'),
        (8, None, None, json.dumps({"data": [[0.5] * 10] * 14})), (9, None, None, json.dumps({"data": [[0.5] * 11] * 15})),
        (10, None, None, json.dumps({"data": [[0.5] * 9 + [None]] + [[0.5] * 10] * 14})),
        (11, None, None, json.dumps({"data": [[0.5] * 9 + ["x"]] + [[0.5] * 10] * 14})),
        (12, None, None, json.dumps({"data": [[0.5] * 9 + [True]] + [[0.5] * 10] * 14})),
        (13, None, None, good), (13, None, None, good),
        (90, None, None, json.dumps({"data": [[0.5] * 10] * 15})[:-1] + ', "a": 1, "a": 2}'),
        (91, None, None, '{"data": [], "data": ' + json.dumps([[0.25] * 10] * 15) + "}"),
        (92, None, None, '{"data": [1], "data": null}'),
        (93, None, None, '{"data": [1, 2]} , "b": {}'),
    ], "request_id bigint, property_id bigint, sent_at timestamp_ntz, payload string")
    reqs = raw.unionByName(extra)
    got = {r.request_id: (r.status, r.n_rows) for r in req.validate_requests(reqs).collect()}
    expected = {r.request_id: _status_py(r.payload) for r in reqs.collect()}
    assert got == expected
    assert got[13] == ("ok", 15) and got[12][0] == "not_numeric"


def test_score_requests_match_coefficients(spark, small_dir):
    coef = np.linspace(-0.01, 0.02, 150)
    model = _fixed_model(spark, coef, 0.2)
    reqs = spark.read.parquet(f"{small_dir}/score_requests.parquet")
    scored = {r.request_id: r for r in req.score_requests(reqs, model).collect()}
    for r in reqs.dropDuplicates(["request_id"]).collect():
        status, _ = _status_py(r.payload)
        s = scored[r.request_id]
        if status == "ok":
            x = np.array(json.loads(r.payload)["data"], dtype=float).ravel()
            expected = float(x @ model.coefficients.toArray() + model.intercept)
            assert s.error is None and math.isclose(s.prediction, expected, rel_tol=1e-9, abs_tol=1e-12)
        else:
            assert s.prediction is None and s.error == status


def test_nightly_run_resumes_from_last_stage(spark, small_dir):
    from innsight.session import job_dir
    from innsight.sources.stages import StageStore
    run = "resume-" + dt.datetime.now().strftime("%H%M%S%f")
    partial = mod.run_nightly_training(spark, small_dir, run_id=run, stop_after="windows")
    assert partial.count() > 0
    store = StageStore(spark, job_dir(spark, "nightly_training_run", small_dir))
    before = store.completed(run)
    assert set(before) == {"clean", "enriched", "occupancy", "features", "scaler", "windows"}
    out = mod.run_nightly_training(spark, small_dir, run_id=run)
    after = store.completed(run)
    assert all(after[k] == v for k, v in before.items())
    rows = out.collect()
    assert rows and len({r.model_version for r in rows}) == 1
    again = mod.run_nightly_training(spark, small_dir, run_id=run).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_score_windows_flags_bad_shapes(spark):
    coef = np.linspace(0.0, 0.01, 150)
    model = _fixed_model(spark, coef, 0.0)
    good = [[0.1 * j] * 10 for j in range(15)]
    rows = [(1, good), (2, good[:14]), (3, [r[:9] for r in good]), (4, [[None] * 10] + good[1:])]
    df = spark.createDataFrame(rows, "id int, inputs array<array<double>>")
    got = {r.id: r for r in fc.score_windows(df, model).collect()}
    expected = float(np.array(good).ravel() @ model.coefficients.toArray() + model.intercept)
    assert math.isclose(got[1].prediction, expected, rel_tol=1e-9) and got[1].error is None
    assert all(got[i].prediction is None and got[i].error == "bad_shape" for i in (2, 3, 4))


def test_invert_minmax_round_trip(spark):
    occ = _series(spark, 30)
    features = feat.training_features(occ)
    stats = feat.fit_minmax(features)
    scaled = feat.apply_minmax(features, stats)
    back = feat.invert_minmax(scaled, stats, "guests").select("stay_date", "guests")
    orig = {r.stay_date: r.guests for r in occ.collect()}
    assert all(math.isclose(r.guests, orig[r.stay_date]) for r in back.collect())


def test_strict_date_parsing_fails_on_bad_text(spark):
    from innsight.operators.cleaning import parse_dates
    df = spark.createDataFrame([("2020-01-01",), ("2020-02-31",)], "arrival string")
    assert parse_dates(df, ["arrival"]).filter("arrival IS NULL").count() == 1
    with pytest.raises(Exception, match="unreadable date in arrival"):
        parse_dates(df, ["arrival"], strict=True).collect()


def test_fit_without_windows_says_why(spark):
    empty = spark.createDataFrame([], "label double, inputs array<array<double>>, split string")
    with pytest.raises(ValueError, match="no training windows"):
        fc.fit_forecaster(empty)


def test_evaluation_consistent_with_stored_model(spark, small_dir):
    metrics = {r.property_id: r for r in mod.evaluate_forecaster(spark, small_dir).collect()}
    model, stats, _ = mod.model_store(spark, small_dir).load()
    windows = feat.training_windows(mod._features(spark, small_dir), stats=stats).filter(F.col("split") == "test")
    coef, b = model.coefficients.toArray(), model.intercept
    st = {(r.property_id, r.feature): (r.min_value, r.max_value) for r in stats.collect()}
    per = {}
    for r in windows.collect():
        lo, hi = st[(r.property_id, "guests")]
        p = float(np.array(r.inputs).ravel() @ coef + b) * (hi - lo) + lo
        y = r.label * (hi - lo) + lo
        per.setdefault(r.property_id, []).append((y, p))
    assert set(per) == set(metrics)
    for pid, pairs in per.items():
        y, p = np.array(pairs).T
        m = metrics[pid]
        assert m.n_windows == len(y)
        assert math.isclose(m.mae, np.mean(np.abs(y - p)), rel_tol=1e-9)
        assert math.isclose(m.rmse, np.sqrt(np.mean((y - p) ** 2)), rel_tol=1e-9)
        assert math.isclose(m.mape, np.mean(np.abs(y - p) / np.maximum(np.abs(y), 2.220446049250313e-16)), rel_tol=1e-9)


def test_timeline_joins_history_and_forecast(spark, small_dir):
    timeline = mod.forecast_timeline(spark, small_dir, horizon=5)
    occ = {(r.property_id, r.stay_date): r.guests for r in mod._occupancy(spark, small_dir).collect()}
    rows = timeline.collect()
    hist = {(r.property_id, r.stay_date): r.guests for r in rows if r.kind == "history"}
    assert hist == occ
    keys = [(r.property_id, r.stay_date) for r in rows]
    assert len(keys) == len(set(keys))
    last = {}
    for (pid, day) in occ:
        last[pid] = max(last.get(pid, day), day)
    for r in rows:
        if r.kind == "forecast":
            assert 1 <= (r.stay_date - last[r.property_id]).days <= 5


def test_backtest_compares_both_methods(spark, small_dir):
    out = mod.backtest_forecaster(spark, small_dir, cutoffs=2, horizon=7, step_days=30).collect()
    assert {r.method for r in out} == {"model", "moving_average"}
    assert {len({r.cutoff for r in out if r.property_id == p}) for p in {r.property_id for r in out}} <= {1, 2}
    assert all(1 <= r.days <= 7 and r.mae >= 0 and r.rmse >= r.mae - 1e-9 for r in out)


def test_stopped_training_run_is_finished_by_the_next_call(spark, small_dir):
    from innsight.session import job_dir
    from innsight.sources.stages import StageStore

    run = mod.training_run_id(spark, small_dir)
    mod.run_nightly_training(spark, small_dir, run_id=run, stop_after="enriched")
    assert mod.training_run_id(spark, small_dir) == run
    assert mod.nightly_training_run(spark, small_dir).count() > 0
    assert "metrics" in StageStore(spark, job_dir(spark, "nightly_training_run", small_dir)).completed(run)
    assert mod.training_run_id(spark, small_dir) != run


def test_dated_versions_drift_and_comparison(spark, small_dir, tmp_path):
    import datetime as dt

    from innsight.sources.models import ModelStore

    store = ModelStore(spark, str(tmp_path / "models"))
    with pytest.raises(LookupError):
        mod.forecast_accuracy_drift(spark, small_dir, store)
    cutoffs = [dt.date(2019, 12, 31), dt.date(2020, 6, 30)]
    first, last = mod.fit_through(spark, small_dir, cutoffs, store)
    rows = mod.forecast_accuracy_drift(spark, small_dir, store).collect()
    assert {(r.fitted_through, r.model_version) for r in rows} == set(zip(cutoffs, (first, last)))
    assert all(r.month.day == 1 and r.month >= r.fitted_through.replace(day=1) for r in rows)
    by_version = [{r.month: (r.n_windows, pytest.approx(r.naive_rmse)) for r in rows if r.model_version == v} for v in (first, last)]
    assert by_version[1] and all(by_version[0][month] == figures for month, figures in by_version[1].items())

    compared = {r.request_id: r for r in mod.compare_model_versions(spark, small_dir, first, last, store).collect()}
    swapped = {r.request_id: r for r in mod.compare_model_versions(spark, small_dir, last, first, store).collect()}
    assert compared and all(r.current_prediction == swapped[i].candidate_prediction and r.difference == -swapped[i].difference for i, r in compared.items())
    with pytest.raises(Exception):
        mod.compare_model_versions(spark, small_dir, first, "unknown", store)


def test_any_model_forecasts_day_by_day(spark, small_dir, monkeypatch):
    """A linear model gives the same forecast either way, and boosted trees give one for every series and day."""
    occupancy = mod._occupancy(spark, small_dir).cache()
    features = feat.training_features(occupancy)
    stats, shares = feat.fit_minmax(features), feat.weekday_share(occupancy)
    windows = feat.training_windows(features, stats=stats).cache()
    linear, _, _ = fc.fit_forecaster(windows, reg_param=1e-3)
    monkeypatch.setattr(fc, "DAYS_PER_STEP", 4)
    by_day = fc.forecast_by_day(fc._known_and_coming(features, stats, shares, 9, ["property_id"], 15), linear, 9)
    expected = {(r.property_id, r.stay_date): r.g for r in fc.recursive_forecast(features, stats, shares, linear, 9).collect()}
    found = {(r.property_id, r.stay_date): r.g for r in by_day.collect()}
    assert found.keys() == expected.keys() and len(found) > 0
    assert all(abs(found[k] - expected[k]) < 1e-6 * max(1, abs(expected[k])) for k in found)
    trees, n, train_rmse = fc.fit_forecaster(windows, estimator=fc.boosted_trees(3, 2))
    assert n == windows.filter("split = 'train'").count() and train_rmse > 0
    rows = fc.recursive_forecast(features, stats, shares, trees, 9).collect()
    assert {(r.property_id, r.stay_date) for r in rows} == expected.keys() and all(r.g is not None for r in rows)


def test_the_better_forecaster_serves_later_jobs(spark, small_dir):
    rows = {r.kind: r for r in mod.select_forecaster(spark, small_dir).collect()}
    assert rows.keys() == {"linear", "nonlinear"} and sum(r.chosen for r in rows.values()) == 1
    chosen = next(r for r in rows.values() if r.chosen)
    assert chosen.validation_rmse == min(r.validation_rmse for r in rows.values()) and chosen.test_rmse <= 1.1 * chosen.naive_rmse
    store = mod.model_store(spark, small_dir)
    assert store.latest() == chosen.model_version
    other = next(r.model_version for r in rows.values() if not r.chosen)
    store.serve(other)
    for version in (other, chosen.model_version):
        model, _, latest = store.load()
        assert latest == version
        scored = mod.score_requests(spark, small_dir)
        assert scored.filter("prediction is not null").count() > 0
        store.serve(chosen.model_version)
    assert store.versions().filter(F.col("model_version").isin(other, chosen.model_version)).count() == 2
