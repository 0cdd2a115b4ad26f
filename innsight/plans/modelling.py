"""Modelling jobs: features, scaler, windows, model versions, hold-out metrics, forecasts, scoring."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators import features as feat
from innsight.operators import forecast as fc
from innsight.operators import requests as req
from innsight.operators import series
from innsight.operators.joins import enrich
from innsight.operators.cleaning import clean_reservations as clean_rows
from innsight.plans.common import fresh_run_id, input_state, stays_from, store_for
from innsight.session import job_dir, materialize
from innsight.sources.models import ModelStore
from innsight.sources.stages import StageStore
from innsight.sources.tables import read_dimensions, read_reservations, read_table

HORIZON = 30


def model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """The model store kept for one extract location."""
    return ModelStore(spark, job_dir(spark, "models", data_dir))


def _occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_occupancy(stays_from(spark, data_dir))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.training_features(_occupancy(spark, data_dir))


def _reused_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series, materialized once for jobs that derive several tables from it."""
    return materialize(_occupancy(spark, data_dir))


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holidays of every year the occupancy series spans, plus the following year."""
    return feat.holiday_calendar_spanning(_occupancy(spark, data_dir), extra_years=1)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, written and read back."""
    store = store_for(spark, "training_features", data_dir)
    return store.save(_features(spark, data_dir), fresh_run_id(), "features")


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-property minimum and maximum of each model feature over the whole feature series, as stored with the model.

    If the latest model version has other statistics, or there is none, a new version is fitted and stored with these.
    """
    features = materialize(_features(spark, data_dir))
    stats, store = materialize(feat.fit_minmax(features)), model_store(spark, data_dir)
    if store.latest() is None or not _same_rows(store.load()[1], stats):
        _fit_and_store(spark, data_dir, features)
    return store.load()[1].select(*stats.columns)


def _same_rows(one: DataFrame, other: DataFrame) -> bool:
    return one.select(*other.columns).exceptAll(other).isEmpty() and other.exceptAll(one.select(*other.columns)).isEmpty()


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled 15-day windows with next-day scaled guests, split into train, validation and test.

    The day-grain feature table feeds both the scaler fit and the scaling, so it is materialized
    once instead of being derived twice from the bookings.
    """
    return feat.training_windows(materialize(_features(spark, data_dir)))


def _fit_and_store(spark: SparkSession, data_dir: str, features: DataFrame | None = None,
                   windows: DataFrame | None = None) -> tuple[str, int, float]:
    features = features if features is not None else materialize(_features(spark, data_dir))
    stats = feat.fit_minmax(features)
    windows = windows if windows is not None else feat.training_windows(features, stats=stats)
    model, n, train_rmse = fc.fit_forecaster(windows)
    version = model_store(spark, data_dir).save(model, stats, n, train_rmse)
    return version, n, train_rmse


def fit_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pooled next-day model on train windows and store it with its scaler as a new version."""
    version, n, train_rmse = _fit_and_store(spark, data_dir)
    return spark.createDataFrame([(version, n, train_rmse)],
                                 "model_version string, train_windows bigint, train_rmse double")


def stored_model(spark: SparkSession, data_dir: str, version: str | None = None):
    """(model, scaler statistics, version) of a named version, or of the latest, fitting one if there is none."""
    store = model_store(spark, data_dir)
    if version is not None:
        return store.load(version)
    if store.latest() is None:
        _fit_and_store(spark, data_dir)
    return store.load()


def evaluate_forecaster(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Hold-out MAE, RMSE and MAPE per property for a stored model (the latest unless named), logged with its version."""
    model, stats, version = stored_model(spark, data_dir, version)
    windows = feat.training_windows(materialize(_features(spark, data_dir)), stats=stats)
    metrics = fc.holdout_metrics(fc.predict(windows.filter(F.col("split") == "test"), model), stats)
    model_store(spark, data_dir).log_metrics(metrics, version)
    return metrics


def naive_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of the last-value forecast per property."""
    features = materialize(_features(spark, data_dir))
    stats = feat.fit_minmax(features)
    windows = feat.training_windows(features, stats=stats).filter(F.col("split") == "test")
    return fc.holdout_metrics(fc.last_value(windows), stats)


def weekday_adult_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per property and weekday, the mean daily share of adults among guests."""
    return feat.weekday_share(_occupancy(spark, data_dir))


def extend_horizon(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Future calendar rows after each property's last day, with features and empty measures."""
    return feat.extend_horizon(_occupancy(spark, data_dir), horizon)


def _forecast_g(spark: SparkSession, data_dir: str, horizon: int, version: str | None = None) -> DataFrame:
    model, _, _ = stored_model(spark, data_dir, version)
    occupancy = _reused_occupancy(spark, data_dir)
    features = feat.training_features(occupancy)
    stats = feat.fit_minmax(features)
    shares = feat.weekday_share(occupancy)
    return fc.recursive_forecast(features, stats, shares, model, horizon)


def forecast_horizon(spark: SparkSession, data_dir: str, horizon: int = HORIZON,
                     rate: float = fc.DEFAULT_RATE, version: str | None = None) -> DataFrame:
    """Recursive guest forecast per property with a stored model (the latest unless named), priced, written as the forecast table."""
    out = fc.price(_forecast_g(spark, data_dir, horizon, version), rate=rate).select("property_id", "stay_date", "guests", "revenue")
    store = store_for(spark, "forecast_horizon", data_dir)
    return store.save(out, fresh_run_id(), "forecast")


def project_revenue(spark: SparkSession, data_dir: str, rate: float = fc.DEFAULT_RATE) -> DataFrame:
    """Whole guests and revenue from unrounded guest figures: here each property's mean guests per weekday."""
    occ = _occupancy(spark, data_dir)
    g = occ.groupBy("property_id", F.weekday("stay_date").cast("int").alias("weekday")).agg(
        F.avg(F.col("guests").cast("double")).alias("g"))
    return fc.price(g, rate=rate).select("property_id", "weekday", "guests", "revenue")


def forecast_timeline(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Observed history and forecast days per property, tagged 'history' or 'forecast'."""
    occ = _reused_occupancy(spark, data_dir)
    future = fc.price(_forecast_g(spark, data_dir, horizon))
    return fc.combine_timeline(occ, future)


def moving_average_forecast(spark: SparkSession, data_dir: str, horizon: int = HORIZON,
                            rate: float = fc.DEFAULT_RATE) -> DataFrame:
    """Recursive 15-day moving-average baseline forecast, priced, written as a forecast table."""
    g = fc.moving_average_forecast(_occupancy(spark, data_dir), horizon)
    out = fc.price(g, rate=rate).select("property_id", "stay_date", "guests", "revenue")
    store = store_for(spark, "moving_average_forecast", data_dir)
    return store.save(out, fresh_run_id(), "forecast")


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status (ok, or why not) and row count of every distinct logged scoring request."""
    return req.validate_requests(read_table(spark, data_dir, "score_requests"))


def score_requests(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Score every distinct logged request with a stored model of this extract (the latest unless named)."""
    model, _, _ = stored_model(spark, data_dir, version)
    return req.score_requests(read_table(spark, data_dir, "score_requests"), model)


def fit_through(spark: SparkSession, data_dir: str, cutoffs: list[dt.date], store: ModelStore) -> list[str]:
    """Fit one model per cutoff on the windows whose labelled day is not after it, and store each with its cutoff and scaler."""
    features = materialize(_features(spark, data_dir))
    stats = feat.fit_minmax(features)
    windows = feat.training_windows(features, stats=stats).withColumn("split", F.lit("train"))
    return [store.save(*_fitted(windows.filter(F.col("stay_date") <= F.lit(cutoff)), stats), fitted_through=cutoff) for cutoff in cutoffs]


def _fitted(windows: DataFrame, stats: DataFrame) -> tuple:
    model, n, train_rmse = fc.fit_forecaster(windows)
    return model, stats, n, train_rmse


def select_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model and boosted trees on the same windows, keep the better one for later jobs, and forecast with it.

    Both are stored as versions of their own with their scaler and measured as loaded from the store. The lower
    error on validation windows decides, the linear model at a tie; test windows serve neither fitting nor
    choosing. The chosen version is the latest one from then on, and its forecast is written.
    """
    features = materialize(_features(spark, data_dir))
    stats, store = feat.fit_minmax(features), model_store(spark, data_dir)
    windows = materialize(feat.training_windows(features, stats=stats))
    squares = lambda scored, name: scored.groupBy("split").agg(F.count("*").alias("n"), F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias(name)).collect()
    held_out = windows.filter("split != 'train'")
    naive = {r["split"]: r["rmse"] for r in squares(fc.last_value(held_out), "rmse")}
    rows = []
    for kind, estimator in (("linear", None), ("nonlinear", fc.boosted_trees())):
        model, n, train_rmse = fc.fit_forecaster(windows, estimator=estimator)
        version = store.save(model, stats, n, train_rmse)
        errors = {r["split"]: (r["n"], r["rmse"]) for r in squares(fc.predict(held_out, store.load(version)[0]), "rmse")}
        rows.append((kind, version, *errors.get("validation", (0, None)), *errors.get("test", (0, None)), naive.get("test")))
    linear, other = (row[3] for row in rows)
    chosen = rows[other is not None and other < linear]
    store.serve(chosen[1])
    forecast_horizon(spark, data_dir)
    return spark.createDataFrame([(*row, row is chosen) for row in rows], (
        "kind string, model_version string, validation_windows bigint, validation_rmse double, test_windows bigint, test_rmse double, naive_rmse double, chosen boolean"))


def forecast_accuracy_drift(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Monthly error of each stored version after its cutoff, beside the last-value forecast, to decide when to refit.

    Takes the versions that were stored with a cutoff, the latest for each; without any it fails.
    """
    store = store or model_store(spark, data_dir)
    dated = store.versions().filter(F.col("fitted_through").isNotNull()).groupBy("fitted_through").agg(
        F.max_by("model_version", F.struct("created_at", "model_version")).alias("model_version")).orderBy("fitted_through").collect()
    if not dated:
        raise LookupError(f"no model version with a cutoff is stored under {store.root}")
    features = materialize(_features(spark, data_dir))

    def after(cutoff: dt.date, version: str) -> DataFrame:
        model, stats, _ = store.load(version)
        later = feat.training_windows(features, stats=stats).filter(F.col("stay_date") > F.lit(cutoff))
        return fc.monthly_metrics(fc.predict(later, model), stats).select(
            F.lit(cutoff).alias("fitted_through"), "month", F.lit(version).alias("model_version"), "n_windows", "mae", "rmse", "mape", "naive_rmse")

    return reduce(DataFrame.unionByName, [after(*row) for row in dated])


def compare_model_versions(spark: SparkSession, data_dir: str, current: str, candidate: str, store: ModelStore | None = None) -> DataFrame:
    """Predictions of two named versions for every usable logged request, side by side; an unknown name fails."""
    store = store or model_store(spark, data_dir)
    return req.compare_models(read_table(spark, data_dir, "score_requests"), store.load(current)[0], store.load(candidate)[0])


def training_run_id(spark: SparkSession, data_dir: str) -> str:
    """The latest training run over the same input files if it is unfinished, else a new one."""
    inputs = input_state(spark, data_dir)
    return StageStore(spark, job_dir(spark, "nightly_training_run", data_dir)).unfinished("metrics", inputs) or f"{inputs}-{fresh_run_id()}"


def run_nightly_training(spark: SparkSession, data_dir: str, run_id: str | None = None,
                         stop_after: str | None = None) -> DataFrame:
    """Raw extract to a stored, evaluated model; a stopped run over the same files, or the one named, resumes.

    Stages, each written once to the run's stage store: clean, enriched, occupancy, features,
    scaler, windows, model (the stored version), metrics. ``stop_after`` ends the run after the
    named stage, as a failure would.
    """
    run_id = run_id or training_run_id(spark, data_dir)
    stages = StageStore(spark, job_dir(spark, "nightly_training_run", data_dir))
    order = ["clean", "enriched", "occupancy", "features", "scaler", "windows", "model", "metrics"]

    def done(name: str) -> bool:
        return stop_after is not None and order.index(name) >= order.index(stop_after)

    clean = stages.stage(run_id, "clean", lambda: clean_rows(read_reservations(spark, data_dir)))
    channels, statuses, room_types = read_dimensions(spark, data_dir)
    enriched = stages.stage(run_id, "enriched", lambda: enrich(clean, channels, statuses, room_types))
    if done("enriched"):
        return enriched
    occupancy = stages.stage(run_id, "occupancy", lambda: series.daily_occupancy(clean))
    features = stages.stage(run_id, "features", lambda: feat.training_features(occupancy))
    stats = stages.stage(run_id, "scaler", lambda: feat.fit_minmax(features))
    windows = stages.stage(run_id, "windows", lambda: feat.training_windows(features, stats=stats))
    if done("windows"):
        return windows

    def fit() -> DataFrame:
        model, n, train_rmse = fc.fit_forecaster(windows)
        version = model_store(spark, data_dir).save(model, stats, n, train_rmse)
        return spark.createDataFrame([(version,)], "model_version string")

    version = stages.stage(run_id, "model", fit).first()["model_version"]
    store = model_store(spark, data_dir)

    def evaluate() -> DataFrame:
        model, _, _ = store.load(version)
        metrics = fc.holdout_metrics(fc.predict(windows.filter(F.col("split") == "test"), model), stats)
        store.log_metrics(metrics, version)
        return metrics.withColumn("model_version", F.lit(version))

    metrics = stages.stage(run_id, "metrics", evaluate)
    return metrics.select("model_version", "property_id", "n_windows", "mae", "rmse", "mape")


def nightly_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch run from the raw extract to a stored, evaluated model; a run that stopped midway is finished first."""
    return run_nightly_training(spark, data_dir)


def backtest_forecaster(spark: SparkSession, data_dir: str, cutoffs: int = 3, horizon: int = 14,
                        step_days: int = 28) -> DataFrame:
    """Rolling-origin evaluation of the model and the moving-average baseline.

    For each cutoff (the last ``cutoffs`` multiples of ``step_days`` before each property's last
    day), the model is refitted on windows whose labelled day is on or before the cutoff, both
    methods forecast ``horizon`` days recursively from the history up to the cutoff, and the
    forecasts are compared with what followed. Output: per property, cutoff and method, the
    number of days compared, MAE and RMSE in guests.
    """
    occ = _reused_occupancy(spark, data_dir)
    last = occ.groupBy("property_id").agg(F.max("stay_date").alias("_last"))
    results = None
    for k in range(cutoffs, 0, -1):
        cut = last.select("property_id", F.date_sub("_last", k * step_days).alias("cutoff"))
        history = occ.join(cut, "property_id").filter(F.col("stay_date") <= F.col("cutoff")).drop("cutoff")
        truth = occ.join(cut, "property_id").filter(F.col("stay_date") > F.col("cutoff"))
        features = feat.training_features(history)
        stats = feat.fit_minmax(features)
        windows = feat.training_windows(features, stats=stats).withColumn("split", F.lit("train"))
        model, _, _ = fc.fit_forecaster(windows)
        shares = feat.weekday_share(history)
        model_fc = fc.recursive_forecast(features, stats, shares, model, horizon).withColumn("method", F.lit("model"))
        ma_fc = fc.moving_average_forecast(history, horizon).withColumn("method", F.lit("moving_average"))
        both = model_fc.unionByName(ma_fc).join(truth.select("property_id", "stay_date", "guests", "cutoff"),
                                                ["property_id", "stay_date"])
        err = F.col("g") - F.col("guests")
        scored = both.groupBy("property_id", "cutoff", "method").agg(
            F.count(F.lit(1)).alias("days"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"))
        results = scored if results is None else results.unionByName(scored)
    return results
