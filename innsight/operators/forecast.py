"""Next-day guest model: fitting, scoring, hold-out metrics and recursive multi-day forecasts.

The model maps a window's 15 x 10 scaled inputs to the next day's scaled guests. Unless another learner
is named, for example :func:`boosted_trees`, it is a ridge regression (MLlib ``LinearRegression`` with an L2 penalty) on the 150 flattened inputs, pooled over
the windows of all series; the normal-equation solver aggregates a 150 x 150 Gram matrix in one
distributed pass, whatever the number of windows. The penalty matters because minors are defined
as guests - adults, which makes the inputs collinear.

Recursive forecasts need each day's prediction before the next. With a linear model they run per series in one
grouped pandas call that receives only the last 15 history rows and the future calendar, with the
model's 151 coefficients shipped in the closure. Other models predict one day for all series at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import PredictionModel, Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.operators.features import (DEFAULT_KEYS, FEATURES, STEPS, apply_minmax, extend_horizon,
                                         unscale, wide_stats)
from innsight.session import materialize, ship_package

# Smallest denominator of the percentage error: the float64 machine epsilon.
EPSILON = 2.220446049250313e-16
DEFAULT_RATE = 1200.0


def window_vector(inputs: str | Column = "inputs") -> Column:
    c = F.col(inputs) if isinstance(inputs, str) else inputs
    return array_to_vector(F.flatten(c))


# Ridge penalties tried on the validation windows; the one with the lowest validation error wins.
REG_GRID = (1e-4, 1e-3, 1e-2)


def boosted_trees(trees: int = 12, depth: int = 4, seed: int = 0) -> GBTRegressor:
    """A learner that is not linear in a window's values, for :func:`fit_forecaster`."""
    return GBTRegressor(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed)


def _fit_other(windows: DataFrame, estimator: Predictor) -> tuple[PredictionModel, int, float]:
    train = windows.filter(F.col("split") == "train").select("inputs", "label", "split").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = train.count()
        if n == 0:
            raise ValueError("no training windows: every series needs more than 15 days to be fitted")
        learner = estimator.copy().setFeaturesCol("features").setLabelCol("label")
        model = learner.fit(train.select(window_vector().alias("features"), "label"))
        return model, n, rmse(predict(train, model), "train")
    finally:
        train.unpersist()


def fit_forecaster(windows: DataFrame, reg_param: float | None = None, grid: tuple[float, ...] = REG_GRID,
                   estimator: Predictor | None = None) -> tuple[PredictionModel, int, float]:
    """Fit on windows with split 'train'; returns the model, the window count and the train RMSE.

    Without ``reg_param`` each penalty of ``grid`` is fitted on the train windows and the one with
    the lowest RMSE on the 'validation' windows is kept (the first of the grid when there are no
    validation windows). Both kinds of windows are persisted, as every penalty reads them again.

    ``estimator`` names another MLlib regressor with its settings, which is fitted on the train windows as it is.
    """
    if estimator is not None:
        return _fit_other(windows, estimator)
    train = (windows.filter(F.col("split") == "train").select(window_vector().alias("features"), "label")
                    .persist(StorageLevel.MEMORY_AND_DISK))
    validation = (windows.filter(F.col("split") == "validation").select("inputs", "label", "split")
                         .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        if train.isEmpty():
            raise ValueError("no training windows: every series needs more than 15 days to be fitted")
        candidates = [reg_param] if reg_param is not None else list(grid)
        best = None
        has_validation = len(candidates) > 1 and not validation.isEmpty()
        for reg in candidates:
            lr = LinearRegression(featuresCol="features", labelCol="label", regParam=reg,
                                  elasticNetParam=0.0, solver="normal", standardization=True)
            model = lr.fit(train)
            score = rmse(predict(validation, model), "validation") if has_validation else 0.0
            if best is None or (score is not None and score < best[0]):
                best = (score, model)
            if not has_validation:
                break
        model = best[1]
        summary = model.summary
        return model, int(summary.numInstances), float(summary.rootMeanSquaredError)
    finally:
        train.unpersist()
        validation.unpersist()


def predict(windows: DataFrame, model: PredictionModel) -> DataFrame:
    """Add ``prediction`` (scaled next-day guests) to each window."""
    model = model.copy()
    model.setFeaturesCol("_features").setPredictionCol("prediction")
    return model.transform(windows.withColumn("_features", window_vector())).drop("_features")


def score_windows(windows: DataFrame, model: PredictionModel, shape: tuple[int, int] = (STEPS, len(FEATURES)),
                  inputs: str = "inputs") -> DataFrame:
    """One scaled prediction per window; a window of the wrong shape or with a null value gets
    ``error`` 'bad_shape' and a null prediction instead of failing the job."""
    rows, cols = shape
    ok = ((F.size(inputs) == rows)
          & F.forall(inputs, lambda r: r.isNotNull() & (F.size(r) == cols) & F.forall(r, lambda x: x.isNotNull())))
    zeros = F.array_repeat(F.array_repeat(F.lit(0.0), cols), rows)
    safe = windows.withColumn("_ok", F.coalesce(ok, F.lit(False))).withColumn(
        "_inputs", F.when(F.col("_ok"), F.col(inputs)).otherwise(zeros))
    scored = predict(safe.withColumnRenamed(inputs, "_original").withColumnRenamed("_inputs", "inputs"), model)
    return (scored.withColumn("prediction", F.when(F.col("_ok"), F.col("prediction")))
                  .withColumn("error", F.when(~F.col("_ok"), F.lit("bad_shape")))
                  .drop("inputs").withColumnRenamed("_original", inputs).drop("_ok"))


def combine_timeline(history: DataFrame, future: DataFrame, keys: list[str] = DEFAULT_KEYS,
                     value: str = "guests") -> DataFrame:
    """History and forecast rows in one table, tagged by ``kind``; forecast days already in the
    history are left out, so each key and day appears once."""
    hist = history.select(*keys, "stay_date", F.lit("history").alias("kind"), F.col(value))
    fut = (future.join(history.select(*keys, "stay_date"), [*keys, "stay_date"], "left_anti")
                 .select(*keys, "stay_date", F.lit("forecast").alias("kind"), F.col(value)))
    return hist.unionByName(fut)


def last_value(windows: DataFrame) -> DataFrame:
    """The naive forecast: the window's last scaled guests."""
    return windows.withColumn("prediction", F.element_at(F.element_at("inputs", -1), 1))


def holdout_metrics(scored: DataFrame, stats: DataFrame, keys: list[str] = DEFAULT_KEYS) -> DataFrame:
    """MAE, RMSE and MAPE per key in original units, over test windows."""
    g = wide_stats(stats.filter(F.col("feature") == "guests"), ["guests"], keys)
    test = scored.filter(F.col("split") == "test").join(g, keys)
    lo, hi = F.col("guests_min"), F.col("guests_max")
    y, p = unscale(F.col("label"), lo, hi), unscale(F.col("prediction"), lo, hi)
    err = y - p
    return test.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_windows"), F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err) / F.greatest(F.abs(y), F.lit(EPSILON))).alias("mape"))


def monthly_metrics(scored: DataFrame, stats: DataFrame, keys: list[str] = DEFAULT_KEYS) -> DataFrame:
    """MAE, RMSE and MAPE per calendar month over all keys, and the last-value forecast's RMSE, in original units."""
    ranges = wide_stats(stats.filter(F.col("feature") == "guests"), ["guests"], keys)
    y, predicted, last = (unscale(c, F.col("guests_min"), F.col("guests_max")) for c in (
        F.col("label"), F.col("prediction"), F.element_at(F.element_at("inputs", -1), 1)))
    errors = scored.join(ranges, keys).select(F.trunc("stay_date", "month").alias("month"), F.abs(y).alias("size"),
                                              (y - predicted).alias("error"), (y - last).alias("naive_error"))
    return errors.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_windows"), F.avg(F.abs("error")).alias("mae"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
        F.avg(F.abs("error") / F.greatest("size", F.lit(EPSILON))).alias("mape"), F.sqrt(F.avg(F.col("naive_error") ** 2)).alias("naive_rmse"))


def rmse(scored: DataFrame, split: str) -> float | None:
    row = scored.filter(F.col("split") == split).agg(
        F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))).first()
    return row[0]


def price(forecast: DataFrame, g: str = "g", rate: float = DEFAULT_RATE) -> DataFrame:
    """Whole guests (half to even) and revenue = unrounded guests x rate, half to even to cents."""
    return forecast.withColumns({
        "guests": F.rint(F.col(g)).cast("bigint"),
        "revenue": F.rint(F.col(g) * F.lit(rate) * 100) / 100,
    })


def _scale_py(x: float, lo: float, hi: float) -> float:
    return x - lo if hi == lo else (x - lo) / (hi - lo)


def _known_and_coming(features: DataFrame, stats: DataFrame, shares: DataFrame, horizon: int, keys: list[str], steps: int) -> DataFrame:
    """The last ``steps`` scaled days of every key (kind 'h') and its coming days (kind 'f'), with the ranges of its measures."""
    scaled = apply_minmax(features, stats, FEATURES, keys)
    order = Window.partitionBy(*keys).orderBy(F.desc("stay_date"))
    hist = (scaled.withColumn("_rk", F.row_number().over(order)).filter(F.col("_rk") <= steps)
                  .select(*keys, "stay_date", *[F.col(c).cast("double").alias(c) for c in FEATURES])
                  .withColumn("kind", F.lit("h")).withColumn("share", F.lit(None).cast("double")))
    future = extend_horizon(features, horizon, keys)
    future = apply_minmax(future, stats, FEATURES, keys)
    future = (future.join(shares, [*keys, "weekday"], "left")
                    .select(*keys, "stay_date", *[F.col(c).cast("double").alias(c) for c in FEATURES],
                            F.lit("f").alias("kind"), F.coalesce("adult_share", F.lit(0.0)).alias("share")))
    ranges = wide_stats(stats, ["guests", "adults", "minors"], keys)
    return hist.unionByName(future).join(ranges, keys)


# Days predicted one on top of the other before they are written, which keeps plans short.
DAYS_PER_STEP = 10


def forecast_by_day(rows: DataFrame, model: PredictionModel, horizon: int, keys: list[str] = DEFAULT_KEYS, steps: int = STEPS) -> DataFrame:
    """:func:`recursive_forecast` with any model: each day is predicted for all keys at once.

    A key is one row: the scaled window so far, its coming days and the forecast days.
    """
    calendar = FEATURES[3:]
    known = F.when(F.col("kind") == "h", F.struct("stay_date", F.array(*FEATURES).alias("row")))
    coming = F.when(F.col("kind") == "f", F.struct("stay_date", "share", F.array(*calendar).alias("row")))
    ranges = [f"{m}_{end}" for m in ("guests", "adults", "minors") for end in ("min", "max")]
    state = rows.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(known)), lambda d: d["row"]).alias("inputs"), F.array_sort(F.collect_list(coming)).alias("_coming"),
        *[F.first(c).alias(c) for c in ranges]).filter(F.size("inputs") == steps)
    state = state.withColumn("_days", F.array().cast("array<struct<stay_date: date, g: double>>"))

    def scaled(value: Column, m: str) -> Column:
        low, high = F.col(f"{m}_min"), F.col(f"{m}_max")
        return F.when(high == low, value - low).otherwise((value - low) / (high - low))

    for i in range(horizon):
        day = F.col("_coming")[i]
        guests = F.col("prediction") * (F.col("guests_max") - F.col("guests_min")) + F.col("guests_min")
        state = predict(state, model).withColumn("_g", guests).withColumn("_adults", F.col("_g") * day["share"])
        row = F.concat(F.array(scaled(F.col("_g"), "guests"), scaled(F.col("_adults"), "adults"), scaled(F.col("_g") - F.col("_adults"), "minors")), day["row"])
        state = state.withColumns({"inputs": F.concat(F.slice("inputs", 2, steps - 1), F.array(row)),
                                   "_days": F.concat("_days", F.array(F.struct(day["stay_date"].alias("stay_date"), F.col("_g").alias("g"))))})
        state = state.drop("prediction", "_g", "_adults")
        if (i + 1) % DAYS_PER_STEP == 0:
            state = materialize(state)
    return state.select(*keys, F.explode("_days").alias("_day")).select(*keys, "_day.*")


def recursive_forecast(features: DataFrame, stats: DataFrame, shares: DataFrame, model: PredictionModel,
                       horizon: int = 30, keys: list[str] = DEFAULT_KEYS, steps: int = STEPS) -> DataFrame:
    """Forecast ``horizon`` days per key, each day feeding the next.

    For each future day: the model predicts scaled guests from the last ``steps`` rows; guests
    are unscaled, split into adults by the weekday's adult share (0 when unknown) and minors as
    the rest; the three are scaled and the row is appended. Nothing is clipped. Returns
    (keys, stay_date, g) with g the unrounded guests.
    """
    rows = _known_and_coming(features, stats, shares, horizon, keys, steps)
    if not isinstance(model, LinearRegressionModel):
        return forecast_by_day(rows, model, horizon, keys, steps)
    ship_package(features.sparkSession)
    coef = model.coefficients.toArray().astype(float)
    intercept = float(model.intercept)
    key_types = ", ".join(f"{k} {features.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_types}, stay_date date, g double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("stay_date")
        hist_rows = pdf[pdf["kind"] == "h"]
        fut = pdf[pdf["kind"] == "f"]
        if len(hist_rows) < steps or fut.empty:
            return pd.DataFrame(columns=[*keys, "stay_date", "g"])
        first = pdf.iloc[0]
        lo = {m: first[f"{m}_min"] for m in ("guests", "adults", "minors")}
        hi = {m: first[f"{m}_max"] for m in ("guests", "adults", "minors")}
        state = hist_rows[FEATURES].to_numpy(dtype=float)
        out = []
        for rec in fut.itertuples(index=False):
            s = float(state[-steps:].ravel() @ coef + intercept)
            g = s * (hi["guests"] - lo["guests"]) + lo["guests"]
            adults = g * rec.share
            minors = g - adults
            calendar = [getattr(rec, c) for c in FEATURES[3:]]
            new = [_scale_py(g, lo["guests"], hi["guests"]), _scale_py(adults, lo["adults"], hi["adults"]),
                   _scale_py(minors, lo["minors"], hi["minors"]), *calendar]
            state = np.vstack([state, np.asarray(new, dtype=float)])
            out.append({**{k: first[k] for k in keys}, "stay_date": rec.stay_date, "g": g})
        return pd.DataFrame(out)

    return rows.groupBy(*keys).applyInPandas(run, schema)


def moving_average_forecast(series: DataFrame, horizon: int = 30, steps: int = STEPS,
                            keys: list[str] = DEFAULT_KEYS) -> DataFrame:
    """Per key with at least ``steps`` days: g(day) = mean guests of the ``steps`` days before it,
    forecasts feeding later days. Only the last ``steps`` days of each key are shipped to Python.
    """
    if not 1 <= horizon <= 730:
        raise ValueError("horizon must be between 1 and 730 days")
    ship_package(series.sparkSession)
    order = Window.partitionBy(*keys).orderBy(F.desc("stay_date"))
    last = (series.withColumn("_rk", F.row_number().over(order)).filter(F.col("_rk") <= steps)
                  .select(*keys, "stay_date", F.col("guests").cast("double").alias("guests")))
    key_types = ", ".join(f"{k} {series.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_types}, stay_date date, g double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < steps:
            return pd.DataFrame(columns=[*keys, "stay_date", "g"])
        pdf = pdf.sort_values("stay_date")
        values = list(pdf["guests"].to_numpy(dtype=float))
        last_day = pd.Timestamp(pdf["stay_date"].iloc[-1])
        out = []
        for k in range(1, horizon + 1):
            g = float(np.mean(values[-steps:]))
            values.append(g)
            out.append({**{c: pdf[c].iloc[0] for c in keys},
                        "stay_date": (last_day + pd.Timedelta(days=k)).date(), "g": g})
        return pd.DataFrame(out)

    return last.groupBy(*keys).applyInPandas(run, schema)
