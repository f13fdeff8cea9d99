"""Per-series model fitting and recursive forecasting as one grouped Spark job.

Spark computes the feature table (lags, regressors) with window functions and
then hands each series to one Python call with ``applyInPandas``. A series
holds at most one row per calendar day of the run's span, so a group is
bounded by the calendar, not by the data volume; series are spread over tasks
by the hash of their key. Inside the call one fitted model serves each as-of
date of the run: the group is sent once, not once per date.

An estimator is anything with ``fit(X, y)`` returning an object with
``predict(X)`` (the scikit-learn convention), created by a factory so every
fit starts fresh.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast.operators.features import HOLD_DAYS, MOVEMENT_DEPTH, RETURN_LAGS, LEVEL_LAGS
from tickcast.operators.timeseries import SERIES_KEY

PATH_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("first_bar", T.DateType()),
    T.StructField("isin", T.StringType()),
    T.StructField("prev_close", T.DoubleType()),
    T.StructField("n_train", T.IntegerType()),
    T.StructField("path", T.ArrayType(T.DoubleType())),
    T.StructField("error", T.StringType()),
    T.StructField("first_fit_as_of", T.DateType()),
    T.StructField("updates", T.IntegerType()),
    T.StructField("trained_through", T.DateType()),
    T.StructField("parameters", T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))),
])
PATH_COLUMNS = PATH_SCHEMA.fieldNames()

GROUP_COLUMNS = ["kind", "exchange", "series_id", "date", "bar_date", "isin", "close", "prev_close",
                 "label", "features", "complete"]


class RidgeModel:
    """Ridge regression with an unpenalised intercept (features and label centred)."""

    def __init__(self, alpha: float = 2.0):
        self.alpha = alpha

    def fit(self, X: np.ndarray, y: np.ndarray) -> "RidgeModel":
        mx, my = X.mean(axis=0), y.mean()
        Xc = X - mx
        a = Xc.T @ Xc + self.alpha * np.eye(X.shape[1])
        b = Xc.T @ (y - my)
        self.coef_ = np.linalg.solve(a, b) if self.alpha > 0 else np.linalg.lstsq(a, b, rcond=None)[0]
        self.intercept_ = my - mx @ self.coef_
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        return self.intercept_ + X @ self.coef_

    def linear(self) -> tuple[np.ndarray, float]:
        """Weights of all features and the intercept, for recursions that need no call per step."""
        return self.coef_, self.intercept_


def movement_step(moves: np.ndarray, step: int) -> np.ndarray:
    """Movement lags on forecast step ``step``: lag i is m(T - max(i - step, 0)) up to 5 days, then 0."""
    if step > HOLD_DAYS:
        return np.zeros(MOVEMENT_DEPTH)
    return moves[[max(i - step, 0) for i in range(MOVEMENT_DEPTH)]]


#: Which movement lag stands in each place on forecast steps 0 to HOLD_DAYS.
HELD_MOVES = np.maximum(np.arange(MOVEMENT_DEPTH) - np.arange(HOLD_DAYS + 1)[:, None], 0)


def linear_steps(weights: np.ndarray, intercept: float, lags: np.ndarray, macro: np.ndarray, moves: np.ndarray,
                 horizon: int) -> np.ndarray:
    """Recursive forecasts of a linear model: what does not depend on earlier steps is summed first."""
    n = len(lags)
    known = np.full(horizon + 1, intercept + macro @ weights[n:n + 2])
    held = moves[HELD_MOVES[:horizon + 1]] @ weights[n + 2:]
    known[:len(held)] += held
    oldest_first = weights[:n][::-1].copy()
    values = np.concatenate([lags[::-1], known])
    for s in range(horizon + 1):
        values[n + s] += values[s:n + s] @ oldest_first
    return values[n:]


def recurse(model, x_T: np.ndarray, horizon: int, n_lags: int, level: bool = False) -> np.ndarray:
    """Recursive one-day-ahead forecasts for steps 0..horizon.

    ``x_T`` is the feature vector of day T: ``n_lags`` lagged values, interest,
    inflation, then movement and its four lags. Each prediction is shifted
    into the lags of the next step; macro values stay at their T level. With
    ``level`` the lags are log levels, otherwise log returns. A model with
    ``linear()`` is followed by its weights alone.
    """
    lags = x_T[:n_lags].astype(float).copy()
    macro = x_T[n_lags:n_lags + 2].astype(float)
    moves = x_T[n_lags + 2:n_lags + 2 + MOVEMENT_DEPTH].astype(float)
    linear = model.linear() if hasattr(model, "linear") else None
    if linear is not None:
        out = linear_steps(*linear, lags, macro, moves, horizon)
    else:
        out = np.empty(horizon + 1)
        for s in range(horizon + 1):
            x = np.concatenate([lags, macro, movement_step(moves, s)])
            p = float(np.asarray(model.predict(x[None, :])).ravel()[0])
            out[s] = p
            lags = np.concatenate([[p], lags[:-1]])
    if level:
        # Predictions are log levels; the path is returned as daily log returns.
        prev = np.concatenate([[x_T[0]], out[:-1]])
        return out - prev
    return out


def _seed(kind: str, series_id: str) -> int:
    """A stable seed from the series key, so refits and reruns repeat exactly."""
    import zlib

    return zlib.crc32(f"{kind}|{series_id}".encode()) & 0x7FFFFFFF


def _make(estimator: Callable, seed: int):
    """Call the factory, passing the series seed when it takes an argument."""
    import inspect

    try:
        params = inspect.signature(estimator).parameters
    except (TypeError, ValueError):
        params = {}
    return estimator(seed) if len(params) >= 1 else estimator()


@dataclass(frozen=True)
class Forecaster:
    """How a model forecasts a series.

    ``estimator`` makes a fresh estimator, given the series' seed if it takes an
    argument. With ``level`` it learns log levels, else log returns. A
    ``continued`` model is fitted on the first as-of date that has training rows
    and later only updated (``partial_fit``) with the rows dated after those it
    has seen. A ``direct`` one has ``path(closes, regressors, future)``
    instead of the recursion.
    """

    estimator: Callable
    level: bool = False
    continued: bool = False
    direct: bool = False


def direct_inputs(window: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Regressors of a window's days and of the days after it, from the return features of the window.

    Movement before the window's first day counts as 0, as does movement that is missing.
    """
    regressors = window[:, RETURN_LAGS:].copy()
    moves = regressors[:, 2:]
    moves[np.arange(len(window))[:, None] < np.arange(MOVEMENT_DEPTH)] = 0.0
    regressors[:, 2:] = np.nan_to_num(moves)
    last = regressors[-1]
    future = [np.concatenate([last[:2], movement_step(last[2:], step)]) for step in range(1, horizon + 1)]
    return regressors, np.array(future)


def series_forecaster(as_of_dates: Sequence[dt.date], window_days: int, horizon: int, forecaster: Forecaster,
                      keep_models: bool = False):
    """Build the grouped function: one series' day rows -> one forecast path per as-of date.

    Whatever an estimator raises ends up in the ``error`` of that series and
    date; no other row is affected. The function also takes the series' saved
    model, which a continued forecaster goes on with. With ``keep_models`` the
    row of the last date carries the fitted model, if the run has changed it.
    """
    dates = np.array(sorted(as_of_dates), "datetime64[D]")
    n_lags = LEVEL_LAGS if forecaster.level else RETURN_LAGS

    def run(pdf: pd.DataFrame, saved: pd.DataFrame | None = None) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame([], columns=PATH_COLUMNS)
        pdf = pdf.sort_values("date")
        day = pdf["date"].to_numpy("datetime64[D]")
        bars = np.flatnonzero(pdf["bar_date"].to_numpy("datetime64[D]") == day)
        complete = pdf["complete"].fillna(False).to_numpy(bool)
        features = np.array([np.asarray(v, float) for v in pdf["features"]])
        label, closes, previous = (pdf[c].to_numpy(float) for c in ("label", "close", "prev_close"))
        key = tuple(pdf[c].iat[0] for c in ("kind", "exchange", "series_id"))
        fresh = lambda: _make(forecaster.estimator, _seed(str(key[0]), str(key[2])))
        model, first_fit, updates, through, changed = None, None, 0, None, False
        if saved is not None and len(saved):
            first_fit, updates, through = (saved[c].iat[0] for c in ("first_fit_as_of", "updates", "trained_through"))
            through = np.datetime64(through, "D")
            model = fresh().restore({k: np.asarray(v) for k, v in dict(saved["parameters"].iat[0]).items()})
        rows = []
        for date in dates:
            at = int(np.searchsorted(day, date))
            bar = int(np.searchsorted(day[bars], date - np.timedelta64(window_days, "D")))
            if at == len(day) or day[at] != date or bar == len(bars) or bars[bar] > at:
                continue
            first = bars[bar]
            begin = np.searchsorted(day, day[first] + np.timedelta64(LEVEL_LAGS, "D"))
            train = begin + np.flatnonzero(complete[begin:at])
            path, error = None, None
            try:
                with np.errstate(all="ignore"):
                    if forecaster.direct:
                        path = fresh().path(closes[first:at + 1], *direct_inputs(features[first:at + 1], horizon))
                    else:
                        if len(train) and (model is None or not forecaster.continued):
                            model = fresh().fit(features[train], label[train])
                            first_fit, through, changed = first_fit or date.item(), day[train[-1]], True
                        elif len(train) and day[train[-1]] > through:
                            new = train[day[train] > through]
                            model.partial_fit(features[new], label[new])
                            updates, through, changed = updates + 1, day[new[-1]], True
                        if not len(train):
                            error = "no training rows"
                        elif np.isfinite(features[at]).all():
                            path = recurse(model, features[at], horizon, n_lags, forecaster.level)
                        else:
                            error = "incomplete features on the as-of date"
                if path is not None and not np.isfinite(path).all():
                    path, error = None, "forecast is not finite"
            except Exception as failure:  # any estimator may be plugged in
                path, error = None, f"{type(failure).__name__}: {failure}"
            state = None
            if keep_models and changed and date == dates[-1]:
                state = {k: np.asarray(v, float).ravel() for k, v in model.arrays().items()}
            rows.append((*key, date.item(), day[first].item(), pdf["isin"].iat[first],
                         None if np.isnan(previous[at]) else previous[at], len(train), path, error,
                         first_fit, updates, None if through is None else through.item(), state))
        return pd.DataFrame(rows, columns=PATH_COLUMNS)

    return run


def forecast_paths(features: DataFrame, as_of_dates: Sequence[dt.date], window_days: int, horizon: int,
                   forecaster: Forecaster, key: Sequence[str] = SERIES_KEY, saved: DataFrame | None = None,
                   keep_models: bool = False) -> DataFrame:
    """Per series and as-of date, the forecast path (log returns for steps 0..horizon).

    ``features`` is a feature table (see :func:`tickcast.operators.features.feature_table`)
    covering ``[first as-of - window_days, last as-of]``. Without a path, ``error``
    says why. ``saved`` holds one earlier fitted model per series, which is sent
    to the series' task with its rows.

    Fitting takes far longer than moving a series' few rows, so the series are
    dealt over several times as many partitions as there are cores.
    """
    fn = series_forecaster(as_of_dates, window_days, horizon, forecaster, keep_models)
    rows = features.select(*GROUP_COLUMNS).repartition(4 * features.sparkSession.sparkContext.defaultParallelism, *key)
    if saved is None:
        return rows.groupBy(*key).applyInPandas(lambda series: fn(series), PATH_SCHEMA)
    models = saved.select(*key, "first_fit_as_of", "updates", "trained_through", "parameters")
    return rows.groupBy(*key).cogroup(models.groupBy(*key)).applyInPandas(fn, PATH_SCHEMA)


def with_steps(table: DataFrame, forecast: Callable[[DataFrame], DataFrame],
               before: Sequence[Callable[[DataFrame], DataFrame]] = (),
               after: Sequence[Callable[[DataFrame], DataFrame]] = ()) -> DataFrame:
    """Run table transforms around a forecast: ``before`` shape its input, ``after`` its output.

    Each step is a function from DataFrame to DataFrame (``DataFrame.transform``),
    so hooks stay declarative and Catalyst optimises them with the forecast.
    """
    for step in before:
        table = table.transform(step)
    out = forecast(table)
    for step in after:
        out = out.transform(step)
    return out
