"""Scoring runs with any forecast model, by name or supplied by the user.

Every model is fitted for each series of its own, index and securities alike, and
scored like the ridge run. The models that a run names are in
:mod:`tickcast.models.named`; some go on from one scoring day to the next, and
their fitted form can be kept in a table that a later run starts from.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast.config import RunSettings
from tickcast.models.named import FORECASTERS
from tickcast.operators.features import regressor_table
from tickcast.operators.grouped import Forecaster
from tickcast.operators.timeseries import SERIES_KEY
from tickcast.plans import standard
from tickcast.plans.scoring import RunInputs, materialise, model_paths, save_scores, score_paths
from tickcast.session import scratch_path
from tickcast.sources.schemas import SCORE_ROWS
from tickcast.sources.tables import Tables, read_if_present

SCORE_COLUMNS = [f.name for f in SCORE_ROWS.fields]

#: A series' model as an earlier run left it, with the last day that the run scored.
SAVED_MODELS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("first_fit_as_of", T.DateType()),
    T.StructField("updates", T.IntegerType()),
    T.StructField("trained_through", T.DateType()),
    T.StructField("parameters", T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))),
    T.StructField("model", T.StringType()),
    T.StructField("as_of", T.DateType()),
])


def load_models(spark: SparkSession, path: str, settings: RunSettings) -> DataFrame | None:
    """Each series' latest model saved on or before the first day of the run; None if nothing was ever saved."""
    saved = read_if_present(spark, path, SAVED_MODELS)
    if saved is None:
        return None
    saved = saved.filter((F.col("model") == settings.model) & (F.col("exchange") == settings.exchange)
                         & (F.col("as_of") <= F.lit(settings.start)))
    latest = saved.groupBy(*SERIES_KEY).agg(F.max("as_of").alias("as_of"))
    return saved.join(latest, [*SERIES_KEY, "as_of"]).dropDuplicates(list(SERIES_KEY))


def save_models(paths: DataFrame, model: str, path: str) -> None:
    """Add the models that a run has fitted or updated to the table at ``path``; a repeated run adds nothing."""
    changed = paths.filter("parameters is not null").withColumn("model", F.lit(model)).select(*SAVED_MODELS.fieldNames())
    changed.write.mode("append").partitionBy("model", "as_of").parquet(path)


def scored_run(inputs: RunInputs, model: str, forecaster: Forecaster | None = None, models_path: str | None = None) -> DataFrame:
    """Scores of one model over the run's days, written to the shared folder.

    With ``models_path``, a model that goes on from day to day starts from what
    an earlier run saved there, and is saved again.
    """
    forecaster = forecaster or FORECASTERS[model]
    keep = models_path is not None and forecaster.continued
    spark = inputs.tables.spark
    saved = load_models(spark, models_path, replace(inputs.settings, model=model)) if keep else None
    paths = materialise(model_paths(inputs, forecaster, saved, keep))
    if keep:
        save_models(paths, model, models_path)
    return materialise(score_paths(paths.drop("parameters"), inputs, model))


def model_scores(tables: Tables, settings: RunSettings, models: Sequence[str] = (), store_path: str | None = None,
                 models_path: str | None = None) -> DataFrame:
    """Score a run with the model its settings name, or with several, and save the scores.

    Unknown names are refused before any table is read. The models share one
    feature table and do not affect each other.
    """
    runs = [replace(settings, model=name) for name in models or [settings.model]]
    inputs = RunInputs(tables, settings)
    if len(runs) > 1:
        inputs.write_features(*{"level" if FORECASTERS[run.model].level else "return" for run in runs})
    scores = reduce(DataFrame.unionByName, [scored_run(inputs, run.model, models_path=models_path) for run in runs])
    save_scores(scores, store_path or scratch_path(tables.spark, "forecast_scores"))
    return scores.select(*SCORE_COLUMNS)


def _one_day(model: str, as_of=None, horizons=standard.HORIZONS) -> RunSettings:
    d = as_of or standard.AS_OF
    return standard.settings(start=d, end=d, horizons=horizons, model=model)


def poly_ridge_forecast(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Cubic polynomial terms, standardised on the training rows, and ridge with penalty 1e-5."""
    return model_scores(Tables(spark, base_dir), _one_day("poly_ridge", as_of))


def decision_tree_forecast(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """A regression tree of depth 21."""
    return model_scores(Tables(spark, base_dir), _one_day("decision_tree", as_of))


def random_forest_forecast(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """A forest chosen over five folds among 18 sizes, depths and impurity thresholds."""
    return model_scores(Tables(spark, base_dir), _one_day("random_forest", as_of))


def extra_trees_forecast(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """200 extremely randomised trees of depth 21."""
    return model_scores(Tables(spark, base_dir), _one_day("extra_trees", as_of))


def adaboost_forecast(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The weighted median of up to 200 boosted trees."""
    return model_scores(Tables(spark, base_dir), _one_day("adaboost", as_of))


def gradient_boost_forecast(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """200 rounds of gradient boosting at rate 0.5."""
    return model_scores(Tables(spark, base_dir), _one_day("gradient_boost", as_of))


def regularised_boost_forecast(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """1,000 rounds of boosting at rate 0.001 with penalised leaves."""
    return model_scores(Tables(spark, base_dir), _one_day("regularised_boost", as_of))


def svr_forecast(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Support vector regression with kernel, degree, epsilon, cost and tolerance chosen over five folds."""
    return model_scores(Tables(spark, base_dir), _one_day("svr", as_of))


def voting_forecast(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The mean of ridge, forest, linear and boosted model, weighted 1:8:1:4 at every step."""
    return model_scores(Tables(spark, base_dir), _one_day("voting", as_of))


def stacking_forecast(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """A ridge over what a forest and a boosted model predict for rows they have not seen."""
    return model_scores(Tables(spark, base_dir), _one_day("stacking", as_of))


def mlp_forecast(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """A 22-128-64-1 network, trained for one epoch on log levels."""
    return model_scores(Tables(spark, base_dir), _one_day("mlp", as_of))


def arima_forecast(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """ARIMA on daily closes with seven regressors, forecasting all days at once."""
    return model_scores(Tables(spark, base_dir), _one_day("arima", as_of))


def walk_forward_model_scores(spark: SparkSession, base_dir: str, models: Sequence[str] = ("poly_ridge", "mlp", "arima"),
                              settings: RunSettings | None = None, store_path: str | None = None) -> DataFrame:
    """Backtest over a range of days with each of the named models, saved under their names."""
    return model_scores(Tables(spark, base_dir), settings or standard.settings(), models, store_path)


def continue_saved_models(spark: SparkSession, base_dir: str, model: str = "mlp", as_of=None,
                          models_path: str | None = None, store_path: str | None = None) -> DataFrame:
    """Score the day before ``as_of``, then, in a run that knows only the stored models, ``as_of`` itself.

    Returns the rows of the second run with the age of each security's model.
    """
    tables = Tables(spark, base_dir)
    last = as_of or standard.AS_OF
    models_path = models_path or scratch_path(spark, "models")
    store_path = store_path or scratch_path(spark, "forecast_scores")
    for day in (last - dt.timedelta(days=1), last):
        inputs = RunInputs(tables, _one_day(model, day))
        scores = scored_run(inputs, model, models_path=models_path)
        save_scores(scores, store_path)
    return scores.select(*SCORE_COLUMNS, "first_fit_as_of", "trained_through")


class DriftModel:
    """Example user estimator: predicts the mean training label, whatever the features."""

    def fit(self, X: np.ndarray, y: np.ndarray) -> "DriftModel":
        self.mean_ = float(np.mean(y))
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        return np.full(len(X), self.mean_)


def custom_estimator_forecast(spark: SparkSession, base_dir: str, estimator: Callable | None = None,
                              model: str = "custom", as_of=None) -> DataFrame:
    """Run a user-supplied estimator factory per series through the lags, recursion and scoring."""
    inputs = RunInputs(Tables(spark, base_dir), _one_day("ridge", as_of))
    return scored_run(inputs, model, Forecaster(estimator or DriftModel)).select(*SCORE_COLUMNS)


SERIES_FORECAST_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("forecast_value", T.DoubleType()),
    T.StructField("forecast_return", T.DoubleType()),
])


def drift_series(history: pd.DataFrame, horizons: list[int]) -> pd.DataFrame:
    """Example user function: extend the mean daily log return of the window from the last close."""
    past = history[history["close"].notna()]
    mu = past["log_return"].mean()
    last = past["close"].iloc[-1]
    return pd.DataFrame({"horizon": horizons, "value": [last * np.exp(mu * h) for h in horizons]})


def forecast_series(dense: DataFrame, regressors: DataFrame, as_of: dt.date, horizons,
                    fn: Callable[[pd.DataFrame, list[int]], pd.DataFrame]) -> DataFrame:
    """Apply ``fn(series_rows, horizons) -> rows of (horizon, value)`` to every series at once.

    ``series_rows`` holds one series' filled days through the as-of date
    (``close``, ``log_return``, ``movement``) and its regressors through the
    last horizon (``regressors``), one row per day, in date order.
    """
    hs = sorted(int(h) for h in horizons)
    key = ["kind", "exchange", "series_id"]
    rows = regressors.join(dense.select(*key, "date", "close", "log_return", "movement"), [*key, "date"], "left")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date").reset_index(drop=True)
        out = fn(pdf, hs)
        base = pdf.loc[pdf["close"].notna(), "close"].iloc[-1]
        return pd.DataFrame({
            "kind": pdf["kind"].iat[0], "exchange": pdf["exchange"].iat[0], "series_id": pdf["series_id"].iat[0],
            "as_of": as_of, "horizon": out["horizon"].astype("int32"),
            "target_date": [as_of + dt.timedelta(days=int(h)) for h in out["horizon"]],
            "forecast_value": out["value"].astype(float), "forecast_return": out["value"].astype(float) / base - 1,
        })

    return rows.groupBy(*key).applyInPandas(run, SERIES_FORECAST_SCHEMA)


def custom_series_forecast(spark: SparkSession, base_dir: str, fn: Callable | None = None, as_of=None,
                           horizons=(5, 10, 30)) -> DataFrame:
    """Forecast every series of the exchange with a user function of its history and regressors."""
    s = _one_day("ridge", as_of, horizons)
    inputs = RunInputs(Tables(spark, base_dir), s, all_codes=True)
    regs = regressor_table(inputs.dense, inputs.macro, s.start, s.max_horizon)
    return forecast_series(inputs.dense, regs, s.start, horizons, fn or drift_series)
