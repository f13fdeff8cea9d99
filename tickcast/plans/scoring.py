"""Index-relative scoring runs: one as-of date or a walk-forward range, in one plan.

For each as-of date T a model is fitted per series (the index and each
security of the universe) on the window ``[T - 31*months, T]``, forecasts the
daily log returns for steps ``0..H`` recursively, and each security's forecast
return over ``h`` days is compared with the index's::

    return(h) = value(h) / value(0) - 1      (value(0) is the predicted level at T)
    score(h)  = 100 * (security_return(h) - index_return(h))

The as-of date is a grouping column, not a driver loop: a 30-day backtest is
one Spark job whose feature work is shared by all its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.config import RunSettings
from tickcast.functions.dates import date_lit, period_label
from tickcast.operators.features import feature_table
from tickcast.operators.macro import macro_daily
from tickcast.operators.grouped import Forecaster, RidgeModel, forecast_paths
from tickcast.operators.timeseries import (SERIES_KEY, fill_calendar, index_series,
                                           security_series, window_extents, with_bar_markers)
from tickcast.operators.store import scores_to_store_rows
from tickcast.sources.schemas import SCORE_ROWS
from tickcast.sources.tables import Tables

RIDGE_ALPHA = 2.0  # penalty of the daily ridge model


def active_universe(securities: DataFrame, exchange: str, code: str | None = None) -> DataFrame:
    """Distinct codes of listing records of ``exchange`` whose status is exactly ``Active``."""
    df = securities.filter((F.col("exchange") == F.lit(exchange)) & (F.col("status") == F.lit("Active")))
    if code is not None:
        df = df.filter(F.col("code") == F.lit(code))
    return df.select("code").distinct()


class RunInputs:
    """The shared, lazily built inputs of a run: filled series, features and windows.

    ``universe`` (a DataFrame of codes) overrides the active listings;
    ``prices`` overrides the stored bars (for example a clean bar table kept
    current by a stream).
    """

    def __init__(self, tables: Tables, settings: RunSettings, universe: DataFrame | None = None,
                 all_codes: bool = False, prices: DataFrame | None = None):
        self.settings = s = settings
        self.tables = tables
        self.written: dict[str, DataFrame] = {}
        self.universe = None if all_codes else (
            universe if universe is not None else active_universe(tables.securities, s.exchange, s.code))
        lo, hi = s.window_start, s.end
        bars_in = prices if prices is not None else tables.security_prices
        sec = security_series(bars_in, s.exchange, self.universe, lo, hi)
        idx = index_series(tables.index_levels, s.exchange, s.index_name, lo, hi)
        self.bars = idx.unionByName(sec)
        self.dense = fill_calendar(self.bars, hi, carry=("open", "close", "isin"))
        self.macro = macro_daily(tables.interest_rates, tables.inflation_rates, s.institution,
                                 s.interest_type, s.inflation_type, lo, hi, s.inflation_fill)

    def extents(self) -> DataFrame:
        s = self.settings
        return window_extents(with_bar_markers(self.dense), s.start, s.end, s.window_days)

    def features(self, model: str = "return") -> DataFrame:
        return self.written[model] if model in self.written else feature_table(self.dense, self.macro, model)

    def write_features(self, *models: str) -> None:
        """Write feature tables to the shared folder, for runs that read them several times."""
        self.written = {model: materialise(self.features(model)) for model in models}


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used after model fitting: the per-series results are small, are read by
    several later branches, and should not be recomputed (or lost with an
    executor) once fitted.
    """
    from tickcast.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _sum_slice(arr: str, start: int, length: int):
    return F.aggregate(F.slice(F.col(arr), start, length), F.lit(0.0), lambda a, b: a + b)


def model_paths(inputs: RunInputs, forecaster: Forecaster, saved: DataFrame | None = None,
                keep_models: bool = False) -> DataFrame:
    """Per series and as-of date: the predicted log-return path (steps 0..H), or null and the error."""
    s = inputs.settings
    feats = inputs.features("level" if forecaster.level else "return")
    return forecast_paths(feats, days_of(s), s.window_days, s.max_horizon, forecaster, saved=saved, keep_models=keep_models)


def ridge_paths(inputs: RunInputs, alpha: float = RIDGE_ALPHA) -> DataFrame:
    return model_paths(inputs, Forecaster(lambda: RidgeModel(alpha)))


def _returns(path_col: str, horizons) -> list:
    """``return(h) = exp(sum of predicted r(T+1..T+h)) - 1`` per horizon, as columns ``ret_h``."""
    return [(F.exp(_sum_slice(path_col, 2, h)) - F.lit(1.0)).alias(f"ret_{h}") for h in horizons]


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def score_paths(paths: DataFrame, inputs: RunInputs, model: str) -> DataFrame:
    """Turn per-series forecast paths into the scored rows of every universe code and as-of date.

    Failed rows say why in ``error``; ``first_fit_as_of`` and ``trained_through`` tell how old the model is.
    """
    s = inputs.settings
    hs = list(s.horizons)
    with_ret = paths.select("*", *_returns("path", hs))
    ok = F.lit(True)
    for h in hs:
        ok = ok & _finite(F.col(f"ret_{h}"))
    with_ret = with_ret.withColumn("_ok", F.col("path").isNotNull() & ok)

    index = with_ret.filter((F.col("kind") == "index") & F.col("_ok")).select(
        "as_of", F.array(*[F.col(f"ret_{h}") for h in hs]).alias("_idx"))
    sec = with_ret.filter(F.col("kind") == "security").select(
        F.col("series_id").alias("code"), "as_of", "isin", "_ok", "error", "first_fit_as_of", "trained_through",
        F.array(*[F.col(f"ret_{h}") for h in hs]).alias("_sec"))

    days = F.sequence(date_lit(s.start), date_lit(s.end))
    grid = inputs.universe.select("code", F.explode(days).alias("as_of"))
    # One index row per as-of date: a bounded, small side.
    rows = grid.join(sec, ["code", "as_of"], "left").join(F.broadcast(index), "as_of", "inner")
    rows = rows.select("*", F.posexplode(F.array(*[F.lit(h) for h in hs])).alias("_pos", "horizon"))
    good = F.coalesce(F.col("_ok"), F.lit(False))
    idx_ret = F.col("_idx")[F.col("_pos")]
    sec_ret = F.col("_sec")[F.col("_pos")]
    return rows.select(
        F.lit(s.exchange).alias("exchange"),
        F.lit(s.index_name).alias("index_name"),
        "code", "isin", "as_of",
        F.lit(model).alias("model"),
        F.col("horizon").cast("int").alias("horizon"),
        period_label(F.col("horizon")).alias("period"),
        F.date_add("as_of", F.col("horizon").cast("int")).alias("target_date"),
        F.when(good, idx_ret).alias("index_return"),
        F.when(good, sec_ret).alias("security_return"),
        F.when(good, (sec_ret - idx_ret) * 100).alias("score"),
        F.when(good, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        F.when(~good, F.coalesce("error", F.lit("no bars in the window"))).alias("error"),
        "first_fit_as_of", "trained_through",
    )


def ridge_scores(tables: Tables, settings: RunSettings, alpha: float = RIDGE_ALPHA,
                 universe: DataFrame | None = None, prices: DataFrame | None = None) -> DataFrame:
    """Scored rows of every active security, as-of date and horizon of the run, with the ridge model."""
    inputs = RunInputs(tables, settings, universe=universe, prices=prices)
    out = score_paths(materialise(ridge_paths(inputs, alpha)), inputs, "ridge")
    return out.select(*[f.name for f in SCORE_ROWS.fields])


def ridge_return_path(tables: Tables, settings: RunSettings, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Predicted daily log returns and price levels for steps 0..H of every series (one as-of date).

    ``value(s) = v(T-1) * exp(sum of predictions for steps 0..s)``. Series
    without a training row, or with a non-finite path, have no rows.
    """
    inputs = RunInputs(tables, settings, all_codes=True)
    paths = materialise(ridge_paths(inputs, alpha)).filter(F.col("path").isNotNull())
    steps = paths.select(*SERIES_KEY, "as_of", "prev_close", "path",
                         F.posexplode("path").alias("step", "predicted_log_return"))
    value = F.col("prev_close") * F.exp(
        F.aggregate(F.slice("path", 1, F.col("step") + 1), F.lit(0.0), lambda a, b: a + b))
    return steps.select(
        "kind", "series_id", "as_of", F.col("step").cast("int").alias("step"),
        F.date_add("as_of", F.col("step").cast("int")).alias("date"),
        "predicted_log_return", value.alias("value"),
    )


def days_of(settings: RunSettings) -> list[dt.date]:
    n = (settings.end - settings.start).days
    return [settings.start + dt.timedelta(days=i) for i in range(n + 1)]


def save_scores(scores: DataFrame, store_path: str) -> None:
    """Merge scored rows into the forecast store, and add the failed ones with their errors to a table beside it."""
    from tickcast.plans.store import upsert_scores

    upsert_scores(scores.sparkSession, scores_to_store_rows(scores, F.current_timestamp()), store_path)
    failed = scores.filter("status = 'failed'").select(
        "exchange", "index_name", "code", "as_of", "model", "error", F.current_timestamp().alias("failed_at")).distinct()
    failed.write.mode("append").parquet(f"{store_path}_failures")


def saved_ridge_scores(tables: Tables, settings: RunSettings, store_path: str | None = None) -> DataFrame:
    """Score a run with the ridge model and save the scores, by default to a new store in the shared folder."""
    from tickcast.session import scratch_path

    inputs = RunInputs(tables, settings)
    scores = materialise(score_paths(materialise(ridge_paths(inputs)), inputs, "ridge"))
    save_scores(scores, store_path or scratch_path(tables.spark, "forecast_scores"))
    return scores.select(*[f.name for f in SCORE_ROWS.fields])


def daily_ridge_scores(spark, base_dir: str, as_of=None, settings: RunSettings | None = None,
                       store_path: str | None = None) -> DataFrame:
    """Ridge scores of every active security of the exchange against its index on one as-of date, saved to a store."""
    from tickcast.plans import standard

    d = as_of or standard.AS_OF
    return saved_ridge_scores(Tables(spark, base_dir), settings or standard.settings(start=d, end=d), store_path)


def walk_forward_ridge_scores(spark, base_dir: str, settings: RunSettings | None = None,
                              store_path: str | None = None) -> DataFrame:
    """Ridge scores for every calendar day of a range, each day on its own trailing window, saved to a store."""
    from tickcast.plans import standard

    return saved_ridge_scores(Tables(spark, base_dir), settings or standard.settings(), store_path)


def ridge_return_path_job(spark, base_dir: str, as_of=None, horizon: int = 30) -> DataFrame:
    """Predicted log-return path and price levels of the index and every exchange code on one date."""
    from tickcast.plans import standard

    d = as_of or standard.AS_OF
    return ridge_return_path(Tables(spark, base_dir), standard.settings(start=d, end=d, horizons=[horizon]))
