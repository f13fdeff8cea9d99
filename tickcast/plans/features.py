"""Feature tables of one as-of date: filled series, regressors, design matrices and windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.operators.features import (N_RETURN_FEATURES, movement_lags as movement_lag_table,
                                         regressor_table as regressor_rows, standardise, training_rows)
from tickcast.operators.timeseries import SERIES_KEY, fill_calendar, security_series, window_extents, \
    with_bar_markers
from tickcast.plans import standard
from tickcast.plans.scoring import RunInputs
from tickcast.sources.tables import Tables

OUT_KEY = ("kind", "series_id")


def _inputs(spark: SparkSession, base_dir: str, as_of=standard.AS_OF, months: int = standard.MONTHS,
            horizon: int = 30) -> RunInputs:
    s = standard.settings(start=as_of, end=as_of, horizons=[horizon], months=months)
    return RunInputs(Tables(spark, base_dir), s, all_codes=True)


def calendar_filled_series(spark: SparkSession, base_dir: str, as_of=standard.AS_OF,
                           months: int = standard.MONTHS) -> DataFrame:
    """Index and securities filled daily from their first bar in the window through the as-of date."""
    inputs = _inputs(spark, base_dir, as_of, months)
    return inputs.dense.select(*OUT_KEY, "date", "bar_date", "open", "close", "log_return", "movement")


def movement_lags(spark: SparkSession, base_dir: str, as_of=standard.AS_OF, months: int = standard.MONTHS,
                  horizon: int = 30) -> DataFrame:
    """Movement and four lags per series and day through T + horizon, held 5 days then 0."""
    inputs = _inputs(spark, base_dir, as_of, months, horizon)
    return movement_lag_table(inputs.dense, as_of, horizon).select(
        *OUT_KEY, "date", *[f"lag_{i}" for i in range(5)])


def regressor_table(spark: SparkSession, base_dir: str, as_of=standard.AS_OF, months: int = standard.MONTHS,
                    horizon: int = 30) -> DataFrame:
    """The seven regressors per series and day through T + horizon, as an array."""
    inputs = _inputs(spark, base_dir, as_of, months, horizon)
    return regressor_rows(inputs.dense, inputs.macro, as_of, horizon).select(*OUT_KEY, "date", "regressors")


def return_design_matrix(spark: SparkSession, base_dir: str, as_of=standard.AS_OF,
                         months: int = standard.MONTHS) -> DataFrame:
    """Training rows of the log-return model (label and 21 features), days F+15 .. T-1."""
    inputs = _inputs(spark, base_dir, as_of, months)
    return training_rows(inputs.features("return"), as_of).select(*OUT_KEY, "date", "label", "features")


def level_design_matrix(spark: SparkSession, base_dir: str, as_of=standard.AS_OF,
                        months: int = standard.MONTHS) -> DataFrame:
    """Training rows of the log-level model (label and 22 features), days F+15 .. T-1."""
    inputs = _inputs(spark, base_dir, as_of, months)
    return training_rows(inputs.features("level"), as_of).select(*OUT_KEY, "date", "label", "features")


def standardised_features(spark: SparkSession, base_dir: str, as_of=standard.AS_OF,
                          months: int = standard.MONTHS) -> DataFrame:
    """Z-scores of the 21 return features per series, from the training rows' mean and deviation."""
    inputs = _inputs(spark, base_dir, as_of, months)
    train = training_rows(inputs.features("return"), as_of)
    return standardise(train, SERIES_KEY, N_RETURN_FEATURES).select(*OUT_KEY, "date", "z")


def rolling_training_windows(spark: SparkSession, base_dir: str, exchange: str = standard.EXCHANGE,
                             start=standard.RUN_START, end=standard.RUN_END,
                             months: int = standard.MONTHS) -> DataFrame:
    """Per security and as-of date of a backtest: its window's bars and training-row count."""
    days = 31 * months
    prices = Tables(spark, base_dir).security_prices
    bars = security_series(prices, exchange, None, start - dt.timedelta(days=days), end)
    dense = with_bar_markers(fill_calendar(bars, end))
    ext = window_extents(dense, start, end, days)
    filled = (F.datediff("as_of", "first_bar") + 1).cast("int")
    return ext.select(
        F.col("series_id").alias("code"), "as_of", "first_bar", "last_bar", "bars",
        filled.alias("filled_days"), F.greatest(filled - 16, F.lit(0)).cast("int").alias("training_rows"))


def pending_rows(training: DataFrame, state: DataFrame) -> DataFrame:
    """Training rows newer than the date each series was last trained through.

    ``state`` has one row per series (``kind``, ``exchange``, ``series_id``,
    ``trained_through``); it is joined on the series key.
    """
    return training.join(state.select(*SERIES_KEY, "trained_through"), list(SERIES_KEY)) \
        .filter(F.col("date") > F.col("trained_through"))


def training_rows_at(spark: SparkSession, base_dir: str, as_of=standard.AS_OF,
                     months: int = standard.MONTHS) -> DataFrame:
    """Complete training rows of every series (index and exchange codes) for one as-of date."""
    inputs = _inputs(spark, base_dir, as_of, months)
    return training_rows(inputs.features("return"), as_of)


def series_of(training: DataFrame) -> DataFrame:
    return training.select(*SERIES_KEY).distinct()


def fold_index(n_folds: int = 5):
    """Contiguous fold of each row in date order; the first ``n mod k`` folds hold one row more."""
    w = Window.partitionBy(*SERIES_KEY).orderBy("date")
    i = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(*SERIES_KEY))
    q = F.floor(n / n_folds)
    r = n - q * n_folds
    big = r * (q + 1)
    return F.when(i < big, F.floor(i / (q + 1))).otherwise(r + F.floor((i - big) / q)).cast("int"), n


def ridge_alpha_grid_search(spark: SparkSession, base_dir: str, as_of=standard.AS_OF,
                            months: int = standard.MONTHS, penalties=(0.001, 0.01, 0.1),
                            n_folds: int = 5) -> DataFrame:
    """Mean validation MSE of each ridge penalty per series by contiguous k-fold cross-validation."""
    from tickcast.operators.ridge import cv_errors_udf, product_columns, _pairs

    train = training_rows_at(spark, base_dir, as_of, months)
    fold, n = fold_index(n_folds)
    with_fold = train.select("*", fold.alias("fold"), n.alias("n_rows")).filter(F.col("n_rows") >= n_folds)
    prods = with_fold.select(*SERIES_KEY, "fold", *product_columns(N_RETURN_FEATURES))
    names = [f"_s{k}" for k in range(len(_pairs(N_RETURN_FEATURES + 2)))]
    per_fold = prods.groupBy(*SERIES_KEY, "fold").agg(*[F.sum(c).alias(c) for c in names])
    per_series = per_fold.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(F.struct("fold", F.array(*names).alias("sums")))).alias("folds"))
    udf = cv_errors_udf(list(penalties), N_RETURN_FEATURES)
    scored = per_series.select(*SERIES_KEY, F.posexplode(udf(F.col("folds"))).alias("_p", "mean_mse"))
    pen = F.array(*[F.lit(float(a)) for a in penalties])
    scored = scored.select(*OUT_KEY, pen[F.col("_p")].alias("penalty"), "mean_mse")
    w = Window.partitionBy(*OUT_KEY).orderBy("mean_mse", "penalty")
    return scored.select(*OUT_KEY, "penalty", "mean_mse", (F.row_number().over(w) == 1).alias("chosen"))




# Expected-result SQL (DuckDB dialect) stating what the window job returns.

ROLLING_TRAINING_WINDOWS_SQL = """
WITH bars AS (
  SELECT DISTINCT code, date FROM security_prices
  WHERE exchange = 'ZQX' AND open > 0 AND high > 0 AND low > 0 AND close > 0
), d AS (SELECT unnest(generate_series(DATE '2020-06-01', DATE '2020-06-30', INTERVAL 1 DAY))::DATE AS as_of),
w AS (
  SELECT b.code, d.as_of, min(b.date) AS first_bar, max(b.date) AS last_bar, count(*) AS bars
  FROM bars b JOIN d ON b.date BETWEEN d.as_of - 372 AND d.as_of GROUP BY ALL
)
SELECT code, as_of, first_bar, last_bar, bars, (as_of - first_bar + 1)::INTEGER AS filled_days,
       greatest(as_of - first_bar + 1 - 16, 0)::INTEGER AS training_rows
FROM w
"""
