"""Lag features, regressors and design matrices over calendar-filled series.

Return model (21 features, label ``r(t)``)::

    r(t-1) .. r(t-14), interest(t), inflation(t), m(t), m(t-1) .. m(t-4)

Level model (22 features, label ``ln v(t)``)::

    ln v(t-1) .. ln v(t-15), interest(t), inflation(t), m(t), m(t-1) .. m(t-4)

``r`` is the daily log return and ``m`` the candle movement of the filled
series. For a day ``t`` at least 15 days after a series' first filled day
``F``, every value above depends only on days in ``[F, t]``; this is what
lets one feature table serve every as-of date of a backtest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.dates import date_lit
from tickcast.operators.timeseries import SERIES_KEY

RETURN_LAGS = 14
LEVEL_LAGS = 15
MOVEMENT_DEPTH = 5  # movement and its four lags
HOLD_DAYS = 5       # movement lags are carried this many days past the as-of date
N_RETURN_FEATURES = RETURN_LAGS + 2 + MOVEMENT_DEPTH
N_LEVEL_FEATURES = LEVEL_LAGS + 2 + MOVEMENT_DEPTH


def _all_not_null(cols: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return cond


def with_macro(dense: DataFrame, macro: DataFrame) -> DataFrame:
    """Attach ``interest`` and ``inflation`` by date.

    ``macro`` has one row per calendar day of a run (a bounded, known size),
    so it is broadcast and the large side is not shuffled.
    """
    return dense.join(F.broadcast(macro.select("date", "interest", "inflation")), "date", "left")


def feature_table(dense: DataFrame, macro: DataFrame, model: str = "return",
                  key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Label and feature array for every filled day (``complete`` marks rows with no null).

    Also carries ``prev_close`` (v(t-1)), needed to rebuild price levels.
    """
    w = Window.partitionBy(*key).orderBy("date")
    df = with_macro(dense, macro)
    moves = [F.col("movement")] + [F.lag("movement", i).over(w) for i in range(1, MOVEMENT_DEPTH)]
    if model == "return":
        label = F.col("log_return")
        lags = [F.lag("log_return", k).over(w) for k in range(1, RETURN_LAGS + 1)]
    elif model == "level":
        label = F.log("close")
        lags = [F.lag(F.log("close"), k).over(w) for k in range(1, LEVEL_LAGS + 1)]
    else:
        raise ValueError("model is 'return' or 'level'")
    feats = lags + [F.col("interest"), F.col("inflation")] + moves
    passthrough = [c for c in ("isin",) if c in dense.columns]
    out = df.select(
        *key, "date", "bar_date", "close", *passthrough,
        F.lag("close", 1).over(w).alias("prev_close"),
        label.alias("label"),
        F.array(*feats).alias("features"),
        _all_not_null([label] + feats).alias("complete"),
    )
    return out


def training_rows(features: DataFrame, as_of) -> DataFrame:
    """Complete rows dated before the as-of date (for one as-of date and one window)."""
    return features.filter(F.col("complete") & (F.col("date") < date_lit(as_of)))


def movement_lags(dense: DataFrame, as_of, horizon: int, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Movement and its four lags from each series' first day through ``as_of + horizon``.

    Lag ``i`` on day ``t`` is ``m(min(t - i, T))`` when ``t - i`` is not before
    the series' first day and ``t <= T + 5``; otherwise 0.
    """
    T = date_lit(as_of)
    w = Window.partitionBy(*key).orderBy("date")
    hist = dense.filter(F.col("date") <= T).select(*key, "date", "movement")
    future = hist.groupBy(*key).agg(F.max("date").alias("_last")).select(
        *key, F.explode(F.sequence(F.date_add(T, 1), F.date_add(T, horizon))).alias("date"),
        F.lit(None).cast("double").alias("movement"),
    ) if horizon > 0 else None
    rows = hist if future is None else hist.unionByName(future)
    held = F.last("movement", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.select(*key, "date", held.alias("_m"))
    live = F.col("date") <= F.date_add(T, HOLD_DAYS)
    lag_cols = []
    for i in range(MOVEMENT_DEPTH):
        v = F.col("_m") if i == 0 else F.lag("_m", i).over(w)
        lag_cols.append(F.when(live, F.coalesce(v, F.lit(0.0))).otherwise(F.lit(0.0)).alias(f"lag_{i}"))
    return rows.select(*key, "date", *lag_cols)


def regressor_table(dense: DataFrame, macro_daily: DataFrame, as_of, horizon: int,
                    key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """The seven regressors per series and day through ``as_of + horizon``.

    Macro values after the as-of date are held at their as-of value.
    """
    lags = movement_lags(dense, as_of, horizon, key)
    T = date_lit(as_of)
    macro = macro_daily.select(F.col("date").alias("_e"), "interest", "inflation")
    out = lags.withColumn("_e", F.least(F.col("date"), T)).join(F.broadcast(macro), "_e", "left")
    return out.select(
        *key, "date",
        F.array("interest", "inflation", *[f"lag_{i}" for i in range(MOVEMENT_DEPTH)]).alias("regressors"),
    )


def standardise(train: DataFrame, key: Sequence[str] = SERIES_KEY, n_features: int = N_RETURN_FEATURES,
                column: str = "features") -> DataFrame:
    """Z-scores of a feature array with per-series training mean and population deviation.

    A feature with zero deviation is divided by 1. Means and deviations come
    from one grouped aggregation (partial aggregation before the shuffle) and
    are joined back on the series key.
    """
    stats = train.groupBy(*key).agg(
        *[F.avg(F.col(column)[j]).alias(f"_mu{j}") for j in range(n_features)],
        *[F.stddev_pop(F.col(column)[j]).alias(f"_sd{j}") for j in range(n_features)],
    )
    joined = train.join(stats, list(key))
    z = [
        (F.col(column)[j] - F.col(f"_mu{j}"))
        / F.when(F.col(f"_sd{j}") == 0, F.lit(1.0)).otherwise(F.col(f"_sd{j}"))
        for j in range(n_features)
    ]
    return joined.select(*key, "date", F.array(*z).alias("z"))
