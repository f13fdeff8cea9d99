"""Series alignment: a long table of index and security bars, and calendar filling.

Indexes and securities share one long table keyed by ``(kind, exchange,
series_id)`` so every operator is written once. All order-dependent work is a
window partitioned by that key. After de-duplication a series has at most one
row per calendar day, so a partition holds one series' days, bounded by the
calendar span, whatever the data volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.dates import date_lit
from tickcast.operators.bars import clean_index_bars, clean_security_bars

SERIES_KEY = ("kind", "exchange", "series_id")


def series_window(key: Sequence[str] = SERIES_KEY) -> Window:
    return Window.partitionBy(*key).orderBy("date")


def security_series(prices: DataFrame, exchange: str, codes: DataFrame | None = None,
                    start=None, end=None) -> DataFrame:
    """Clean security bars of one exchange as a long series table.

    ``codes`` (a DataFrame with a ``code`` column) restricts the securities by a
    semi join; adaptive execution broadcasts it when its measured size allows.
    Date bounds are applied before de-duplication so they reach the scan.
    """
    df = prices.filter(F.col("exchange") == F.lit(exchange))
    if start is not None:
        df = df.filter(F.col("date") >= date_lit(start))
    if end is not None:
        df = df.filter(F.col("date") <= date_lit(end))
    if codes is not None:
        df = df.join(codes.select("code").distinct(), "code", "left_semi")
    bars = clean_security_bars(df.select("row_id", "exchange", "code", "isin", "date",
                                         "open", "high", "low", "close"))
    return bars.select(
        F.lit("security").alias("kind"), "exchange", F.col("code").alias("series_id"),
        "date", "row_id", "isin", "open", "high", "low", "close",
    )


def index_series(levels: DataFrame, exchange: str, index_name: str, start=None, end=None) -> DataFrame:
    df = levels.filter((F.col("exchange") == F.lit(exchange)) & (F.col("index_name") == F.lit(index_name)))
    if start is not None:
        df = df.filter(F.col("date") >= date_lit(start))
    if end is not None:
        df = df.filter(F.col("date") <= date_lit(end))
    bars = clean_index_bars(df)
    return bars.select(
        F.lit("index").alias("kind"), "exchange", F.col("index_name").alias("series_id"),
        "date", "row_id", F.lit(None).cast("string").alias("isin"), "open", "high", "low", "close",
    )


def fill_calendar(bars: DataFrame, end, key: Sequence[str] = SERIES_KEY,
                  carry: Sequence[str] = ("open", "close")) -> DataFrame:
    """Every day from a series' first bar through ``end``, carrying the latest bar.

    A backward as-of join done without a join: each bar is exploded over the
    days until the next bar (or ``end``), so the work is linear in output days.
    Adds ``bar_date`` (date of the carried bar), ``log_return`` and ``movement``.
    """
    w = Window.partitionBy(*key).orderBy("date")
    end_c = date_lit(end)
    nxt = F.lead("date").over(w)
    spans = bars.filter(F.col("date") <= end_c).select(
        *key, F.col("date").alias("bar_date"), *carry,
        F.coalesce(F.date_sub(nxt, 1), end_c).alias("_until"),
    )
    days = spans.select(
        *key, F.explode(F.sequence(F.col("bar_date"), F.greatest(F.col("_until"), F.col("bar_date")))).alias("date"),
        "bar_date", *carry,
    )
    lag_close = F.lag("close").over(w)
    return days.select(
        *key, "date", "bar_date", *carry,
        (F.log(F.col("close")) - F.log(lag_close)).alias("log_return"),
        (F.col("close") / F.col("open") - F.lit(1.0)).alias("movement"),
    )


def with_bar_markers(dense: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add ``bar_seq`` (bars up to the day), ``next_bar`` (first bar on or after it) and ``series_start``."""
    w = Window.partitionBy(*key).orderBy("date")
    ahead = w.rowsBetween(0, Window.unboundedFollowing)
    is_bar = F.col("date") == F.col("bar_date")
    return dense.select(
        "*",
        F.sum(is_bar.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("bar_seq"),
        F.first(F.when(is_bar, F.col("date")), ignorenulls=True).over(ahead).alias("next_bar"),
        F.min("date").over(Window.partitionBy(*key)).alias("series_start"),
    )


def window_extents(marked: DataFrame, run_start: dt.date, run_end: dt.date, window_days: int,
                   key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per series and as-of date T in the run: the first and last bar in ``[T - window_days, T]``.

    ``marked`` is a calendar-filled table from :func:`with_bar_markers` covering
    ``[run_start - window_days, run_end]``. Pairs of series and as-of date are
    made by exploding each series over the run's dates (no join of two large
    sides); each pair then looks up the filled rows of its window start and its
    as-of date by equi join. Series without a bar in a window give no row.
    """
    starts = marked.groupBy(*key).agg(F.min("series_start").alias("series_start"))
    pairs = starts.select(
        *key, "series_start",
        F.explode(F.sequence(date_lit(run_start), date_lit(run_end))).alias("as_of"),
    ).filter(F.col("series_start") <= F.col("as_of"))
    pairs = pairs.withColumn(
        "_lookup", F.greatest(F.date_sub(F.col("as_of"), window_days), F.col("series_start")))
    at_start = marked.select(*key, F.col("date").alias("_lookup"),
                             F.col("next_bar").alias("first_bar"),
                             F.col("bar_seq").alias("_seq_first"),
                             (F.col("date") == F.col("bar_date")).alias("_first_is_bar"))
    at_end = marked.select(*key, F.col("date").alias("as_of"),
                           F.col("bar_date").alias("last_bar"), F.col("bar_seq").alias("_seq_last"))
    out = (pairs.join(at_start, [*key, "_lookup"]).join(at_end, [*key, "as_of"])
           .filter(F.col("first_bar").isNotNull() & (F.col("first_bar") <= F.col("as_of"))))
    # bar_seq at the lookup day counts the first bar only when that day is itself a bar.
    bars = F.col("_seq_last") - F.col("_seq_first") + F.col("_first_is_bar").cast("long")
    return out.select(*key, "as_of", "first_bar", "last_bar", bars.cast("long").alias("bars"))
