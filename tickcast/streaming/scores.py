"""Streaming realised scores and daily model scores, recomputed only where new bars matter.

Both are hooks run after each micro-batch of the clean-bar stream. A changed
bar of security ``c`` dated ``d`` can only change that security's rows:

* realised scores whose as-of date ``T`` or target ``T + h`` reads ``v`` at or
  after ``d``, and
* model scores of as-of dates whose training window holds ``d``
  (``d <= T <= d + window``).

The hook recomputes those securities over the affected dates with the batch
jobs and upserts the rows by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.config import RunSettings
from tickcast.functions.dates import date_lit
from tickcast.operators.bars import clean_index_bars
from tickcast.operators.realised import realised_scores
from tickcast.plans.scoring import active_universe, ridge_scores
from tickcast.sources.tables import Tables
from tickcast.streaming.bars import PARTITION, StreamPaths, read_clean_bars, with_month
from tickcast.streaming.tables import upsert_keyed

REALISED_KEY = ["code", "as_of", "period"]
SCORE_KEY = ["code", "as_of", "horizon"]


def realised_hook(paths: StreamPaths, index_levels: DataFrame, exchange: str, index_name: str,
                  start: dt.date, end: dt.date, horizons=(5, 10, 30)):
    """Recompute the realised rows of every security with a changed bar; upsert by code, date, period."""
    table = paths.table("realised_scores")
    idx = clean_index_bars(index_levels.filter(
        (F.col("exchange") == exchange) & (F.col("index_name") == index_name)))

    def hook(changed: DataFrame, epoch_id: int, spark: SparkSession) -> None:
        codes = changed.filter(F.col("exchange") == exchange).select("exchange", "code").distinct()
        bars = read_clean_bars(spark, paths, require_order=False)
        bars = bars.join(codes, ["exchange", "code"], "left_semi")
        rows = with_month(realised_scores(bars, idx, start, end, horizons, index_name), "as_of")
        upsert_keyed(spark, rows, table, REALISED_KEY, PARTITION)

    return hook


def daily_scores_hook(paths: StreamPaths, tables: Tables, settings: RunSettings):
    """Rescore, for each security with a changed bar, the as-of dates whose window holds the bar."""
    table = paths.table("daily_scores")

    def hook(changed: DataFrame, epoch_id: int, spark: SparkSession) -> None:
        s = settings
        touched = changed.filter((F.col("exchange") == s.exchange) & (F.col("date") <= date_lit(s.end))) \
            .filter(F.col("date") >= date_lit(s.window_start))
        span = touched.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        if span is None or span.lo is None:
            return
        first = max(span.lo, s.start)
        last = min(span.hi + dt.timedelta(days=s.window_days), s.end)
        if first > last:
            return
        universe = active_universe(tables.securities, s.exchange, s.code) \
            .join(touched.select("code").distinct(), "code", "left_semi")
        part = RunSettings(start=first, end=last, horizons=s.horizons, exchange=s.exchange,
                           index_name=s.index_name, months=s.months, model=s.model, code=s.code,
                           institution=s.institution, interest_type=s.interest_type,
                           inflation_type=s.inflation_type, inflation_fill=s.inflation_fill)
        rows = ridge_scores(tables, part, universe=universe,
                            prices=read_clean_bars(spark, paths, require_order=False))
        upsert_keyed(spark, rows, table, SCORE_KEY, "as_of")

    return hook


def initial_scores(spark: SparkSession, paths: StreamPaths, tables: Tables, settings: RunSettings) -> None:
    """Score the whole run once from the current clean table (every code, failures included)."""
    prices = read_clean_bars(spark, paths, require_order=False)
    if prices is None:
        prices = spark.createDataFrame([], tables.security_prices.schema)
    upsert_keyed(spark, ridge_scores(tables, settings, prices=prices), paths.table("daily_scores"), SCORE_KEY, "as_of")


def combine_hooks(*hooks):
    def run(changed: DataFrame, epoch_id: int, spark: SparkSession) -> None:
        for h in hooks:
            h(changed, epoch_id, spark)

    return run
