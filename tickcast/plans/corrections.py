"""Find stored results that no longer fit the stored bars, and score again what late bars have changed."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.config import RunSettings
from tickcast.functions.dates import date_lit
from tickcast.operators.bars import PRICE_COLUMNS, clean_security_bars, first_per_key
from tickcast.operators.store import STORE_COLUMNS
from tickcast.plans import standard
from tickcast.plans.scoring import (RunInputs, active_universe, materialise, ridge_paths, save_scores, score_paths)
from tickcast.session import scratch_path
from tickcast.sources.schemas import FORECAST_SCORES, SCORE_ROWS
from tickcast.sources.tables import Tables


def outdated_scores(tables: Tables, store: DataFrame, settings: RunSettings) -> DataFrame:
    """``code`` and ``as_of`` of stored scores made before some of their bars arrived, with ``saved_at`` and ``late_bars``.

    Few bars arrive after a security's first save; only these meet its scoring days.
    """
    s = settings
    saved = store.filter((F.col("exchange") == s.exchange) & (F.col("index_name") == s.index_name) & (F.col("model") == s.model)) \
        .join(active_universe(tables.securities, s.exchange, s.code), "code", "left_semi") \
        .groupBy("code", "as_of").agg(F.max("updated_at").alias("saved_at"))
    bars = clean_security_bars(tables.security_prices.filter(F.col("exchange") == s.exchange)).select("code", "date", "ingested_at")
    late = bars.join(saved.groupBy("code").agg(F.min("saved_at").alias("first_save")), "code").filter("ingested_at > first_save")
    hits = saved.join(late.drop("first_save"), "code").filter(
        (F.col("ingested_at") > F.col("saved_at")) & F.col("date").between(F.date_sub("as_of", s.window_days), F.col("as_of")))
    return hits.groupBy("code", "as_of", "saved_at").agg(F.count("*").alias("late_bars"))


def rescore_late_data(spark: SparkSession, base_dir: str, settings: RunSettings | None = None,
                      store_path: str | None = None) -> DataFrame:
    """Score again, and save, the ridge scores that late bars have outdated.

    ``store_path`` is a forecast store partitioned by ``as_of``; without it the
    stored scores are copied to the shared folder first. All outdated days are
    scored in one run over the securities concerned.
    """
    s = settings or standard.settings()
    tables = Tables(spark, base_dir)
    if store_path is None:
        store_path = scratch_path(spark, "forecast_scores")
        tables.forecast_scores.write.partitionBy("as_of").parquet(store_path)
    store = spark.read.schema(FORECAST_SCORES).parquet(store_path).select(*STORE_COLUMNS)
    outdated = materialise(outdated_scores(tables, store, s))
    first, last = outdated.agg(F.min("as_of"), F.max("as_of")).first()
    days = replace(s, start=first or s.start, end=last or s.end)
    inputs = RunInputs(tables, days, universe=outdated.select("code").distinct())
    scores = materialise(score_paths(materialise(ridge_paths(inputs)), inputs, s.model).join(outdated, ["code", "as_of"]))
    save_scores(scores, store_path)
    return scores.select(*SCORE_ROWS.fieldNames(), "saved_at", "late_bars")


def stored_return_check(spark: SparkSession, base_dir: str, start=dt.date(2019, 1, 1), end=dt.date(2020, 12, 31)) -> DataFrame:
    """Per index and security: days that only the stored returns or only the bars have, and how far the shared ones differ."""
    t = Tables(spark, base_dir)
    key = ["kind", "exchange", "series_id", "date"]

    def sources(securities: DataFrame, indexes: DataFrame, *columns: str) -> DataFrame:
        parts = [df.select("row_id", F.lit(kind).alias("kind"), "exchange", F.col(name).alias("series_id"), "date", *columns)
                 for df, kind, name in ((securities, "security", "code"), (indexes, "index", "index_name"))]
        return parts[0].unionByName(parts[1])

    stored = sources(t.security_returns, t.index_returns, "daily_return").filter("daily_return is not null and not isnan(daily_return)")
    stored = first_per_key(stored, key).select(*key, F.col("daily_return").alias("stored"))
    bars = sources(t.security_prices, t.index_levels, *PRICE_COLUMNS)
    for price in PRICE_COLUMNS:
        bars = bars.filter((F.col(price) > 0) & (F.col(price) < float("inf")))
    closes = bars.groupBy(*key).agg(F.min_by("close", "row_id").alias("close"))
    before = F.lag("close").over(Window.partitionBy("kind", "exchange", "series_id").orderBy("date"))
    moved = closes.select(*key, (F.col("close") / before - 1).alias("moved")).filter("moved is not null")
    inside = F.col("date").between(date_lit(start), date_lit(end))
    both = stored.filter(inside).join(moved.filter(inside), key, "full").withColumn("difference", F.col("stored") - F.col("moved"))
    return both.groupBy("kind", "exchange", "series_id").agg(
        F.count("difference").alias("shared_days"), F.count_if(F.col("moved").isNull()).alias("only_stored"),
        F.count_if(F.col("stored").isNull()).alias("only_bars"), F.avg("difference").alias("mean_difference"),
        F.sqrt(F.avg(F.pow("difference", F.lit(2)))).alias("rms_difference"), F.max(F.abs("difference")).alias("largest_difference"))


# Expected-result SQL (DuckDB dialect).

STORED_RETURN_CHECK_SQL = """
WITH raw AS (
  SELECT 'security' AS kind, exchange, code AS series_id, date, row_id, daily_return AS x FROM security_returns
  UNION ALL SELECT 'index', exchange, index_name, date, row_id, daily_return FROM index_returns
), s AS (
  SELECT kind, exchange, series_id, date, arg_min(x, row_id) AS stored FROM raw WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL
), bars AS (
  SELECT 'security' AS kind, exchange, code AS series_id, date, row_id, open, high, low, close FROM security_prices
  UNION ALL SELECT 'index', exchange, index_name, date, row_id, open, high, low, close FROM index_levels
), c AS (
  SELECT kind, exchange, series_id, date, arg_min(close, row_id) AS close FROM bars
  WHERE least(open, high, low, close) > 0 AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) GROUP BY ALL
), m AS (
  SELECT kind, exchange, series_id, date, close / lag(close) OVER (PARTITION BY kind, exchange, series_id ORDER BY date) - 1 AS moved FROM c
)
SELECT kind, exchange, series_id, count(stored - moved) AS shared_days, count(*) FILTER (moved IS NULL) AS only_stored,
       count(*) FILTER (stored IS NULL) AS only_bars, avg(stored - moved) AS mean_difference,
       sqrt(avg(power(stored - moved, 2))) AS rms_difference, max(abs(stored - moved)) AS largest_difference
FROM s FULL JOIN (FROM m WHERE moved IS NOT NULL) m USING (kind, exchange, series_id, date)
WHERE date BETWEEN DATE '2019-01-01' AND DATE '2020-12-31' GROUP BY ALL
"""
