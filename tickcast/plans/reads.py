"""Filtered reads of the stored tables, as a scoring run and the evaluation read them.

Every filter is a column predicate on a lazily read table, so Catalyst pushes
equality and range predicates into the Parquet scan and prunes columns.
Universes of listed codes are applied as semi joins; adaptive execution broadcasts
them when their measured size allows, and shuffles them otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.config import RunSettings
from tickcast.functions.dates import date_lit
from tickcast.operators.bars import first_per_key
from tickcast.operators.macro import INFLATION_DATE_FORMAT, INTEREST_DATE_FORMAT, parsed_rates
from tickcast.plans import standard
from tickcast.plans.scoring import active_universe
from tickcast.sources.tables import Tables


def active_listings(securities: DataFrame, exchange: str, code: str | None = None) -> DataFrame:
    """Listing records of ``exchange`` whose status is exactly ``Active`` (case and spaces matter)."""
    df = securities.filter((F.col("exchange") == F.lit(exchange)) & (F.col("status") == F.lit("Active")))
    if code is not None:
        df = df.filter(F.col("code") == F.lit(code))
    return df


def restrict_to(df: DataFrame, universe: DataFrame, column: str = "code") -> DataFrame:
    """Semi join on a universe of codes (duplicates in it never multiply rows).

    No broadcast hint: the listing table grows with the market, so adaptive
    execution decides from the measured size whether to broadcast it.
    """
    return df.join(universe.select(column).distinct(), column, "left_semi").select(*df.columns)


def between(df: DataFrame, column: str, start, end) -> DataFrame:
    return df.filter(F.col(column).between(date_lit(start), date_lit(end)))


def active_securities(spark: SparkSession, base_dir: str, exchange: str = standard.EXCHANGE,
                      code: str | None = None) -> DataFrame:
    """Listing records of one exchange with status exactly ``Active``, optionally for one code."""
    return active_listings(Tables(spark, base_dir).securities, exchange, code)


def security_price_window(spark: SparkSession, base_dir: str, exchange: str = standard.EXCHANGE,
                          start=dt.date(2019, 6, 1), end=dt.date(2020, 6, 30)) -> DataFrame:
    """Stored bars (as stored, faults included) of the exchange's active codes between two dates."""
    t = Tables(spark, base_dir)
    prices = between(t.security_prices.filter(F.col("exchange") == F.lit(exchange)), "date", start, end)
    return restrict_to(prices, active_universe(t.securities, exchange))


def index_level_window(spark: SparkSession, base_dir: str, exchange: str = standard.EXCHANGE,
                       index_name: str = standard.INDEX_NAME,
                       start=dt.date(2019, 6, 1), end=dt.date(2020, 6, 30)) -> DataFrame:
    """Stored bars of one index between two dates, repeats included."""
    levels = Tables(spark, base_dir).index_levels.filter(
        (F.col("exchange") == F.lit(exchange)) & (F.col("index_name") == F.lit(index_name)))
    return between(levels, "date", start, end)


def realised_score_window(spark: SparkSession, base_dir: str, exchange: str = standard.EXCHANGE,
                          start=dt.date(2020, 3, 1), end=dt.date(2020, 9, 30)) -> DataFrame:
    """Stored realised-score documents of the active codes of an exchange between two as-of dates.

    As the evaluation reads them: filtered by code and date only, repeated
    documents all returned.
    """
    t = Tables(spark, base_dir)
    return restrict_to(between(t.realised_scores, "as_of", start, end), active_universe(t.securities, exchange))


def stored_forecast_lookup(spark: SparkSession, base_dir: str, model: str = "ridge",
                           start=dt.date(2020, 11, 1), end=dt.date(2020, 11, 30)) -> DataFrame:
    """Saved forecast rows of one model between two as-of dates, every save included."""
    store = Tables(spark, base_dir).forecast_scores.filter(F.col("model") == F.lit(model))
    return between(store, "as_of", start, end)


def security_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exchange, name and status of each code in the forecast store, from its first listing record."""
    t = Tables(spark, base_dir)
    first = first_per_key(t.securities.select("row_id", "code", "exchange", "name", "status"), ["code"])
    codes = t.forecast_scores.select("code").distinct()
    return first.join(codes, "code", "left_semi").select("code", "exchange", "name", "status")


def stored_security_returns(spark: SparkSession, base_dir: str, exchange: str = standard.EXCHANGE,
                            start=dt.date(2020, 1, 1), end=dt.date(2020, 6, 30)) -> DataFrame:
    """Stored daily returns of the active codes of an exchange between two dates, repeats and nulls included."""
    t = Tables(spark, base_dir)
    rows = t.security_returns.filter(F.col("exchange") == F.lit(exchange))
    return restrict_to(between(rows, "date", start, end), active_universe(t.securities, exchange))


def stored_index_returns(spark: SparkSession, base_dir: str, exchange: str = standard.EXCHANGE,
                         index_name: str = standard.INDEX_NAME,
                         start=dt.date(2020, 1, 1), end=dt.date(2020, 6, 30)) -> DataFrame:
    """Stored daily returns of one index between two dates."""
    rows = Tables(spark, base_dir).index_returns.filter(
        (F.col("exchange") == F.lit(exchange)) & (F.col("index_name") == F.lit(index_name)))
    return between(rows, "date", start, end)


def stored_security_analytics(spark: SparkSession, base_dir: str, exchange: str = standard.EXCHANGE,
                              start=dt.date(2020, 1, 1), end=dt.date(2020, 6, 30)) -> DataFrame:
    """Stored volatility, beta and average volume of the active codes of an exchange between two dates."""
    t = Tables(spark, base_dir)
    rows = t.security_analytics.filter(F.col("exchange") == F.lit(exchange))
    return restrict_to(between(rows, "date", start, end), active_universe(t.securities, exchange))


def load_run_inputs(spark: SparkSession, base_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """The five inputs of a scoring run, filtered as the run reads them, summarised one row each.

    Settings are validated (by :class:`RunSettings`) before any table is read.
    Row counts are as stored: repeats count. Rate dates are parsed (day-first
    for interest, ISO for inflation) for the date range.
    """
    s = settings or standard.settings()
    t = Tables(spark, base_dir)
    universe = active_universe(t.securities, s.exchange, s.code)
    prices = restrict_to(between(t.security_prices.filter(F.col("exchange") == F.lit(s.exchange)),
                                 "date", s.window_start, s.end), universe)
    index = between(t.index_levels.filter((F.col("exchange") == F.lit(s.exchange))
                                          & (F.col("index_name") == F.lit(s.index_name))),
                    "date", s.window_start, s.end)

    def rates(df, fmt, rate_type):
        sel = df.filter((F.col("institution") == F.lit(s.institution)) & (F.col("rate_type") == F.lit(rate_type)))
        return parsed_rates(sel, fmt)

    def summary(name, df, date_col):
        d = F.col(date_col) if date_col else F.lit(None).cast("date")
        return df.agg(F.count(F.lit(1)).alias("row_count"), F.min(d).alias("first_date"),
                      F.max(d).alias("last_date")).select(F.lit(name).alias("input"), "*")

    parts = [
        summary("universe", universe, None),
        summary("prices", prices, "date"),
        summary("index", index, "date"),
        summary("interest", rates(t.interest_rates, INTEREST_DATE_FORMAT, s.interest_type), "date"),
        summary("inflation", rates(t.inflation_rates, INFLATION_DATE_FORMAT, s.inflation_type), "date"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("input", F.col("row_count").cast("long").alias("row_count"), "first_date", "last_date")


# Expected-result SQL (DuckDB dialect, tables as views under their names) stating
# what the read jobs return with their default parameters; tests compare them.

ACTIVE_SECURITIES_SQL = """
SELECT row_id, exchange, code, isin, name, status, listed_on
FROM securities WHERE exchange = 'ZQX' AND status = 'Active'
"""

SECURITY_PRICE_WINDOW_SQL = """
SELECT p.* FROM security_prices p
WHERE p.exchange = 'ZQX' AND p.date BETWEEN DATE '2019-06-01' AND DATE '2020-06-30'
  AND p.code IN (SELECT code FROM securities WHERE exchange = 'ZQX' AND status = 'Active')
"""

INDEX_LEVEL_WINDOW_SQL = """
SELECT * FROM index_levels
WHERE exchange = 'ZQX' AND index_name = 'ZQX COMPOSITE'
  AND date BETWEEN DATE '2019-06-01' AND DATE '2020-06-30'
"""

STORED_SECURITY_RETURNS_SQL = """
SELECT r.* FROM security_returns r
WHERE r.exchange = 'ZQX' AND r.date BETWEEN DATE '2020-01-01' AND DATE '2020-06-30'
  AND r.code IN (SELECT code FROM securities WHERE exchange = 'ZQX' AND status = 'Active')
"""

STORED_INDEX_RETURNS_SQL = """
SELECT * FROM index_returns
WHERE exchange = 'ZQX' AND index_name = 'ZQX COMPOSITE' AND date BETWEEN DATE '2020-01-01' AND DATE '2020-06-30'
"""

STORED_SECURITY_ANALYTICS_SQL = STORED_SECURITY_RETURNS_SQL.replace("security_returns", "security_analytics")

REALISED_SCORE_WINDOW_SQL = """
SELECT r.* FROM realised_scores r
WHERE r.as_of BETWEEN DATE '2020-03-01' AND DATE '2020-09-30'
  AND r.code IN (SELECT code FROM securities WHERE exchange = 'ZQX' AND status = 'Active')
"""

STORED_FORECAST_LOOKUP_SQL = """
SELECT * FROM forecast_scores
WHERE model = 'ridge' AND as_of BETWEEN DATE '2020-11-01' AND DATE '2020-11-30'
"""

SECURITY_DETAILS_SQL = """
SELECT code, exchange, name, status FROM (
  SELECT s.*, row_number() OVER (PARTITION BY code ORDER BY row_id) AS rn FROM securities s
) WHERE rn = 1 AND code IN (SELECT code FROM forecast_scores)
"""

LOAD_RUN_INPUTS_SQL = """
WITH u AS (SELECT DISTINCT code FROM securities WHERE exchange = 'ZQX' AND status = 'Active')
SELECT 'universe' AS input, count(*) AS row_count, NULL::DATE AS first_date, NULL::DATE AS last_date FROM u
UNION ALL
SELECT 'prices', count(*), min(date), max(date) FROM security_prices
 WHERE exchange = 'ZQX' AND date BETWEEN DATE '2020-06-01' - 372 AND DATE '2020-06-30'
   AND code IN (SELECT code FROM u)
UNION ALL
SELECT 'index', count(*), min(date), max(date) FROM index_levels
 WHERE exchange = 'ZQX' AND index_name = 'ZQX COMPOSITE'
   AND date BETWEEN DATE '2020-06-01' - 372 AND DATE '2020-06-30'
UNION ALL
SELECT 'interest', count(*), min(try_strptime(date, '%d-%m-%Y')::DATE), max(try_strptime(date, '%d-%m-%Y')::DATE)
 FROM interest_rates WHERE institution = 'Reserve Authority of Veldia' AND rate_type = 'repo'
UNION ALL
SELECT 'inflation', count(*), min(try_strptime(date, '%Y-%m-%d')::DATE), max(try_strptime(date, '%Y-%m-%d')::DATE)
 FROM inflation_rates WHERE institution = 'Reserve Authority of Veldia' AND rate_type = 'CPI - YoY - General'
"""
