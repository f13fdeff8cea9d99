"""Bar validation, ingestion and fault reports."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.functions.dates import date_lit
from tickcast.operators.bars import (INDEX_KEY, SECURITY_KEY, failure_reason, first_per_key, usable,
                                     valid_condition)
from tickcast.operators.quality import fault_report, per_date_faults
from tickcast.session import scratch_path, written
from tickcast.sources.tables import Tables

CLEAN_BAR_COLUMNS = ["row_id", "exchange", "code", "isin", "date", "open", "high", "low", "close", "volume"]
CLEAN_INDEX_COLUMNS = ["row_id", "exchange", "index_name", "date", "open", "high", "low", "close"]


@dataclass
class IngestResult:
    """Clean table, quarantined rows (with reason) and the input they came from."""

    clean: DataFrame
    quarantine: DataFrame
    source: DataFrame
    key: tuple

    def counts(self) -> DataFrame:
        """Rows read, quarantined as bad, kept clean, and good rows dropped as repeats.

        One two-stage aggregation over the input, keyed by series and date.
        """
        good = valid_condition()
        per_key = self.source.groupBy(*self.key, "date").agg(
            F.count(F.lit(1)).alias("_rows"), F.count_if(good).alias("_good"))
        return per_key.agg(
            F.sum("_rows").alias("rows_read"),
            F.sum(F.col("_rows") - F.col("_good")).alias("rows_bad"),
            F.count_if(F.col("_good") > 0).alias("rows_clean"),
            (F.sum("_good") - F.count_if(F.col("_good") > 0)).alias("rows_repeated"),
        )

    def write(self, folder: str) -> DataFrame:
        """Write ``clean`` (by exchange), ``quarantine`` and ``counts`` under a new folder; return the clean table."""
        written(self.quarantine, os.path.join(folder, "quarantine"))
        written(self.counts(), os.path.join(folder, "counts"))
        return written(self.clean, os.path.join(folder, "clean"), ("exchange",))


def ingest_bars(raw: DataFrame, key, columns) -> IngestResult:
    """Quarantine rows failing validation; keep the lowest ``row_id`` good row per key and date."""
    good = raw.filter(valid_condition()).select(*columns)
    clean = first_per_key(good, [*key, "date"]).select(*columns)
    quarantine = raw.select("row_id", *key, "date", failure_reason().alias("reason")) \
        .filter(F.col("reason").isNotNull())
    return IngestResult(clean=clean, quarantine=quarantine, source=raw, key=tuple(key))


def ingest_security_prices(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write one valid bar per (exchange, code, date), the first stored one, and return these bars.

    ``folder``, by default a new one in the shared folder, receives the clean
    bars, the bad rows with their reasons, and the numbers of rows read, bad and repeated.
    """
    result = ingest_bars(Tables(spark, base_dir).security_prices, SECURITY_KEY, CLEAN_BAR_COLUMNS)
    return result.write(folder or scratch_path(spark, "security_bars"))


def ingest_index_levels(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write one valid bar per (exchange, index_name, date), as for the securities, and return these bars."""
    result = ingest_bars(Tables(spark, base_dir).index_levels, INDEX_KEY, CLEAN_INDEX_COLUMNS)
    return result.write(folder or scratch_path(spark, "index_bars"))


def bad_price_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored bar failing validation, with the first failing check."""
    prices = Tables(spark, base_dir).security_prices
    return prices.select("row_id", "exchange", "code", "date", failure_reason().alias("reason")) \
        .filter(F.col("reason").isNotNull())


def one_bar_per_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first stored row per (exchange, code, date), whatever its values, and its number of copies."""
    prices = Tables(spark, base_dir).security_prices.select(
        "row_id", "exchange", "code", "date", "open", "high", "low", "close")
    out = first_per_key(prices, [*SECURITY_KEY, "date"], count_as="copies")
    return out.select("exchange", "code", "date", "row_id", "open", "high", "low", "close", "copies")


def series_date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last usable bar date, and the number of distinct bar dates, per security."""
    prices = usable(Tables(spark, base_dir).security_prices)
    per_date = prices.groupBy(*SECURITY_KEY, "date").agg(F.count(F.lit(1)).alias("_n"))
    return per_date.groupBy(*SECURITY_KEY).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bar_dates"))


def price_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per security: stored rows, repeats, restated dates, and rows with each kind of fault."""
    return fault_report(per_date_faults(Tables(spark, base_dir).security_prices))


def stale_series_report(spark: SparkSession, base_dir: str, as_of=dt.date(2020, 12, 31)) -> DataFrame:
    """For each active listing: its last usable bar on or before ``as_of`` and days since."""
    t = Tables(spark, base_dir)
    universe = t.securities.filter(F.col("status") == F.lit("Active")).select(*SECURITY_KEY).distinct()
    last = usable(t.security_prices.filter(F.col("date") <= date_lit(as_of))) \
        .groupBy(*SECURITY_KEY).agg(F.max("date").alias("last_bar"))
    return universe.join(last, list(SECURITY_KEY), "left").select(
        *SECURITY_KEY, "last_bar", F.datediff(date_lit(as_of), F.col("last_bar")).cast("int").alias("days_stale"))


# Expected-result SQL (DuckDB dialect) stating what the validation jobs return.

_GOOD_BAR = """open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND open > 0 AND high > 0 AND low > 0 AND close > 0"""

INGEST_SECURITY_PRICES_SQL = f"""
SELECT row_id, exchange, code, isin, date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY exchange, code, date ORDER BY row_id) AS rn
  FROM security_prices WHERE {_GOOD_BAR} AND high >= low
) WHERE rn = 1
"""

INGEST_INDEX_LEVELS_SQL = f"""
SELECT row_id, exchange, index_name, date, open, high, low, close FROM (
  SELECT *, row_number() OVER (PARTITION BY exchange, index_name, date ORDER BY row_id) AS rn
  FROM index_levels WHERE {_GOOD_BAR} AND high >= low
) WHERE rn = 1
"""

BAD_PRICE_ROWS_SQL = """
SELECT row_id, exchange, code, date,
  CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
       WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price'
       ELSE 'high_below_low' END AS reason
FROM security_prices
WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
   OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR high < low
"""

ONE_BAR_PER_DATE_SQL = """
SELECT exchange, code, date, row_id, open, high, low, close, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY exchange, code, date ORDER BY row_id) AS rn,
         count(*) OVER (PARTITION BY exchange, code, date) AS copies
  FROM security_prices
) WHERE rn = 1
"""

SERIES_DATE_BOUNDS_SQL = f"""
SELECT exchange, code, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS bar_dates
FROM security_prices WHERE {_GOOD_BAR} GROUP BY exchange, code
"""

PRICE_QUALITY_REPORT_SQL = """
WITH per_date AS (
  SELECT exchange, code, date, count(*) AS n,
         count(DISTINCT (coalesce(open::VARCHAR, 'N'), coalesce(high::VARCHAR, 'N'),
                         coalesce(low::VARCHAR, 'N'), coalesce(close::VARCHAR, 'N'))) AS versions
  FROM security_prices GROUP BY exchange, code, date
), per_code AS (
  SELECT exchange, code, sum(n) AS row_count, sum(n) - count(*) AS repeat_rows,
         count(*) FILTER (WHERE versions > 1) AS restated_dates
  FROM per_date GROUP BY exchange, code
), flags AS (
  SELECT exchange, code,
    count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS null_rows,
    count(*) FILTER (WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS nonpositive_rows,
    count(*) FILTER (WHERE high < low) AS inverted_rows,
    count(*) FILTER (WHERE ingested_at >= (date + 2)::TIMESTAMP AT TIME ZONE 'UTC') AS late_rows,
    count(*) FILTER (WHERE isodow(date) >= 6) AS weekend_rows
  FROM security_prices GROUP BY exchange, code
)
SELECT p.exchange, p.code, row_count, repeat_rows, restated_dates, null_rows, nonpositive_rows,
       inverted_rows, late_rows, weekend_rows
FROM per_code p JOIN flags f ON p.exchange = f.exchange AND p.code = f.code
"""

STALE_SERIES_REPORT_SQL = f"""
WITH u AS (SELECT DISTINCT exchange, code FROM securities WHERE status = 'Active'),
last AS (SELECT exchange, code, max(date) AS last_bar FROM security_prices
         WHERE {_GOOD_BAR} AND date <= DATE '2020-12-31' GROUP BY exchange, code)
SELECT u.exchange, u.code, last.last_bar, (DATE '2020-12-31' - last.last_bar)::INTEGER AS days_stale
FROM u LEFT JOIN last ON u.exchange = last.exchange AND u.code = last.code
"""
