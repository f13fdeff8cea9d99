"""Daily interest and inflation series and the macro regressor path."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.operators import macro as mo
from tickcast.plans import standard
from tickcast.session import scratch_path, written
from tickcast.sources.tables import Tables


def daily_interest_rates(spark: SparkSession, base_dir: str, institution: str = standard.INSTITUTION,
                         rate_type: str = standard.INTEREST_TYPE) -> DataFrame:
    """Each day from the first to the last decision takes the latest decision on or before it (percent)."""
    return mo.daily_interest(Tables(spark, base_dir).interest_rates, institution, rate_type)


def daily_inflation_rates(spark: SparkSession, base_dir: str, institution: str = standard.INSTITUTION,
                          rate_type: str = standard.INFLATION_TYPE) -> DataFrame:
    """Each day from the first to the last release takes the next release on or after it (percent)."""
    return mo.daily_inflation(Tables(spark, base_dir).inflation_rates, institution, rate_type)


def daily_rate_table(interest_rates: DataFrame, inflation_rates: DataFrame) -> DataFrame:
    """All rate series as one daily table keyed by kind, institution and rate type."""
    i = mo.fill_daily(mo.rate_observations(interest_rates, mo.INTEREST_DATE_FORMAT), "forward")
    f = mo.fill_daily(mo.rate_observations(inflation_rates, mo.INFLATION_DATE_FORMAT), "backward")
    cols = ["institution", "rate_type", "date", "rate"]
    return (i.select(F.lit("interest").alias("kind"), *cols)
            .unionByName(f.select(F.lit("inflation").alias("kind"), *cols)))


def rejected_macro_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of rate rows with an unparsable date or a null rate."""
    t = Tables(spark, base_dir)
    i = mo.rejected_rates(t.interest_rates, mo.INTEREST_DATE_FORMAT).select(F.lit("interest").alias("kind"), "*")
    f = mo.rejected_rates(t.inflation_rates, mo.INFLATION_DATE_FORMAT).select(F.lit("inflation").alias("kind"), "*")
    return i.unionByName(f)


def ingest_macro_rates(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write the daily rates of every institution and rate type, interest filled forward, inflation backward.

    Rows without a rate or a readable date go to ``quarantine`` beside them. Returns the daily rates.
    """
    t = Tables(spark, base_dir)
    folder = folder or scratch_path(spark, "macro_rates")
    written(rejected_macro_rows(spark, base_dir), os.path.join(folder, "quarantine"))
    return written(daily_rate_table(t.interest_rates, t.inflation_rates), os.path.join(folder, "daily"), ("kind",))


def macro_regressor_path(spark: SparkSession, base_dir: str, as_of=standard.AS_OF,
                         months: int = standard.MONTHS, horizon: int = 30,
                         institution: str = standard.INSTITUTION, interest_type: str = standard.INTEREST_TYPE,
                         inflation_type: str = standard.INFLATION_TYPE) -> DataFrame:
    """Interest and inflation as fractions for each day of ``[S, T + horizon]``, held at T after T."""
    t = Tables(spark, base_dir)
    start = as_of - dt.timedelta(days=31 * months)
    daily = mo.macro_daily(t.interest_rates, t.inflation_rates, institution, interest_type,
                           inflation_type, start, as_of)
    return mo.hold_after(daily, as_of, horizon, start).select("date", "interest", "inflation")


# Expected-result SQL (DuckDB dialect) stating what the daily rate jobs return.

_RATE_OBS = """
  SELECT d AS date, rate FROM (
    SELECT try_strptime(date, '{fmt}')::DATE AS d, rate,
           row_number() OVER (PARTITION BY try_strptime(date, '{fmt}')::DATE ORDER BY row_id) AS rn
    FROM {table} WHERE institution = 'Reserve Authority of Veldia' AND rate_type = '{rate_type}'
      AND rate IS NOT NULL AND try_strptime(date, '{fmt}') IS NOT NULL
  ) WHERE rn = 1
"""

DAILY_INTEREST_RATES_SQL = f"""
WITH obs AS ({_RATE_OBS.format(fmt='%d-%m-%Y', table='interest_rates', rate_type='repo')}),
days AS (SELECT unnest(generate_series((SELECT min(date) FROM obs), (SELECT max(date) FROM obs),
                                       INTERVAL 1 DAY))::DATE AS date)
SELECT d.date, (SELECT o.rate FROM obs o WHERE o.date <= d.date ORDER BY o.date DESC LIMIT 1) AS rate
FROM days d
"""

DAILY_INFLATION_RATES_SQL = f"""
WITH obs AS ({_RATE_OBS.format(fmt='%Y-%m-%d', table='inflation_rates', rate_type='CPI - YoY - General')}),
days AS (SELECT unnest(generate_series((SELECT min(date) FROM obs), (SELECT max(date) FROM obs),
                                       INTERVAL 1 DAY))::DATE AS date)
SELECT d.date, (SELECT o.rate FROM obs o WHERE o.date >= d.date ORDER BY o.date LIMIT 1) AS rate
FROM days d
"""

MACRO_REGRESSOR_PATH_SQL = f"""
WITH i AS ({_RATE_OBS.format(fmt='%d-%m-%Y', table='interest_rates', rate_type='repo')}),
f AS ({_RATE_OBS.format(fmt='%Y-%m-%d', table='inflation_rates', rate_type='CPI - YoY - General')}),
days AS (SELECT unnest(generate_series(DATE '2020-06-30' - 372, DATE '2020-06-30' + 30,
                                       INTERVAL 1 DAY))::DATE AS date),
e AS (SELECT date, least(date, DATE '2020-06-30') AS e FROM days)
SELECT e.date,
  (SELECT i.rate FROM i WHERE i.date <= e.e ORDER BY i.date DESC LIMIT 1) / 100 AS interest,
  coalesce((SELECT f.rate FROM f WHERE f.date >= e.e ORDER BY f.date LIMIT 1),
           (SELECT f.rate FROM f ORDER BY f.date DESC LIMIT 1)) / 100 AS inflation
FROM e
"""

INGEST_MACRO_RATES_SQL = """
WITH raw AS (
  SELECT 'interest' AS kind, row_id, institution, rate_type, try_strptime(date, '%d-%m-%Y')::DATE AS d, rate
  FROM interest_rates
  UNION ALL
  SELECT 'inflation', row_id, institution, rate_type, try_strptime(date, '%Y-%m-%d')::DATE, rate
  FROM inflation_rates
), obs AS (
  SELECT kind, institution, rate_type, d, rate FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, institution, rate_type, d ORDER BY row_id) AS rn
    FROM raw WHERE rate IS NOT NULL AND d IS NOT NULL) WHERE rn = 1
), bounds AS (
  SELECT kind, institution, rate_type, min(d) AS lo, max(d) AS hi FROM obs GROUP BY ALL
), days AS (
  SELECT kind, institution, rate_type, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM bounds
)
SELECT x.kind, x.institution, x.rate_type, x.date,
  CASE WHEN x.kind = 'interest'
       THEN (SELECT o.rate FROM obs o WHERE o.kind = x.kind AND o.institution = x.institution
             AND o.rate_type = x.rate_type AND o.d <= x.date ORDER BY o.d DESC LIMIT 1)
       ELSE (SELECT o.rate FROM obs o WHERE o.kind = x.kind AND o.institution = x.institution
             AND o.rate_type = x.rate_type AND o.d >= x.date ORDER BY o.d LIMIT 1) END AS rate
FROM days x
"""
