"""Declared schemas of the stored tables.

Reading with a declared schema keeps plans stable when a file is missing a
column or a writer widened a type, and lets Spark skip schema inference.
"""

from pyspark.sql import types as T

PERIOD_SCORE = T.StructType([
    T.StructField("index_return", T.DoubleType()),
    T.StructField("security_return", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])

FORECAST_PERIOD = T.StructType([
    T.StructField("target_date", T.DateType()),
    T.StructField("index_return", T.DoubleType()),
    T.StructField("security_return", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])

SECURITIES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("isin", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("listed_on", T.DateType()),
])

SECURITY_PRICES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("isin", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

INDEX_LEVELS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
])

RATES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("institution", T.StringType()),
    T.StructField("rate_type", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])

REALISED_SCORES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("periods", T.MapType(T.StringType(), PERIOD_SCORE)),
])

FORECAST_SCORES = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("isin", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("model", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("periods", T.MapType(T.StringType(), FORECAST_PERIOD)),
])

SECURITY_RETURNS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("daily_return", T.DoubleType()),
])

INDEX_RETURNS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("daily_return", T.DoubleType()),
])

SECURITY_ANALYTICS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("volatility", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("avg_volume", T.LongType()),
])

TABLES = {
    "securities": SECURITIES,
    "security_prices": SECURITY_PRICES,
    "index_levels": INDEX_LEVELS,
    "interest_rates": RATES,
    "inflation_rates": RATES,
    "realised_scores": REALISED_SCORES,
    "forecast_scores": FORECAST_SCORES,
    "security_returns": SECURITY_RETURNS,
    "index_returns": INDEX_RETURNS,
    "security_analytics": SECURITY_ANALYTICS,
}

# Key of a stored forecast; isin may be null and is compared null-safely.
FORECAST_KEY = ["exchange", "index_name", "code", "isin", "as_of", "model"]

# Scored output of one run: one row per security, as-of date and horizon.
SCORE_ROWS = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("isin", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("model", T.StringType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("period", T.StringType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("index_return", T.DoubleType()),
    T.StructField("security_return", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("status", T.StringType()),
])
