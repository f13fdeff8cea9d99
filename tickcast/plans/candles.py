"""Candle analytics over every usable bar of every security."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.operators import candles as co
from tickcast.operators.asof import latest_on_or_before
from tickcast.operators.bars import clean_security_bars
from tickcast.sources.tables import Tables

FORWARD_HORIZONS = (5, 10, 30)


def _bars(spark: SparkSession, base_dir: str) -> DataFrame:
    prices = Tables(spark, base_dir).security_prices.select(
        "row_id", "exchange", "code", "date", "open", "high", "low", "close")
    return clean_security_bars(prices)


def candle_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Colour, body, wicks, movement and price ratios of every usable bar."""
    return co.candle_shapes(_bars(spark, base_dir))


def colour_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Red and green bars among the four traded bars before each bar."""
    return co.colour_counts(_bars(spark, base_dir))


def classify_candles_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pattern completed by each bar, with the rules exactly as first defined."""
    return co.classify_candles(_bars(spark, base_dir), "literal")


def classify_candles_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pattern completed by each bar, with the corrected rules."""
    return co.classify_candles(_bars(spark, base_dir), "corrected")


def pattern_counts(spark: SparkSession, base_dir: str, rules: str = "literal") -> DataFrame:
    """Bars and distinct securities per exchange, calendar year and pattern."""
    labels = co.classify_candles(_bars(spark, base_dir), rules).filter(F.col("pattern").isNotNull())
    return labels.groupBy("exchange", F.year("date").cast("int").alias("year"), "pattern").agg(
        F.count(F.lit(1)).alias("bars"), F.countDistinct("code").alias("securities"))


def pattern_forward_returns(spark: SparkSession, base_dir: str, rules: str = "literal",
                            horizons=FORWARD_HORIZONS) -> DataFrame:
    """Mean calendar-day forward return after each pattern, over all securities.

    ``v(t)`` is the close of the latest bar on or before ``t``; a horizon counts
    only when ``d + h`` is not after the security's last bar.
    """
    bars = _bars(spark, base_dir)
    hist = co.with_history(bars)
    labelled = hist.select("exchange", "code", "date", "close",
                           _pattern_col(rules).alias("pattern")).filter(F.col("pattern").isNotNull())
    probes = labelled.select(
        "exchange", "code", "pattern", F.col("close").alias("base"), F.col("date").alias("pattern_date"),
        F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon"))
    probes = probes.withColumn("probe_date", F.date_add("pattern_date", F.col("horizon")))
    looked = latest_on_or_before(bars, probes, ["exchange", "code"])
    valid = looked.filter(F.col("probe_date") <= F.col("last_bar_date"))
    ret = F.col("close") / F.col("base") - 1
    return valid.groupBy("pattern", F.col("horizon").cast("int").alias("horizon")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.avg(ret).alias("mean_return"),
        F.avg((ret > 0).cast("double")).alias("up_share"))


def _pattern_col(rules: str):
    from tickcast.functions.patterns import pattern_name

    return pattern_name(rules)


# Expected-result SQL (DuckDB dialect) stating what the candle jobs return.

_CLEAN_BARS = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY exchange, code, date ORDER BY row_id) AS rn
    FROM security_prices
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND open > 0 AND high > 0 AND low > 0 AND close > 0
  ) WHERE rn = 1
"""

CANDLE_SHAPES_SQL = f"""
SELECT exchange, code, date,
  CASE WHEN close >= open THEN 'G' ELSE 'R' END AS colour,
  abs(close - open) AS body,
  high - greatest(open, close) AS upper_wick,
  least(open, close) - low AS lower_wick,
  close / open - 1 AS movement,
  close / open AS close_open,
  high / low AS high_low
FROM ({_CLEAN_BARS})
"""

COLOUR_COUNTS_SQL = f"""
SELECT exchange, code, date,
  coalesce(sum(CASE WHEN close < open THEN 1 ELSE 0 END) OVER w, 0)::INTEGER AS reds,
  coalesce(sum(CASE WHEN close >= open THEN 1 ELSE 0 END) OVER w, 0)::INTEGER AS greens
FROM ({_CLEAN_BARS})
WINDOW w AS (PARTITION BY exchange, code ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
"""
