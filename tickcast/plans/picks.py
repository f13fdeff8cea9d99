"""What acting on the stored scores would have earned: the best-scored securities of each day against their index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.operators.asof import latest_on_or_before
from tickcast.operators.bars import clean_index_bars, clean_security_bars, first_per_key
from tickcast.operators.store import REALISED_KEY
from tickcast.plans.evaluation import a_number
from tickcast.sources.tables import Tables

PICKS = 10
DAYS = {"5D": 5, "10D": 10, "30D": 30}
GROUP = ("exchange", "index_name", "model", "as_of", "period")


def latest_scores(store: DataFrame, periods: Sequence[str]) -> DataFrame:
    """The score of each period in the row saved last for a code, day and model, under whatever isin.

    Of rows saved at the same time the larger score counts. Missing scores drop out.
    """
    key = [*REALISED_KEY, "model"]
    saves = Window.partitionBy(*key)
    last = store.withColumn("_last", F.max("updated_at").over(saves)).filter("updated_at = _last")
    values = last.select(*key, F.explode("periods").alias("period", "v")).filter(F.col("period").isin(*periods))
    return values.select(*key, "period", F.col("v.score").alias("score")).filter(a_number("score")) \
                 .groupBy(*key, "period").agg(F.max("score").alias("score"))


def returns_after(bars: DataFrame, wanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """``ret`` of a series over the ``days`` after each wanted ``as_of``; no row where a close is undefined.

    Only the days asked for are looked up, so the work follows the picks and the bars, not the calendar.
    """
    ends = wanted.select(*key, "as_of", "days").distinct().select(
        "*", F.explode(F.array("as_of", F.date_add("as_of", F.col("days")))).alias("probe_date"))
    closes = latest_on_or_before(bars, ends, key).filter("close is not null and probe_date <= last_bar_date")
    both = closes.groupBy(*key, "as_of", "days").agg(
        F.count("*").alias("ends"), (F.max_by("close", "probe_date") / F.min_by("close", "probe_date") - 1).alias("ret"))
    return both.filter("ends = 2").drop("ends")


def top_picks_backtest(spark: SparkSession, base_dir: str, picks: int = PICKS) -> DataFrame:
    """Mean return and score of each day's best-scored securities per index, model and period.

    ``adjusted_score`` allows for market risk: a security is compared with its
    latest known beta times the return of the index. Picks whose later prices
    are not known count in ``picks`` alone.
    """
    t = Tables(spark, base_dir)
    best_first = Window.partitionBy(*GROUP).orderBy(F.desc("score"), "code")
    days = F.create_map(*[F.lit(x) for pair in DAYS.items() for x in pair])
    chosen = latest_scores(t.forecast_scores, list(DAYS)).withColumn("_place", F.row_number().over(best_first)) \
        .filter(F.col("_place") <= picks).select(*GROUP, "code", days[F.col("period")].alias("days"))

    security = returns_after(clean_security_bars(t.security_prices.select("row_id", "exchange", "code", "date", "open", "high", "low", "close")),
                             chosen, ["exchange", "code"]).withColumnRenamed("ret", "security_return")
    index = returns_after(clean_index_bars(t.index_levels), chosen, ["exchange", "index_name"]).withColumnRenamed("ret", "index_return")
    betas = first_per_key(t.security_analytics.select("row_id", "exchange", "code", "date", "beta").filter(a_number("beta")),
                          ["exchange", "code", "date"])
    known = latest_on_or_before(betas, chosen.select("exchange", "code", F.col("as_of").alias("probe_date")).distinct(),
                                ["exchange", "code"], "beta").select("exchange", "code", F.col("probe_date").alias("as_of"), "beta")

    rows = chosen.join(security, ["exchange", "code", "as_of", "days"], "left") \
                 .join(index, ["exchange", "index_name", "as_of", "days"], "left").join(known, ["exchange", "code", "as_of"], "left")
    of_realised = lambda value: F.when(F.col("security_return").isNotNull() & F.col("index_return").isNotNull(), value)
    beyond = lambda share: 100 * (F.col("security_return") - share * F.col("index_return"))
    adjusted = of_realised(beyond(F.col("beta")))
    return rows.groupBy(*GROUP).agg(
        F.count("*").cast("int").alias("picks"),
        F.count(of_realised(F.lit(1))).cast("int").alias("realised"),
        F.avg(of_realised(F.col("security_return"))).alias("security_return"),
        F.max("index_return").alias("index_return"),
        F.avg(of_realised(beyond(F.lit(1)))).alias("score"),
        F.count(adjusted).cast("int").alias("with_beta"),
        F.avg(adjusted).alias("adjusted_score")).filter("realised > 0")


# Expected-result SQL (DuckDB dialect) stating what the backtest of the picks returns.

TOP_PICKS_BACKTEST_SQL = """
WITH saved AS (
  SELECT *, max(updated_at) OVER (PARTITION BY exchange, index_name, code, as_of, model) AS last FROM forecast_scores
), f AS (
  SELECT exchange, index_name, model, as_of, e.key AS period, code, max(e.value.score) AS score,
         CAST(replace(e.key, 'D', '') AS INTEGER) AS days
  FROM (SELECT *, unnest(map_entries(periods)) AS e FROM saved WHERE updated_at = last)
  WHERE e.key IN ('5D', '10D', '30D') AND e.value.score IS NOT NULL AND NOT isnan(e.value.score) GROUP BY ALL
), p AS (
  SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY exchange, index_name, model, as_of, period ORDER BY score DESC, code) <= 10
), s AS (
  SELECT exchange, code, date, arg_min(close, row_id) AS close, max(max(date)) OVER (PARTITION BY exchange, code) AS until
  FROM security_prices WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 GROUP BY exchange, code, date
), i AS (
  SELECT exchange, index_name, date, arg_min(close, row_id) AS close, max(max(date)) OVER (PARTITION BY exchange, index_name) AS until
  FROM index_levels WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 GROUP BY exchange, index_name, date
), b AS (
  SELECT exchange, code, date, arg_min(beta, row_id) AS beta FROM security_analytics
  WHERE beta IS NOT NULL AND NOT isnan(beta) GROUP BY ALL
), r AS (
  SELECT p.*, s1.close / s0.close - 1 AS sr, i1.close / i0.close - 1 AS ir, b.beta
  FROM (SELECT *, as_of + days AS target FROM p) p
  ASOF LEFT JOIN s s0 ON p.exchange = s0.exchange AND p.code = s0.code AND p.as_of >= s0.date
  ASOF LEFT JOIN (SELECT * FROM s) s1 ON p.exchange = s1.exchange AND p.code = s1.code AND p.target >= s1.date
  ASOF LEFT JOIN i i0 ON p.exchange = i0.exchange AND p.index_name = i0.index_name AND p.as_of >= i0.date
  ASOF LEFT JOIN (SELECT * FROM i) i1 ON p.exchange = i1.exchange AND p.index_name = i1.index_name AND p.target >= i1.date
  ASOF LEFT JOIN b ON p.exchange = b.exchange AND p.code = b.code AND p.as_of >= b.date
), known AS (
  SELECT r.*, coalesce(r.target <= s.until AND r.target <= i.until AND sr IS NOT NULL AND ir IS NOT NULL, false) AS ok
  FROM r LEFT JOIN (SELECT DISTINCT exchange, code, until FROM s) s USING (exchange, code)
  LEFT JOIN (SELECT DISTINCT exchange, index_name, until FROM i) i ON r.exchange = i.exchange AND r.index_name = i.index_name
)
SELECT exchange, index_name, model, as_of, period, count(*) AS picks, count(*) FILTER (ok) AS realised,
       avg(sr) FILTER (ok) AS security_return, max(ir) FILTER (ok) AS index_return, avg(100 * (sr - ir)) FILTER (ok) AS score,
       count(beta) FILTER (ok) AS with_beta, avg(100 * (sr - beta * ir)) FILTER (ok) AS adjusted_score
FROM known GROUP BY ALL HAVING count(*) FILTER (ok) > 0
"""
