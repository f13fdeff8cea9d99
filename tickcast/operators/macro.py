"""Interest and inflation series: observations, daily fills and the regressor path.

Rate tables are small (one row per decision or release), but every function
here is still a distributed plan keyed by series, so nothing passes through
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.dates import DAY_FIRST, ISO, date_lit, parse_date
from tickcast.operators.bars import first_per_key

RATE_KEY = ("institution", "rate_type")
INTEREST_DATE_FORMAT = DAY_FIRST
INFLATION_DATE_FORMAT = ISO


def parsed_rates(rates: DataFrame, date_format: str) -> DataFrame:
    """Rate rows with the text date parsed to ``date`` (null when unparsable)."""
    return rates.select("row_id", *RATE_KEY, F.col("date").alias("date_text"),
                        parse_date("date", date_format).alias("date"), "rate")


def rate_observations(rates: DataFrame, date_format: str, institution: str | None = None,
                      rate_type: str | None = None) -> DataFrame:
    """One observed rate per series and date: the lowest ``row_id`` among rows with a rate and a date.

    Names match exactly as stored (a padded type is its own series).
    """
    df = rates
    if institution is not None:
        df = df.filter(F.col("institution") == F.lit(institution))
    if rate_type is not None:
        df = df.filter(F.col("rate_type") == F.lit(rate_type))
    parsed = parsed_rates(df, date_format).filter(F.col("rate").isNotNull() & F.col("date").isNotNull())
    return first_per_key(parsed.select("row_id", *RATE_KEY, "date", "rate"), [*RATE_KEY, "date"])


def rejected_rates(rates: DataFrame, date_format: str) -> DataFrame:
    """Rows a daily series cannot use, with the reason: unparsable date or null rate."""
    parsed = parsed_rates(rates, date_format)
    reason = (F.when(F.col("date").isNull(), F.lit("unparsable_date"))
              .when(F.col("rate").isNull(), F.lit("null_rate")))
    return parsed.select("row_id", *RATE_KEY, "date_text", "rate", reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def fill_daily(obs: DataFrame, direction: str, key: Sequence[str] = RATE_KEY,
               extend_to=None, extend_from=None) -> DataFrame:
    """Daily series from each series' first to last observation.

    ``forward``: a day takes the latest observation on or before it.
    ``backward``: a day takes the earliest observation on or after it.
    With ``extend_to`` (a date), the last observation is also carried forward
    through that date; with ``extend_from`` (backward only) the first
    observation is also carried back to that date.
    """
    w = Window.partitionBy(*key).orderBy("date")
    if direction == "forward":
        until = F.date_sub(F.lead("date").over(w), 1)
        last_until = F.col("date") if extend_to is None else F.greatest(F.col("date"), date_lit(extend_to))
        spans = obs.select(*key, "rate", F.col("date").alias("_from"),
                           F.coalesce(until, last_until).alias("_to"))
    elif direction == "backward":
        since = F.date_add(F.lag("date").over(w), 1)
        first_from = F.col("date") if extend_from is None else F.least(F.col("date"), date_lit(extend_from))
        spans = obs.select(*key, "rate", F.coalesce(since, first_from).alias("_from"),
                           F.col("date").alias("_to"))
        if extend_to is not None:
            tail = obs.select(*key, "rate", "date", F.lead("date").over(w).alias("_next")) \
                .filter(F.col("_next").isNull() & (F.col("date") < date_lit(extend_to))) \
                .select(*key, "rate", F.date_add(F.col("date"), 1).alias("_from"),
                        date_lit(extend_to).alias("_to"))
            spans = spans.unionByName(tail)
    else:
        raise ValueError("direction is 'forward' or 'backward'")
    return spans.select(*key, F.explode(F.sequence("_from", "_to")).alias("date"), "rate")


def daily_interest(interest_rates: DataFrame, institution: str, rate_type: str) -> DataFrame:
    obs = rate_observations(interest_rates, INTEREST_DATE_FORMAT, institution, rate_type)
    return fill_daily(obs, "forward").select("date", "rate")


def daily_inflation(inflation_rates: DataFrame, institution: str, rate_type: str) -> DataFrame:
    obs = rate_observations(inflation_rates, INFLATION_DATE_FORMAT, institution, rate_type)
    return fill_daily(obs, "backward").select("date", "rate")


def macro_daily(interest_rates: DataFrame, inflation_rates: DataFrame, institution: str,
                interest_type: str, inflation_type: str, start, end,
                inflation_fill: str = "backward") -> DataFrame:
    """Regressor values as fractions for each day of ``[start, end]`` taken as its own as-of day.

    ``interest``: latest decision on or before the day (null before the first).
    ``inflation``: earliest release on or after the day, or the latest release
    when none follows (``inflation_fill='forward'`` takes the latest on or before
    instead, which never looks ahead). The result has one row per day of a
    bounded calendar range, so it is safe to broadcast.
    """
    i_obs = rate_observations(interest_rates, INTEREST_DATE_FORMAT, institution, interest_type)
    f_obs = rate_observations(inflation_rates, INFLATION_DATE_FORMAT, institution, inflation_type)
    interest = fill_daily(i_obs, "forward", extend_to=end).select("date", F.col("rate").alias("interest"))
    if inflation_fill == "backward":
        inflation = fill_daily(f_obs, "backward", extend_to=end, extend_from=start)
    else:
        inflation = fill_daily(f_obs, "forward", extend_to=end)
    inflation = inflation.select("date", F.col("rate").alias("inflation"))
    days = interest.sparkSession.range(1).select(
        F.explode(F.sequence(date_lit(start), date_lit(end))).alias("date"))
    return (days.join(interest, "date", "left").join(inflation, "date", "left")
            .select("date", (F.col("interest") / 100).alias("interest"),
                    (F.col("inflation") / 100).alias("inflation")))


def hold_after(daily: DataFrame, as_of, horizon: int, start) -> DataFrame:
    """The path for one as-of date T: each day d of ``[start, T + horizon]`` takes the value at min(d, T)."""
    spark = daily.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(date_lit(start), F.date_add(date_lit(as_of), horizon))).alias("date"))
    days = days.withColumn("_e", F.least(F.col("date"), date_lit(as_of)))
    vals = daily.select(F.col("date").alias("_e"), *[c for c in daily.columns if c != "date"])
    return days.join(vals, "_e", "left").drop("_e")
