"""Fault counts of stored daily bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.functions.dates import epoch_seconds, utc_midnight_seconds
from tickcast.operators.bars import PRICE_COLUMNS

LATE_AFTER_DAYS = 2  # a bar is late when it reaches the store from 00:00 UTC two days after its date


def row_flags() -> list:
    """Per-row 0/1 fault indicators, named as the report columns."""
    any_null = F.lit(False)
    nonpos = F.lit(False)
    for c in PRICE_COLUMNS:
        any_null = any_null | F.col(c).isNull()
        nonpos = nonpos | F.coalesce(F.col(c) <= 0, F.lit(False))
    late = epoch_seconds("ingested_at") >= utc_midnight_seconds(F.date_add("date", LATE_AFTER_DAYS))
    weekend = F.dayofweek("date").isin(1, 7)
    inverted = F.coalesce(F.col("high") < F.col("low"), F.lit(False))
    return [
        any_null.cast("long").alias("null_rows"),
        nonpos.cast("long").alias("nonpositive_rows"),
        inverted.cast("long").alias("inverted_rows"),
        F.coalesce(late, F.lit(False)).cast("long").alias("late_rows"),
        weekend.cast("long").alias("weekend_rows"),
    ]


FLAG_NAMES = ("null_rows", "nonpositive_rows", "inverted_rows", "late_rows", "weekend_rows")
REPORT_COLUMNS = ("row_count", "repeat_rows", "restated_dates", *FLAG_NAMES)


def per_date_faults(prices: DataFrame, key: Sequence[str] = ("exchange", "code")) -> DataFrame:
    """First stage: per series and date, row count, distinct price tuples and fault sums.

    Grouping by date first keeps a series whose bars are re-sent many times a
    day from landing in one task: partial aggregation collapses the copies
    before the shuffle.
    """
    flagged = prices.select(*key, "date", F.struct(*PRICE_COLUMNS).alias("_prices"), *row_flags())
    return flagged.groupBy(*key, "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("_prices").alias("versions"),
        *[F.sum(c).alias(c) for c in FLAG_NAMES],
    )


def fault_report(per_date: DataFrame, key: Sequence[str] = ("exchange", "code")) -> DataFrame:
    """Second stage: per series totals. ``repeat_rows`` counts rows beyond one per date."""
    return per_date.groupBy(*key).agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.count(F.lit(1))).alias("repeat_rows"),
        F.sum((F.col("versions") > 1).cast("long")).alias("restated_dates"),
        *[F.sum(c).alias(c) for c in FLAG_NAMES],
    ).select(*key, *[F.col(c).cast("long").alias(c) for c in REPORT_COLUMNS])
