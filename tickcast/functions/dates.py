"""Date helpers as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first rate dates, with unpadded day or month allowed ("3-2-2017").
DAY_FIRST = "d-M-yyyy"
# ISO rate dates, also accepting unpadded parts.
ISO = "yyyy-M-d"


def parse_date(col: Column | str, fmt: str) -> Column:
    """Parse text to a date; unparsable text becomes null instead of failing the job."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(F.trim(c), fmt)


def format_date(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd")


def period_label(horizon: Column | str) -> Column:
    """Horizon ``10`` becomes the period key ``'10D'``."""
    c = F.col(horizon) if isinstance(horizon, str) else horizon
    return F.concat(c.cast("string"), F.lit("D"))


def window_start(as_of: dt.date, window_days: int) -> dt.date:
    return as_of - dt.timedelta(days=window_days)


def date_lit(d) -> Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d).cast("date")


def calendar(spark, start, end, name: str = "date"):
    """One row per day of ``[start, end]`` (a small driver-built range of dates)."""
    return spark.range(1).select(
        F.explode(F.sequence(date_lit(start), date_lit(end))).alias(name)
    )


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)


def utc_midnight_seconds(d: Column | str) -> Column:
    """Seconds since the epoch of 00:00 UTC on a date, independent of the session time zone."""
    c = F.col(d) if isinstance(d, str) else d
    return F.unix_date(c).cast("long") * F.lit(86400)
