"""Validation and de-duplication of stored daily bars.

Stores re-send bars: the same (series, date) can arrive many times, and one
hot security can hold a large share of all rows. De-duplication is therefore a
``groupBy`` with a ``min`` over a struct led by ``row_id``: Spark aggregates
partially inside each input partition before the shuffle, so a hot key sends
at most one row per partition across the network instead of all its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_COLUMNS = ("open", "high", "low", "close")

SECURITY_KEY = ("exchange", "code")
INDEX_KEY = ("exchange", "index_name")


def usable_condition() -> Column:
    """All four prices present and positive (a zero or negative price is a broken bar)."""
    cond = F.lit(True)
    for c in PRICE_COLUMNS:
        cond = cond & F.col(c).isNotNull() & (F.col(c) > 0)
    return cond


def valid_condition() -> Column:
    """Usable and with a high that is not below the low."""
    return usable_condition() & (F.col("high") >= F.col("low"))


def usable(df: DataFrame) -> DataFrame:
    return df.filter(usable_condition())


def valid(df: DataFrame) -> DataFrame:
    return df.filter(valid_condition())


def failure_reason() -> Column:
    """First failing check of a stored bar, or null when it passes all of them."""
    any_null = F.lit(False)
    nonpos = F.lit(False)
    for c in PRICE_COLUMNS:
        any_null = any_null | F.col(c).isNull()
        nonpos = nonpos | (F.col(c) <= 0)
    return (
        F.when(any_null, F.lit("null_price"))
        .when(nonpos, F.lit("nonpositive_price"))
        .when(F.col("high") < F.col("low"), F.lit("high_below_low"))
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: str = "row_id",
                  count_as: str | None = None) -> DataFrame:
    """Keep, per key, the row with the lowest ``order`` value (a unique column).

    A partial-then-final aggregation (``min_by`` of the other columns), which
    tolerates keys holding a large share of all rows and works for any column
    type, maps included. With ``count_as`` the number of rows of each key is
    added under that name.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    aggs = [F.min(order).alias(order)]
    if rest:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_first"))
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys or c == order else F.col("_first").getField(c).alias(c)
            for c in df.columns]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def clean_security_bars(prices: DataFrame, require_order: bool = False) -> DataFrame:
    """One usable bar per (exchange, code, date): the first stored one.

    With ``require_order`` a bar must also have high >= low, as the ingest job demands.
    """
    good = valid(prices) if require_order else usable(prices)
    return first_per_key(good, [*SECURITY_KEY, "date"])


def clean_index_bars(levels: DataFrame, require_order: bool = False) -> DataFrame:
    good = valid(levels) if require_order else usable(levels)
    return first_per_key(good, [*INDEX_KEY, "date"])
