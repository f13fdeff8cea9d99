"""Candle operators over whole tables of traded bars (no calendar filling)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions import candles as cf
from tickcast.functions.patterns import pattern_name

DEPTH = 4  # preceding bars a pattern looks at


def candle_shapes(bars: DataFrame, key: Sequence[str] = ("exchange", "code")) -> DataFrame:
    """Colour, body, wicks, movement and price ratios of each bar."""
    return bars.select(*key, "date", *cf.shape_columns())


def colour_counts(bars: DataFrame, key: Sequence[str] = ("exchange", "code")) -> DataFrame:
    """Reds and greens among the four bars before each bar of a series."""
    w = Window.partitionBy(*key).orderBy("date").rowsBetween(-DEPTH, -1)
    green = cf.is_green()
    return bars.select(
        *key, "date",
        F.count_if(~green).over(w).cast("int").alias("reds"),
        F.count_if(green).over(w).cast("int").alias("greens"),
    )


def with_history(bars: DataFrame, key: Sequence[str] = ("exchange", "code")) -> DataFrame:
    """Add ``o1..o4 h1..h4 l1..l4 c1..c4`` (the four preceding bars) and ``reds``/``greens``.

    One window partitioned by series; Catalyst collapses all lags and counts
    into a single Window operator over one sort.
    """
    w = Window.partitionBy(*key).orderBy("date")
    wc = w.rowsBetween(-DEPTH, -1)
    green = cf.is_green()
    cols = [F.col(c) for c in bars.columns]
    cols += [F.col("open").alias("o0"), F.col("high").alias("h0"),
             F.col("low").alias("l0"), F.col("close").alias("c0")]
    for k in range(1, DEPTH + 1):
        cols += [F.lag("open", k).over(w).alias(f"o{k}"), F.lag("high", k).over(w).alias(f"h{k}"),
                 F.lag("low", k).over(w).alias(f"l{k}"), F.lag("close", k).over(w).alias(f"c{k}")]
    cols += [F.count_if(~green).over(wc).cast("int").alias("reds"),
             F.count_if(green).over(wc).cast("int").alias("greens")]
    return bars.select(*cols)


def classify_candles(bars: DataFrame, rules: str = "literal",
                     key: Sequence[str] = ("exchange", "code")) -> DataFrame:
    """Name of the pattern each bar completes under ``rules`` (``literal`` or ``corrected``)."""
    return with_history(bars, key).select(*key, "date", pattern_name(rules).alias("pattern"))
