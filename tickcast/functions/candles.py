"""Candle geometry as column expressions over ``open``, ``high``, ``low``, ``close``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(name: str, prefix: str = "") -> Column:
    return F.col(f"{prefix}{name}")


def is_green(prefix: str = "") -> Column:
    """A candle is green when it closes at or above its open."""
    return _c("close", prefix) >= _c("open", prefix)


def colour(prefix: str = "") -> Column:
    return F.when(is_green(prefix), F.lit("G")).otherwise(F.lit("R"))


def body(prefix: str = "") -> Column:
    return F.abs(_c("close", prefix) - _c("open", prefix))


def upper_wick(prefix: str = "") -> Column:
    return _c("high", prefix) - F.greatest(_c("open", prefix), _c("close", prefix))


def lower_wick(prefix: str = "") -> Column:
    return F.least(_c("open", prefix), _c("close", prefix)) - _c("low", prefix)


def movement(prefix: str = "") -> Column:
    """Signed real-body change ``close / open - 1``; null when open is 0."""
    return F.try_divide(_c("close", prefix), _c("open", prefix)) - F.lit(1.0)


def close_open(prefix: str = "") -> Column:
    return F.try_divide(_c("close", prefix), _c("open", prefix))


def high_low(prefix: str = "") -> Column:
    return F.try_divide(_c("high", prefix), _c("low", prefix))


def shape_columns(prefix: str = "") -> list[Column]:
    return [
        colour(prefix).alias("colour"),
        body(prefix).alias("body"),
        upper_wick(prefix).alias("upper_wick"),
        lower_wick(prefix).alias("lower_wick"),
        movement(prefix).alias("movement"),
        close_open(prefix).alias("close_open"),
        high_low(prefix).alias("high_low"),
    ]
