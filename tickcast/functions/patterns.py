"""Candlestick pattern predicates as boolean column expressions.

A bar is classified from itself (bar 0) and its four preceding traded bars
(bars 1 to 4, bar 4 the oldest). The input row carries, for ``k`` in 0..4,
columns ``o{k} h{k} l{k} c{k}`` (prices), and ``reds`` / ``greens``: how many
of bars 1..4 are red / green.

Two rule sets exist. ``literal`` keeps the rules exactly as first defined,
including their known slips: falling three asks red candles for a movement
above +5%, and soldiers and crows compare the oldest open with a later close.
``corrected`` takes movements in absolute value in the two "three" patterns
and compares each open with the previous close in soldiers and crows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names in the order they are tested; the first that holds labels the bar.
PATTERN_ORDER = (
    "fallingThree", "risingThree", "hammer", "inverseHammer", "bullishEngulfing",
    "piercingLine", "morningStar", "threeWhiteSoldiers", "hangingMan", "shootingStar",
    "bearishEngulfing", "eveningStar", "threeBlackCrows", "darkCloudCover",
)

RULE_SETS = ("literal", "corrected")


def o(k): return F.col(f"o{k}")
def h(k): return F.col(f"h{k}")
def lo(k): return F.col(f"l{k}")
def c(k): return F.col(f"c{k}")
def g(k): return c(k) >= o(k)
def m(k): return c(k) / o(k) - F.lit(1.0)
def am(k): return F.abs(m(k))


def _up() -> Column:
    return h(0) - F.greatest(o(0), c(0))


def _dn() -> Column:
    return F.least(o(0), c(0)) - lo(0)


def _body() -> Column:
    return F.abs(c(0) - o(0))


def predicates(rules: str = "literal") -> dict[str, Column]:
    """Boolean column per pattern name, for the given rule set."""
    if rules not in RULE_SETS:
        raise ValueError(f"rules must be one of {RULE_SETS}")
    fixed = rules == "corrected"
    mv = am if fixed else m
    reds, greens = F.col("reds"), F.col("greens")
    up, dn, bd = _up(), _dn(), _body()

    falling_three = (
        ~g(4) & (mv(4) > 0.05) & g(3) & g(2) & g(1)
        & (F.greatest(c(3), c(2), c(1)) <= o(4)) & (F.greatest(h(3), h(2), h(1)) <= h(4))
        & (F.greatest(mv(3), mv(2), mv(1)) < 0.03)
        & (o(2) >= o(3)) & (c(2) >= c(3)) & (o(1) >= o(2)) & (c(1) >= c(2))
        & ~g(0) & (c(0) <= o(3)) & (lo(0) <= lo(3)) & (mv(0) > 0.05)
    )
    rising_three = (
        g(4) & (mv(4) > 0.05) & ~g(3) & ~g(2) & ~g(1)
        & (F.least(c(3), c(2), c(1)) >= o(4)) & (F.least(lo(3), lo(2), lo(1)) >= lo(4))
        & (F.greatest(mv(3), mv(2), mv(1)) < 0.03)
        & (o(2) <= o(3)) & (c(2) <= c(3)) & (o(1) <= o(2)) & (c(1) <= c(2))
        & g(0) & (c(0) >= o(3)) & (h(0) >= h(3)) & (mv(0) > 0.05)
    )
    if fixed:
        soldiers_opens = (o(1) >= c(2) * 0.99) & (o(0) >= c(1) * 0.99)
        crows_opens = (o(1) <= c(2) * 0.99) & (o(0) <= c(1) * 0.99)
    else:
        soldiers_opens = (o(2) >= c(1) * 0.99) & (o(0) >= c(2) * 0.99)
        crows_opens = (o(2) <= c(1) * 0.99) & (o(0) <= c(2) * 0.99)

    return {
        "fallingThree": falling_three,
        "risingThree": rising_three,
        "hammer": g(0) & (up < dn) & (up < bd) & (bd < dn) & (reds >= 2),
        "inverseHammer": g(0) & (up > dn) & (dn < bd) & (bd < up) & (reds >= 2),
        "bullishEngulfing": g(0) & ~g(1) & (o(0) < o(1)) & (c(0) > o(1)) & (reds >= 2),
        "piercingLine": g(0) & ~g(1) & (am(0) > 0.05) & (am(1) > 0.05)
        & (o(0) < c(1)) & (c(0) > (o(1) + c(1)) / 2),
        "morningStar": g(0) & ~g(1) & ~g(2) & (am(0) > 0.05) & (am(2) > 0.05)
        & (am(1) < 0.01) & (reds >= 2),
        "threeWhiteSoldiers": g(0) & g(1) & g(2) & (am(0) > 0.06) & (am(2) > 0.04)
        & (am(1) > 0.02) & soldiers_opens,
        "hangingMan": ~g(0) & (up < dn) & (up < bd) & (bd < dn) & (greens >= 2),
        "shootingStar": ~g(0) & (up > dn) & (dn < bd) & (bd < up) & (greens >= 2),
        "bearishEngulfing": ~g(0) & g(1) & (o(0) > o(1)) & (c(0) < o(1)) & (greens >= 2),
        "eveningStar": ~g(0) & g(1) & g(2) & (am(0) > 0.05) & (am(2) > 0.05)
        & (am(1) < 0.01) & (greens >= 2),
        "threeBlackCrows": ~g(0) & ~g(1) & ~g(2) & (am(0) > 0.06) & (am(2) > 0.04)
        & (am(1) > 0.02) & crows_opens,
        "darkCloudCover": ~g(0) & g(1) & (am(0) > 0.05) & (am(1) > 0.05)
        & (o(0) > h(1)) & (c(0) < (o(1) + c(1)) / 2),
    }


def pattern_name(rules: str = "literal") -> Column:
    """Name of the first pattern that holds, else null; null too without four preceding bars."""
    preds = predicates(rules)
    expr = None
    for name in PATTERN_ORDER:
        cond = F.coalesce(preds[name], F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(o(4).isNull(), F.lit(None).cast("string")).otherwise(expr)
