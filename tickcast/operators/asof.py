"""As-of lookups: the value of a series' latest bar on or before a probe date.

Implemented without a range join: probe rows are unioned into the bar rows of
the same series and the latest bar value is carried forward over a window
ordered by date. Cost is one sort of bars plus probes per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_on_or_before(bars: DataFrame, probes: DataFrame, key: Sequence[str], value: str = "close",
                        probe_date: str = "probe_date") -> DataFrame:
    """Add ``value`` of the latest bar with date <= ``probe_date`` to each probe row (null if none).

    ``probes`` carries ``key``, ``probe_date`` and any other columns, which are kept.
    Also adds ``last_bar_date``, the series' last bar date, so callers can
    stop at the end of a series.
    """
    key = list(key)
    extra = [c for c in probes.columns if c not in key and c != probe_date]
    packed = F.struct(*extra) if extra else F.lit(None).cast("int")
    p = probes.select(*key, F.col(probe_date).alias("_d"), F.lit(1).alias("_is_probe"),
                      F.lit(None).cast("double").alias("_v"), packed.alias("_p"))
    b = bars.select(*key, F.col("date").alias("_d"), F.lit(0).alias("_is_probe"),
                    F.col(value).cast("double").alias("_v"),
                    F.lit(None).cast(p.schema["_p"].dataType).alias("_p"))
    both = b.unionByName(p)
    w = Window.partitionBy(*key).orderBy("_d", "_is_probe")
    carried = F.last("_v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    last_bar = F.max(F.when(F.col("_is_probe") == 0, F.col("_d"))).over(Window.partitionBy(*key))
    out = both.select(*key, "_d", "_is_probe", "_p", carried.alias(value), last_bar.alias("last_bar_date"))
    out = out.filter(F.col("_is_probe") == 1)
    cols = [*key, F.col("_d").alias(probe_date)] + [F.col("_p").getField(c).alias(c) for c in extra]
    return out.select(*cols, value, "last_bar_date")
