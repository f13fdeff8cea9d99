"""Streaming maintenance of clean bars, fault counts and candle labels from the bar feed.

The feed is read in arrival order with no lateness cut-off: bars may arrive up
to 60 days after their date and be re-sent many times. What earlier batches
left is kept in Parquet tables only, so nothing grows in memory. Each batch is
reduced to one row per security and date first, then upserted by key or written
to a folder of its own. Both give the same table when a batch is replayed after
a restart, so no row is lost or counted twice.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickcast.operators import candles as co
from tickcast.operators.bars import PRICE_COLUMNS, SECURITY_KEY, failure_reason, usable_condition, valid_condition
from tickcast.operators.quality import FLAG_NAMES, REPORT_COLUMNS, fault_report, row_flags
from tickcast.sources.schemas import SECURITY_PRICES
from tickcast.sources.tables import read_if_present
from tickcast.streaming.tables import stored_partitions, upsert_keyed, write_epoch

CLEAN_COLUMNS = ["row_id", "exchange", "code", "isin", "date", "open", "high", "low", "close", "volume"]
BAR_KEY = [*SECURITY_KEY, "date"]
# Tables are partitioned by month, so a batch rewrites only the few months that its bars are of.
PARTITION = "month"


def bar_feed(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The bar feed as a stream: Parquet files of ``security_prices`` rows in arrival order."""
    return (spark.readStream.schema(SECURITY_PRICES).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and tables (all in shared storage)."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def table(self, name: str) -> str:
        return os.path.join(self.root, name)


def with_month(df: DataFrame, date: str = "date") -> DataFrame:
    return df.withColumn(PARTITION, F.trunc(date, "month"))


def first_good_bars(bars: DataFrame, require_order: bool = True) -> DataFrame:
    """Per (exchange, code, date), the good bar with the lowest row_id.

    Good means all prices present and positive, and with ``require_order`` also high >= low.
    """
    good = bars.filter(valid_condition() if require_order else usable_condition())
    rest = [c for c in CLEAN_COLUMNS if c not in BAR_KEY]
    first = good.groupBy(*BAR_KEY).agg(F.min_by(F.struct(*rest), F.col("row_id")).alias("_b"))
    return first.select(*[F.col(c) if c in BAR_KEY else F.col("_b").getField(c).alias(c) for c in CLEAN_COLUMNS])


def without_resent(spark: SparkSession, bars: DataFrame, path: str) -> DataFrame:
    """Leave out the bars whose security and date has a stored bar with a lower row_id.

    A stored bar with the same row_id is left in: it comes from an interrupted run of the same batch.
    """
    old = stored_partitions(spark, bars, path, PARTITION)
    if old is None:
        return bars
    earlier = bars.select(*BAR_KEY, "row_id").join(old.select(*BAR_KEY, F.col("row_id").alias("_stored")), BAR_KEY) \
        .filter("_stored < row_id")
    return bars.join(earlier.select(*BAR_KEY), BAR_KEY, "left_anti")


def clean_bars_stream(spark: SparkSession, feed: DataFrame, paths: StreamPaths,
                      on_batch=None, trigger_once: bool = True, require_order: bool = True) -> StreamingQuery:
    """Keep the clean bar table current; quarantine bad rows per batch.

    ``on_batch(batch_df, epoch_id, spark)`` runs after each batch's upsert with
    the changed clean bars, for downstream tables (patterns, scores). Without
    ``require_order`` the table keeps every usable bar (high below low allowed),
    as candle labels and scores read them; it is then named ``usable_bars``.
    """
    bars_path, quarantine_path = paths.table(bar_table(require_order)), paths.table("quarantine")

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        bad = batch.select("row_id", *SECURITY_KEY, "date", failure_reason().alias("reason"))
        write_epoch(bad.filter(F.col("reason").isNotNull()), quarantine_path, epoch_id)
        first = with_month(first_good_bars(batch, require_order)).persist()
        changed = without_resent(spark, first, bars_path).persist()
        if not changed.isEmpty():
            upsert_keyed(spark, changed, bars_path, BAR_KEY, PARTITION)
            if on_batch is not None:
                on_batch(changed.drop(PARTITION), epoch_id, spark)
        changed.unpersist()
        first.unpersist()

    query = feed.writeStream.foreachBatch(upsert).option("checkpointLocation", os.path.join(paths.checkpoint, "bars"))
    return (query.trigger(availableNow=True) if trigger_once else query).start()


def bar_table(require_order: bool) -> str:
    return "clean_bars" if require_order else "usable_bars"


def read_clean_bars(spark: SparkSession, paths: StreamPaths, require_order: bool = True) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType([f for f in SECURITY_PRICES.fields if f.name in CLEAN_COLUMNS]
                          + [T.StructField(PARTITION, T.DateType())])
    df = read_if_present(spark, paths.table(bar_table(require_order)), schema)
    return df.select(*CLEAN_COLUMNS) if df is not None else None


def quality_stream(spark: SparkSession, feed: DataFrame, paths: StreamPaths,
                   trigger_once: bool = True) -> StreamingQuery:
    """Keep fault totals per security, date and price version current; the report adds them up.

    Each batch adds its own totals in a folder of its own, which a replayed batch writes again.
    """
    path = paths.table("quality_by_version")

    def add(batch: DataFrame, epoch_id: int) -> None:
        flagged = batch.select(*BAR_KEY, F.struct(*PRICE_COLUMNS).alias("prices"), *row_flags())
        totals = flagged.groupBy(*BAR_KEY, "prices").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in FLAG_NAMES])
        write_epoch(totals, path, epoch_id)

    w = feed.writeStream.foreachBatch(add).option("checkpointLocation", os.path.join(paths.checkpoint, "quality"))
    return (w.trigger(availableNow=True) if trigger_once else w).start()


def quality_report(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The per-security fault report from the streamed totals."""
    totals = spark.read.parquet(paths.table("quality_by_version"))
    sums = [F.sum(c).alias(c) for c in ("rows", *FLAG_NAMES)]
    # A version may have come in several batches.
    versions = totals.groupBy(*BAR_KEY, "prices").agg(*sums)
    per_date = versions.groupBy(*BAR_KEY).agg(F.count(F.lit(1)).alias("versions"), *sums)
    return fault_report(per_date).select(*SECURITY_KEY, *REPORT_COLUMNS)


def relabel_patterns(spark: SparkSession, paths: StreamPaths, rules: str = "literal"):
    """Batch hook: relabel each changed bar and the four bars after it, per affected security.

    A security's labels from its earliest changed date on are recomputed from
    its clean bars (the four earlier bars are read too) and upserted by key.
    """
    labels_path = paths.table("patterns")

    def hook(changed: DataFrame, epoch_id: int, spark_: SparkSession) -> None:
        first_change = changed.groupBy(*SECURITY_KEY).agg(F.min("date").alias("_from"))
        bars = read_clean_bars(spark_, paths, require_order=False)
        affected = bars.join(first_change.select(*SECURITY_KEY), list(SECURITY_KEY), "left_semi")
        labels = co.classify_candles(affected, rules)
        labels = labels.join(first_change, list(SECURITY_KEY)).filter(F.col("date") >= F.col("_from")) \
            .drop("_from")
        upsert_keyed(spark_, with_month(labels), labels_path, BAR_KEY, PARTITION)

    return hook
