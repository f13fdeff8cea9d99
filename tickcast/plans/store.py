"""Jobs over the forecast store: lookups, upserts, compaction and reports."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.functions.dates import date_lit
from tickcast.operators.store import STORE_COLUMNS, flatten_periods, latest_per_key, merge_by_key
from tickcast.plans import standard
from tickcast.plans.scoring import active_universe
from tickcast.session import scratch_path
from tickcast.sources.schemas import FORECAST_KEY, FORECAST_SCORES
from tickcast.sources.tables import Tables, read_if_present

STORE_PARTITION = "as_of"


def flatten_stored_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store flattened to one row per stored row and period; nothing filtered or de-duplicated."""
    store = Tables(spark, base_dir).forecast_scores
    return flatten_periods(store, STORE_COLUMNS[:-1])


def compact_forecast_store(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish a copy of the store with one row per key, the latest save, and return it.

    Retried and superseded rows are left out. See :func:`publish_store` for ``root``.
    """
    root = root or scratch_path(spark, "published_scores")
    publish_store(latest_per_key(Tables(spark, base_dir).forecast_scores), root)
    return published_store(spark, root)


PUBLISHED = "path string, published_at timestamp"


def publish_store(store: DataFrame, root: str) -> None:
    """Write a store below ``root`` and, once it is complete, make it the one that readers get.

    Earlier copies stay as they are, so a running reader loses nothing.
    """
    path = os.path.join(root, f"copy-{uuid.uuid4().hex[:12]}")
    store.write.partitionBy(STORE_PARTITION).parquet(path)
    published = store.sparkSession.createDataFrame([(path,)], "path string").withColumn("published_at", F.current_timestamp())
    published.write.mode("append").parquet(os.path.join(root, "published"))


def published_store(spark: SparkSession, root: str) -> DataFrame:
    """The store published last below ``root``."""
    published = spark.read.schema(PUBLISHED).parquet(os.path.join(root, "published"))
    path = published.agg(F.max_by("path", "published_at")).first()[0]
    return spark.read.schema(FORECAST_SCORES).parquet(path).select(*STORE_COLUMNS)


def top_forecast_scores(spark: SparkSession, base_dir: str, model: str = "ridge", period: str = "10D",
                        k: int = 10) -> DataFrame:
    """Per index and as-of date, the ``k`` securities with the highest stored score for ``period``.

    The rank filter lets Spark cut each group to ``k`` rows before the shuffle
    (a partial window group limit), so a date with many securities never
    gathers them all in one task.
    """
    store = Tables(spark, base_dir).forecast_scores.filter(F.col("model") == F.lit(model))
    with_score = store.select("exchange", "index_name", "code", "as_of", "updated_at",
                              F.col("periods").getItem(period).getField("score").alias("_score"))
    latest = with_score.groupBy("exchange", "index_name", "code", "as_of").agg(
        F.max(F.struct("updated_at", "_score")).alias("_l"))
    scored = latest.select("exchange", "index_name", "code", "as_of", F.col("_l._score").alias("score")) \
        .filter(F.col("score").isNotNull())
    w = Window.partitionBy("exchange", "index_name", "as_of").orderBy(F.desc("score"), F.asc("code"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("exchange", "index_name", "as_of", F.col("rank").cast("int").alias("rank"),
                         "code", "score")


def missing_forecasts(spark: SparkSession, base_dir: str, exchange: str = standard.EXCHANGE,
                      model: str = "ridge", start=dt.date(2020, 11, 1), end=dt.date(2020, 11, 30)) -> DataFrame:
    """Active codes of an exchange with no stored forecast of ``model`` on a day of the range."""
    t = Tables(spark, base_dir)
    grid = active_universe(t.securities, exchange).select(
        "code", F.explode(F.sequence(date_lit(start), date_lit(end))).alias("as_of"))
    stored = t.forecast_scores.filter(
        (F.col("exchange") == F.lit(exchange)) & (F.col("model") == F.lit(model))
        & F.col("as_of").between(date_lit(start), date_lit(end))).select("code", "as_of")
    return grid.join(stored, ["code", "as_of"], "left_anti")


def upsert_scores(spark: SparkSession, batch: DataFrame, store_path: str, staging_root: str | None = None,
                  replace: Sequence[str] = ()) -> None:
    """Merge ``batch`` (one row per key) into the Parquet store at ``store_path``.

    Only the store partitions (as-of dates) the batch touches are read and
    rewritten. The merged partitions are first written to a staging folder
    (under the shared checkpoint folder by default), then moved into the store
    with a dynamic partition overwrite, so a failure while merging leaves the
    store as it was. This assumes a single writer per store.

    With ``replace``, every stored row that agrees with some row of the batch in
    these columns goes, even if the batch has no row of its key; all others stay.
    """
    from tickcast.session import shared_dir

    batch = batch.select(*STORE_COLUMNS)
    staging = os.path.join(staging_root or shared_dir(spark), f"upsert-{uuid.uuid4().hex[:12]}")
    old = read_if_present(spark, store_path, FORECAST_SCORES)
    if old is not None:
        # Only the partitions the batch touches; the semi join on the partition
        # column lets dynamic partition pruning skip the others at scan time.
        touched = batch.select(STORE_PARTITION).distinct()
        old = old.join(F.broadcast(touched), STORE_PARTITION, "left_semi")
        if replace:
            old = old.join(batch.select(*replace).distinct(), list(replace), "left_anti").select(*STORE_COLUMNS)
        merged = merge_by_key(old, batch)
    else:
        merged = batch
    merged.write.mode("overwrite").partitionBy(STORE_PARTITION).parquet(staging)
    staged = spark.read.schema(FORECAST_SCORES).parquet(staging)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(STORE_PARTITION).parquet(store_path))


def merged_store(store: DataFrame, batch: DataFrame) -> DataFrame:
    """The store after merging ``batch`` into it, as a DataFrame (no write)."""
    return merge_by_key(store.select(*STORE_COLUMNS), batch.select(*STORE_COLUMNS), FORECAST_KEY)


# Expected-result SQL (DuckDB dialect) stating what the store jobs return.

FLATTEN_STORED_SCORES_SQL = """
SELECT exchange, index_name, code, isin, as_of, model, updated_at,
       e.key AS period, e.value.target_date AS target_date, e.value.index_return AS index_return,
       e.value.security_return AS security_return, e.value.score AS score
FROM (SELECT *, unnest(map_entries(periods)) AS e FROM forecast_scores)
"""

COMPACT_FORECAST_STORE_SQL = """
SELECT exchange, index_name, code, isin, as_of, model, updated_at, periods FROM (
  SELECT *, row_number() OVER (PARTITION BY exchange, index_name, code, isin, as_of, model
                               ORDER BY updated_at DESC) AS rn
  FROM forecast_scores
) WHERE rn = 1
"""

TOP_FORECAST_SCORES_SQL = """
WITH latest AS (
  SELECT exchange, index_name, code, as_of, periods['10D'].score AS score,
         row_number() OVER (PARTITION BY exchange, index_name, code, as_of
                            ORDER BY updated_at DESC, periods['10D'].score DESC NULLS LAST) AS rn
  FROM forecast_scores WHERE model = 'ridge'
), ranked AS (
  SELECT exchange, index_name, as_of, code, score,
         row_number() OVER (PARTITION BY exchange, index_name, as_of ORDER BY score DESC, code) AS rank
  FROM latest WHERE rn = 1 AND score IS NOT NULL
)
SELECT exchange, index_name, as_of, rank::INTEGER AS rank, code, score FROM ranked WHERE rank <= 10
"""

MISSING_FORECASTS_SQL = """
WITH u AS (SELECT DISTINCT code FROM securities WHERE exchange = 'ZQX' AND status = 'Active'),
d AS (SELECT unnest(generate_series(DATE '2020-11-01', DATE '2020-11-30', INTERVAL 1 DAY))::DATE AS as_of)
SELECT u.code, d.as_of FROM u, d
WHERE NOT EXISTS (SELECT 1 FROM forecast_scores f WHERE f.exchange = 'ZQX' AND f.model = 'ridge'
                  AND f.code = u.code AND f.as_of = d.as_of)
"""
