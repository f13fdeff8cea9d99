"""Resumable walk-forward backtests that save scores into the forecast store.

A run scores its as-of dates in blocks. After a block's scores are merged into
the store, one journal row per completed date is appended to a journal table
beside the store. A restarted run reads the journal, skips the completed dates
and rewrites any date that was only partly written, so the store ends as if
the run had never stopped. Each block is one Spark job over all its dates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast.config import RunSettings
from tickcast.operators.store import scores_to_store_rows
from tickcast.plans.models import scored_run
from tickcast.plans.scoring import RunInputs, days_of
from tickcast.plans.store import upsert_scores
from tickcast.sources.tables import Tables, read_if_present

JOURNAL_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("horizons", T.StringType()),
    T.StructField("months", T.IntegerType()),
    *[T.StructField(name, T.StringType()) for name in ("institution", "interest_type", "inflation_type", "inflation_fill")],
    T.StructField("as_of", T.DateType()),
    T.StructField("completed_at", T.TimestampType()),
])


def completed_dates(spark: SparkSession, journal_path: str, settings: RunSettings) -> set[dt.date]:
    """As-of dates that a run with these settings has already saved in full.

    A run for one code, or with other horizons, months or rates, completes no date for any other run.

    The journal holds one row per completed date, so this is a small set.
    """
    journal = read_if_present(spark, journal_path, JOURNAL_SCHEMA)
    if journal is None:
        return set()
    for name, value in run_scope(settings).items():
        journal = journal.filter(F.col(name).eqNullSafe(F.lit(value)))
    return {r.as_of for r in journal.select("as_of").distinct().collect()}


def run_scope(settings: RunSettings) -> dict:
    """What a journaled date is complete for."""
    return {"model": settings.model, "exchange": settings.exchange, "index_name": settings.index_name,
            "code": settings.code, "horizons": ",".join(map(str, settings.horizons)), "months": settings.months,
            "institution": settings.institution, "interest_type": settings.interest_type,
            "inflation_type": settings.inflation_type, "inflation_fill": settings.inflation_fill}


def _blocks(days: list[dt.date], size: int) -> list[list[dt.date]]:
    """Runs of consecutive days, each cut into blocks of at most ``size`` days."""
    out, cur = [], []
    for d in days:
        if cur and ((d - cur[-1]).days != 1 or len(cur) >= size):
            out.append(cur)
            cur = []
        cur.append(d)
    if cur:
        out.append(cur)
    return out


def save_block(spark: SparkSession, tables: Tables, settings: RunSettings, days: list[dt.date],
               store_path: str, journal_path: str, updated_at=None) -> None:
    """Score ``days`` (consecutive) in one job, merge them into the store, then journal them."""
    s = replace(settings, start=days[0], end=days[-1])
    stamp = updated_at if updated_at is not None else F.current_timestamp()
    rows = scores_to_store_rows(scored_run(RunInputs(tables, s), s.model, models_path=f"{journal_path}_models"), stamp)
    scope = ["exchange", "index_name", "model", "as_of", *(["code"] if s.code else [])]
    upsert_scores(spark, rows, store_path, replace=scope)
    journal = spark.createDataFrame(
        [(*run_scope(s).values(), d) for d in days],
        T.StructType([f for f in JOURNAL_SCHEMA if f.name != "completed_at"]),
    ).withColumn("completed_at", F.current_timestamp())
    journal.write.mode("append").parquet(journal_path)


def run_walk_forward(spark: SparkSession, tables: Tables, settings: RunSettings, store_path: str,
                     journal_path: str, block_days: int = 7, max_blocks: int | None = None) -> list[dt.date]:
    """Score every as-of date of ``settings`` not yet journaled; return the dates scored now.

    ``max_blocks`` stops after that many blocks (a bounded run that a later
    call resumes). A model that goes on from day to day is kept beside the journal.
    """
    done = completed_dates(spark, journal_path, settings)
    todo = [d for d in days_of(settings) if d not in done]
    scored = []
    for i, block in enumerate(_blocks(todo, block_days)):
        if max_blocks is not None and i >= max_blocks:
            break
        save_block(spark, tables, settings, block, store_path, journal_path)
        scored.extend(block)
    return scored


def flatten_run(store: DataFrame, settings: RunSettings) -> DataFrame:
    """Stored rows of the run's model and dates, one row per code, as-of date and period."""
    rows = store.filter((F.col("model") == settings.model)
                        & F.col("as_of").between(F.lit(settings.start), F.lit(settings.end)))
    e = rows.select("code", "as_of", F.explode("periods").alias("period", "_v"))
    return e.select("code", "as_of", "period", *[F.col("_v").getField(c).alias(c) for c in
                                                  ("target_date", "index_return", "security_return", "score")])
