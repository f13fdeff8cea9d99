"""Keyed Parquet tables that streaming batches upsert into.

A batch replaces the rows of the keys it carries. Only the partitions those
keys fall in are read and rewritten, by a dynamic partition overwrite, which
moves finished files in once all are written. A replayed batch (same epoch
after a restart) writes the same result again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.sources.tables import read_if_present

#: Files that the rows of one partition are dealt over, by the hash of their code.
FILES_PER_PARTITION = 8


def stored_partitions(spark: SparkSession, rows: DataFrame, path: str, part: str) -> DataFrame | None:
    """The stored partitions that ``rows`` fall in; None where nothing has been written yet.

    Partitions are days or months, so the list of those touched is bounded by the calendar.
    """
    old = read_if_present(spark, path, rows.schema)
    if old is None:
        return None
    touched = [r[0] for r in rows.select(part).distinct().collect()]
    return old.filter(F.col(part).isin(touched)).select(*rows.columns)


def upsert_keyed(spark: SparkSession, rows: DataFrame, path: str, key: Sequence[str], part: str) -> None:
    """Replace the stored rows of every key in ``rows`` (one row per key) and insert new keys.

    ``part``, the partition column, must be a function of the key, so a key lives in one partition.
    """
    rows = rows.persist()
    old = stored_partitions(spark, rows, path, part)
    merged = rows if old is None else old.join(rows.select(*key), list(key), "left_anti").unionByName(rows)
    merged = merged.repartition(part, F.pmod(F.xxhash64("code"), F.lit(FILES_PER_PARTITION)))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)
    rows.unpersist()


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows to its own epoch folder; a replayed epoch overwrites itself."""
    df.withColumn("epoch", F.lit(int(epoch_id))).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path)
