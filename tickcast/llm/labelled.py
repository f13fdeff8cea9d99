"""Bounded samples of labelled documents to train classifiers on, and the documents held out from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of all documents that no model learns from, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def bounded_sample(labelled: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows at most, chosen by the hash of their key: every row while there are fewer."""
    total = labelled.count()
    if total <= most:
        return labelled
    share = int(most / total * (1 << 32))
    return labelled.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 32)) < share)


def bounded_sample_of_each(labelled: DataFrame, group: str, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows at most of each value of ``group``, chosen by the hash of their key.

    A rare value thus keeps all of its rows, however many the others have. The
    values must be few, as languages are: one number for each is sent to all tasks.
    """
    counts = labelled.groupBy(group).agg(F.count("*").alias("_rows"))
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 32)) / (1 << 32)
    return labelled.join(F.broadcast(counts), group).filter(place * F.col("_rows") < most).select(*labelled.columns)
