"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickcast.session import stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source, and no document, is taken more often than this.
MOST_COPIES = 3
#: Steps in which the edge for one more copy can be set.
DRAW_BINS = 4096


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source of ``sized(source, size)``.

    Targets share the size of the whole input by weight. A source whose share
    exceeds ``most_copies`` times its size stops there, and the excess goes to
    the others by weight until no share is too large. The windows below run
    over one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    place = F.row_number().over(by_name) - 1
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("place", place)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))) \
                     .withColumn("limit", F.col("source_size") * most_copies)
    # Size per unit of weight, if exactly the sources before this one stop at their limits.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(by_limit), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0)))
    sources = sources.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return sources.withColumn("level", F.max(fits).over(everything)).select(
        "source", "source_size", F.least(F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target"))


def draws(documents: DataFrame, seed: int) -> DataFrame:
    """``documents`` with ``_bin``, one of ``DRAW_BINS`` equally likely numbers, from seed, id and text."""
    hashed = F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"))
    return documents.withColumn("_bin", F.pmod(hashed, F.lit(DRAW_BINS)).cast("int"))


def size_class(size: str = "size") -> Column:
    """Binary digits of a number of words; 0 for none."""
    return F.ceil(F.log2(F.col(size) + 1)).cast("int")


def _edges(bins: pd.DataFrame) -> pd.DataFrame:
    """For one source, the bin below which each size class gives one more copy.

    The longest documents are settled first. What they miss or exceed is made up
    by shorter ones, so that the sum ends within a few words of the target.
    """
    share, due, edges = bins["missing"].iloc[0] / max(bins["words"].sum(), 1), 0.0, {}
    for size, own in sorted(bins.groupby("class"), key=lambda group: -group[0]):
        own = own.sort_values("_bin")
        taken = np.concatenate([[0], np.cumsum(own["words"])])
        due += share * taken[-1]
        k = int(np.abs(taken - due).argmin())
        due -= taken[k]
        edges[int(size)] = 0 if k == 0 else int(own["_bin"].iloc[k - 1]) + 1
    return pd.DataFrame({"source": [bins["source"].iloc[0]], "edges": [edges]})


def source_plan(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often each source's documents are taken, from ``documents(source, size, _bin)``.

    The repetition rate is target over size: every document is taken
    floor(rate) times (``whole``), and once more if its draw lies below an edge
    near the fraction. A single edge would miss the target of a small source
    widely, since documents differ much in length; each size class therefore has
    its own (``edges``).
    """
    targets = source_targets(documents, weights, most_copies).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1)).cast("int")) \
        .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size")).withColumnRenamed("source", "_source")
    # At most one row for each source, size class and bin, however many documents it has.
    bins = documents.filter("size > 0").groupBy("source", size_class().alias("class"), "_bin").agg(F.sum("size").alias("words"))
    edges = bins.join(targets.select("_source", "missing"), F.col("source").eqNullSafe(F.col("_source"))) \
                .groupBy("source").applyInPandas(_edges, "source string, edges map<int,int>")
    return targets.join(edges, F.col("source").eqNullSafe(F.col("_source")), "left") \
                  .select("_source", "source_size", "target", "whole", "edges")


def _taken(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """``drawn(source, size, _bin)`` with its source's plan and the whole ``copies`` taken of each row."""
    extra = F.col("_bin") < F.col("edges")[size_class()]
    return drawn.join(plan, F.col("source").eqNullSafe(F.col("_source"))) \
                .withColumn("copies", F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int"))


def mixture(documents: DataFrame, seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id``, its ``size`` in words, its source's size and target, and words ``taken``.

    These are the words of the copies that ``repeated_documents`` returns. Null
    text has no words; a null source is a source of its own, last in order.
    Rows that are equal in id and text are taken alike; a second run takes the same words.
    """
    sized = stored(draws(documents.select("doc_id", "text", "source"), seed)
                   .select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count().alias("size"), "_bin"), "sizes")
    return _taken(sized, source_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def repeated_documents(documents: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed corpus itself: each document as many times as it is taken, with its own columns.

    The documents of a source without any words pass once.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    drawn = draws(documents.select("doc_id", "text", "source", row), seed).select("source", word_count().alias("size"), "_bin", "row")
    plan = source_plan(stored(drawn.drop("row"), "sizes"))
    return _taken(drawn, plan).filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
