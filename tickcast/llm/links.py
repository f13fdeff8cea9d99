"""Connected groups of a graph given by its edges, found with joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.session import stored


def connected_groups(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that its links reach, for every node of ``edges(a, b)``.

    Each turn relinks every node's larger neighbours to its smallest neighbour
    and then its smaller ones likewise, until nothing changes: a number of turns
    that grows with the logarithm of the group, whatever its shape. A node with
    very many links costs no more, since minima are combined before the shuffle
    and only the large side of the join grows. Turns are written to the shared
    folder. Nodes may have any type that sorts; null ends and loops are ignored.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
                 .filter("a is not null and b is not null and a <> b").distinct()
    links = stored(links, "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _relink(both, larger=True)
        links = stored(_relink(links, larger=False), "links")
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _relink(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to the smallest of it and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = links.join(least, "a")
    if larger:
        out = moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")) \
                   .unionByName(least.select("a", F.col("m").alias("b")))
    return out.filter("a <> b").distinct()
