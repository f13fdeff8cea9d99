"""Near-duplicate embeddings: every pair of vectors with one label whose cosine reaches a threshold.

An exact range join in the metric space of angles. *Pivots*, a few vectors of
each large label, part it into cells by the nearest pivot, and large cells are
dealt into blocks. Only a vector whose distance to a cell's pivot is at most the
cell's radius plus the range can have a partner there, by the triangle
inequality; it is sent to the blocks of those cells and to no others. Each pair
of blocks is then compared by itself, in bounded memory. In high dimensions,
where all distances are alike, few cells can be ruled out and the work grows
with the square of a label's size; the result is exact all the same.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.labelled import bounded_sample
from tickcast.llm.links import connected_groups
from tickcast.llm.sending import sent
from tickcast.session import stored

#: Vectors in a block, about; labels with no more are compared as a whole.
BLOCK = 2048
#: Pivots of all labels together, at most.
MOST_PIVOTS = 4096
PLACED = "vec_id long, space string, vector array<double>, cell int, distance double"
SENT = "space string, first int, second int, block int, vec_id long, vector array<double>"


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``space`` (label and dimension) and unit ``vector`` of all vectors that can have links."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>")) \
                     .filter("vec_id is not null and label is not null and embedding is not null").filter(finite)
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
    length = F.sqrt(F.aggregate("v.embedding", F.lit(0.0), lambda total, x: total + x * x))
    return one.withColumn("length", length).filter("length > 0").select(
        "vec_id", F.concat_ws(":", "v.label", F.size("v.embedding")).alias("space"),
        F.transform("v.embedding", lambda x: x / F.col("length")).alias("vector"))


def angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def choose_pivots(vectors: DataFrame, block: int) -> dict[str, np.ndarray]:
    """Pivots of every space that is larger than a block, about one per block."""
    total = vectors.count()
    per = max(block, total // MOST_PIVOTS)
    large = vectors.groupBy("space").count().filter(F.col("count") > per)
    rows = bounded_sample(vectors.join(large.select("space"), "space", "left_semi"), max(total // per, 1), "vec_id").collect()
    pivots: dict[str, list] = {}
    for row in sorted(rows, key=lambda r: r.vec_id):
        pivots.setdefault(row.space, []).append(row.vector)
    return {space: np.array(found) for space, found in pivots.items()}


def place(vectors: DataFrame, pivots: dict[str, np.ndarray]) -> DataFrame:
    """The nearest pivot of each vector and the distance to it; cell 0 where a space has no pivots."""
    received = sent(vectors, pivots)

    def nearest(batches):
        known = received()
        for batch in batches:
            cells, distances = np.zeros(batch.num_rows, np.int32), np.full(batch.num_rows, math.pi)
            spaces = np.array(batch.column("space").to_pylist(), object)
            for space in {*spaces} & {*known}:
                rows = np.flatnonzero(spaces == space)
                to = angles(matrix(batch.column("vector").take(pa.array(rows))), known[space])
                cells[rows], distances[rows] = to.argmin(axis=1), to.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.array(distances)],
                                             names=[*batch.schema.names, "cell", "distance"])

    return vectors.mapInArrow(nearest, PLACED)


def block_pairs(placed: DataFrame, pivots: dict[str, np.ndarray], reach: float, block: int) -> DataFrame:
    """Each vector once for every pair of blocks in which it may have a partner.

    Blocks are numbered through the cells of their space; a pair of a block with itself compares its own vectors.
    """
    sizes = placed.filter(F.col("distance") < math.pi).groupBy("space", "cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius"))
    blocks: dict[str, list[tuple[int, float]]] = {space: [] for space in pivots}
    first = {}
    for row in sizes.orderBy("space", "cell").collect() if pivots else ():
        count = -(-row.n // block)
        first[row.space, row.cell] = (len(blocks[row.space]), count)
        blocks[row.space] += [(row.cell, row.radius)] * count
    received = sent(placed, (pivots, blocks, first))

    def deal(batches):
        known, all_blocks, cell_blocks = received()
        for batch in batches:
            spaces = np.array(batch.column("space").to_pylist(), object)
            ids, cells = batch.column("vec_id").to_numpy(), batch.column("cell").to_numpy()
            for space in {*spaces}:
                rows = np.flatnonzero(spaces == space)
                own = np.zeros(len(rows), np.int32)
                if space not in known:
                    yield sent_rows(batch, rows, own, own, own)
                    continue
                for i, row in enumerate(rows):
                    start, count = cell_blocks[space, int(cells[row])]
                    own[i] = start + ids[row] % count
                to = angles(matrix(batch.column("vector").take(pa.array(rows))), known[space])
                for other, (cell, radius) in enumerate(all_blocks[space]):
                    there = (to[:, cell] <= radius + reach + 1e-9) | (own == other)
                    mine = own[there]
                    yield sent_rows(batch, rows[there], np.minimum(mine, other), np.maximum(mine, other), mine)

    def sent_rows(batch, rows, low, high, own):
        part = batch.take(pa.array(rows))
        return pa.RecordBatch.from_arrays([part.column("space"), *[pa.array(x, pa.int32()) for x in (low, high, own)],
                                           part.column("vec_id"), part.column("vector")],
                                          names=["space", "first", "second", "block", "vec_id", "vector"])

    return placed.mapInArrow(deal, SENT)


def linked(table: pa.Table, cosine: float) -> pa.Table:
    """Number of links of each vector in a pair of blocks, and the smallest vector that its links reach there."""
    ids, block = table.column("vec_id").to_numpy(), table.column("block").to_numpy()
    one, other = table.column("first")[0].as_py(), table.column("second")[0].as_py()
    vectors = matrix(table.column("vector").combine_chunks())
    left, right = np.flatnonzero(block == one), np.flatnonzero(block == other)
    near = vectors[left] @ vectors[right].T >= cosine
    if one == other:
        np.fill_diagonal(near, False)
    links, root = np.zeros(len(ids), np.int64), ids.copy()
    links[left] = near.sum(axis=1)
    links[right] = near.sum(axis=0)
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    near, left, right = near[np.ix_(rows, columns)], left[rows], right[columns]
    before, top = None, np.iinfo(np.int64).max
    while len(rows) and (before is None or (root != before).any()):
        before = root.copy()
        root[right] = np.minimum(root[right], np.where(near, root[left][:, None], top).min(axis=0))
        root[left] = np.minimum(root[left], np.where(near, root[right][None, :], top).min(axis=1))
    found = links > 0
    return pa.table({"vec_id": ids[found], "links": links[found], "root": root[found]})


def vector_links(embeddings: DataFrame, cosine: float = 0.93, block: int = BLOCK) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings(vec_id, embedding, label)``.

    Vectors are linked when labels are equal and their cosine in double
    precision is at least ``cosine``. Null and zero vectors, such with null or
    non-finite components, and rows without a label or an id are linked with
    nothing. Rows that repeat an id are one vector (the smallest by label and
    components) and get the same result.
    """
    vectors = stored(usable_vectors(embeddings), "vectors")
    pivots = choose_pivots(vectors, block)
    placed = place(vectors, pivots)
    pairs = block_pairs(stored(placed, "placed") if pivots else placed, pivots, math.acos(cosine), block)
    found = stored(pairs.groupBy("space", "first", "second").applyInArrow(lambda table: linked(table, cosine), "vec_id long, links long, root long"), "links")
    groups = connected_groups(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links")).join(groups.withColumnRenamed("node", "vec_id"), "vec_id")
    out = embeddings.select(F.col("vec_id").cast("long")).join(counts, "vec_id", "left")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("root", "vec_id").alias("component_id"),
                      F.coalesce(F.coalesce("root", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
