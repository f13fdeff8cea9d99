"""Remove lines that an earlier document already holds, and take documents back out again.

An index keeps, for lines that occur more than once, the exact number of documents
that hold them and the first of these. All other lines are only fingerprints in
cuckoo filters, one filter for each shard of the line hashes, so the counts stay
small: a new line is looked up and counted exactly only if its shard's filter
already knows it. Removing documents lowers the counts and frees fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.cuckoo import CuckooFilter
from tickcast.session import stored

#: Shorter lines, in characters, are never removed.
LEAST_CHARACTERS = 10
#: Distinct lines that a shard is planned for; its filter grows if more come.
SHARD_LINES = 100_000
#: A line held by more than one in this many of all references is joined by broadcast, so at most this many are.
HOT_LINES = 10_000
SPACE = b" \t\n\x0b\x0c\r"
KEY = ["line_a", "line_b"]


def line_hash(line: bytes, least: int = LEAST_CHARACTERS) -> bytes | None:
    """128-bit hash of a line without white space at its ends and in lower case (A-Z only); None if too short."""
    import xxhash

    line = line.strip(SPACE).lower()
    if len(line) < 4 * least and len(line.decode()) < least:
        return None
    return xxhash.xxh3_128_digest(line)


def line_references(documents: DataFrame, least: int = LEAST_CHARACTERS) -> DataFrame:
    """``doc_id`` and the hash of every distinct line long enough to be removed, as two integers."""

    def references(batches):
        for batch in batches:
            ids, hashes = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = {line_hash(line, least) for line in (text.as_py() or "").encode().split(b"\n")} - {None}
                ids += [doc_id] * len(found)
                hashes += found
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(np.ascontiguousarray(half)) for half in halves.T)], names=["doc_id", *KEY])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
                    .mapInArrow(references, "doc_id long, line_a long, line_b long")


def _distinct_in_batches(references: DataFrame) -> DataFrame:
    """The lines of ``references``, once for each Arrow batch, and whether the batch holds them ``again``.

    A line of very many documents thus reaches its shard in few rows.
    """

    def distinct(batches):
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in KEY], 1)
            keys, counts = np.unique(keys, axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.ascontiguousarray(k)) for k in keys.T), pa.array(counts > 1)], names=[*KEY, "again"])

    return references.select(*KEY).mapInArrow(distinct, "line_a long, line_b long, again boolean")


def _added(keys: pa.Table, filters: pa.Table) -> pa.Table:
    """Lines of one shard that were known or came twice, and the shard's filter with the others added."""
    known = CuckooFilter(filters.column("filter")[0].as_py() if len(filters) else None)
    lines = np.stack([keys.column(k).to_numpy() for k in KEY], 1)
    lines, place, counts = np.unique(lines, axis=0, return_inverse=True, return_counts=True)
    hashes = lines[:, 0].copy().view(np.uint64)
    found = known.contains(hashes)
    known.add(np.unique(hashes[~found]))
    again = counts > 1
    again[place.ravel()[keys.column("again").to_numpy()]] = True
    return _shard_rows(keys, filters, known, lines[found | again], found[found | again])


def _removed(keys: pa.Table, filters: pa.Table) -> pa.Table:
    """The shard's filter without the lines."""
    known = CuckooFilter(filters.column("filter")[0].as_py() if len(filters) else None)
    known.remove(keys.column("line_a").to_numpy().view(np.uint64))
    return _shard_rows(keys, filters, known, np.zeros((0, 2), np.int64), np.zeros(0, bool))


SHARD_ROWS = "shard long, line_a long, line_b long, found boolean, filter binary"


def _shard_rows(keys, filters, known, lines, found) -> pa.Table:
    """One row for each line and a last one with the filter."""
    shard = (keys if len(keys) else filters).column("shard")[0].as_py()
    n = len(lines)
    return pa.table({"shard": pa.array([shard] * (n + 1), pa.int64()),
                     **{k: pa.array([*lines[:, i].tolist(), None], pa.int64()) for i, k in enumerate(KEY)},
                     "found": pa.array([*found.tolist(), None], pa.bool_()),
                     "filter": pa.array([None] * n + [known.packed()], pa.binary())})


class LineIndex:
    """Lines of a growing and shrinking set of documents.

    ``add`` and ``remove`` take whole documents (``doc_id``, ``text``);
    ``cleaned`` applies the present state. Every step is written to the shared folder.
    """

    def __init__(self, least: int = LEAST_CHARACTERS):
        self.least = least
        self.log: DataFrame | None = None      # doc_id, line, change: 1 for a document added, -1 for one removed
        self.counts: DataFrame | None = None   # line, documents, first_doc, own_print
        self.filters: DataFrame | None = None  # shard, filter
        self.shards = 1

    def add(self, documents: DataFrame) -> None:
        """Count the lines of new documents. A document with a known id gains the lines that are new to it."""
        new = stored(line_references(documents, self.least).withColumn("change", F.lit(1)), "lines")
        if self.log is None:
            self.shards = max(1, new.count() // SHARD_LINES)
            self.filters = new.sparkSession.createDataFrame([], "shard long, filter binary")
        before, self.log = self.log, new if self.log is None else self.log.unionByName(new)
        rows = stored(self._by_shard(_distinct_in_batches(new), _added), "shards")
        self._keep_filters(rows)
        suspects = rows.filter("filter is null").select(*KEY, "found")
        if before is None:  # no filter knew anything
            own = suspects.withColumn("own_print", F.lit(True))
        else:
            # A line that was found but is not held met the fingerprint of another one and left none.
            held = self._counted(before).select(*KEY, F.lit(True).alias("held"))
            own = suspects.join(held, KEY, "left").withColumn("own_print", ~F.col("found") | F.col("held").isNotNull())
        self._recount(own.select(*KEY, "own_print"))

    def remove(self, documents: DataFrame) -> None:
        """Take documents out, by id; lines that they alone held are forgotten."""
        if self.log is None:
            return
        ids = documents.select(F.col("doc_id").cast("long").alias("gone")).distinct()
        live = self.log.groupBy("doc_id", *KEY).agg(F.sum("change").alias("n")).filter("n > 0")
        gone = stored(live.join(ids, F.col("doc_id").eqNullSafe(F.col("gone")), "left_semi")
                      .select("doc_id", *KEY, (-F.col("n")).cast("int").alias("change")), "lines")
        self.log = self.log.unionByName(gone)
        touched = gone.select(*KEY).distinct().withColumn("own_print", F.lit(True))
        old = self.counts
        self._recount(touched)
        forgotten = touched.select(*KEY).join(self._counted(self.log), KEY, "left_anti") \
                           .join(old.filter("not own_print"), KEY, "left_anti")
        self._keep_filters(stored(self._by_shard(forgotten, _removed), "shards"))

    def _by_shard(self, keys: DataFrame, change) -> DataFrame:
        shard = F.pmod("line_b", F.lit(self.shards)).alias("shard")
        return keys.select(shard, "*").groupBy("shard").cogroup(self.filters.groupBy("shard")) \
                   .applyInArrow(change, SHARD_ROWS)

    def _keep_filters(self, rows: DataFrame) -> None:
        self.filters = rows.filter("filter is not null").select("shard", "filter")

    @staticmethod
    def _counted(log: DataFrame) -> DataFrame:
        """Documents that hold each line, and the least id among them."""
        held = log.groupBy("doc_id", *KEY).agg(F.sum("change").alias("n")).filter("n > 0")
        return held.groupBy(*KEY).agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc"))

    def _recount(self, lines: DataFrame) -> None:
        """Count ``lines`` exactly and replace what was known of them; earlier facts about their fingerprints stay."""
        new = self._counted(self.log).join(lines, KEY)
        if self.counts is not None:
            earlier = self.counts.select(*KEY, F.col("own_print").alias("earlier"))
            new = new.join(earlier, KEY, "left").withColumn("own_print", F.coalesce("earlier", "own_print")).drop("earlier")
            new = new.unionByName(self.counts.join(lines, KEY, "left_anti"))
        self.counts = stored(new.select(*KEY, "documents", "first_doc", "own_print"), "line_counts")

    def surplus(self) -> DataFrame:
        """``doc_id`` and line of every reference to a line that a document with a smaller id holds too."""
        held = self.log.groupBy("doc_id", *KEY).agg(F.sum("change").alias("n")).filter("n > 0").drop("n")
        repeated = self.counts.filter("documents > 1").select(*KEY, "documents", "first_doc")
        marked = repeated.withColumn("hot", F.col("documents") * HOT_LINES > self.log.count())
        hot = F.broadcast(marked.filter("hot").select(*KEY, "first_doc"))
        later = ~F.col("doc_id").eqNullSafe(F.col("first_doc"))
        common = held.join(hot, KEY).filter(later)
        rest = held.join(hot, KEY, "left_anti").join(marked.filter("not hot").select(*KEY, "first_doc"), KEY).filter(later)
        return common.unionByName(rest).select("doc_id", *KEY)

    def cleaned(self, documents: DataFrame) -> DataFrame:
        """``documents`` without lines that a document with a smaller id holds.

        ``text`` is what is left, joined by line feeds; ``n_lines`` and
        ``n_dropped`` are appended, or replaced. A null text has one empty line.
        Rows with the same id are one document; those without an id come last,
        as one document too.
        """
        lines = self.surplus().groupBy("doc_id").agg(F.collect_list(F.struct(*KEY)).alias("lines"))
        columns = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
        own_id, surplus = _free_name(columns, "surplus_id"), _free_name(columns, "surplus_lines")
        lines = lines.select(F.col("doc_id").alias(own_id), F.col("lines").alias(surplus))
        joined = documents.select(*[F.col(f"`{c}`") for c in columns]) \
                          .join(lines, F.col("doc_id").cast("long").eqNullSafe(F.col(own_id)), "left").drop(own_id)
        schema = documents.select(*[F.col(f"`{c}`") for c in columns]).withColumn("text", F.col("text").cast("string")) \
                          .withColumn("n_lines", F.lit(0).cast("long")).withColumn("n_dropped", F.lit(0).cast("long")).schema
        least = self.least

        def clean(batches):
            for batch in batches:
                texts, totals, dropped = [], [], []
                for text, drop in zip(batch.column("text"), batch.column(surplus)):
                    lines = (text.as_py() or "").encode().split(b"\n")
                    gone = {np.array([x["line_a"], x["line_b"]]).tobytes() for x in drop.as_py() or ()}
                    kept = [line for line in lines if line_hash(line, least) not in gone] if gone else lines
                    texts.append(b"\n".join(kept).decode())
                    totals.append(len(lines))
                    dropped.append(len(lines) - len(kept))
                replaced = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(totals, pa.int64()),
                            "n_dropped": pa.array(dropped, pa.int64())}
                yield pa.RecordBatch.from_arrays(
                    [replaced[f.name] if f.name in replaced else batch.column(f.name) for f in schema], names=schema.names)

        return joined.mapInArrow(clean, schema)


def _free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores before it until no column has it."""
    while name.lower() in (c.lower() for c in columns):
        name = "_" + name
    return name


def line_removal_digests(documents: DataFrame, parts: int = 2) -> DataFrame:
    """Per document: its lines, how many were removed, and the SHA-256 of the text left.

    Documents enter the index in ``parts`` parts, so that a shard's task meets
    only a part of the lines at once and finds the others through its filter.
    """
    index = LineIndex()
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    for part in range(parts):
        index.add(documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == part))
    return index.cleaned(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
