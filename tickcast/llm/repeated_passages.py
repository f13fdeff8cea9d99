"""Remove every long passage that occurs more than once anywhere, with a logarithmic family of suffix arrays.

Texts are taken as UTF-8 bytes. A passage of ``length`` bytes that starts at two
places is removed at both, or with ``later`` only where it has started before;
matches never cross texts.

**Sampled suffixes.** From the hashes of all short strings inside a passage the
smallest one is its *anchor*. It depends on the passage alone, so equal passages
have equal anchors at equal distances. Successive passages mostly share their
anchor and form one *run*; only the suffix at the anchor is kept for them, with
a hash of its *context*, the whole text that the run spans.

**Index family.** The suffixes of a batch, sorted by anchor, are its suffix
array. A new batch is merge-scanned against every level there is, which finds
the anchors that occur elsewhere; levels of equal size are then merged, so that
each suffix is rewritten a logarithmic number of times.

**Exact verdicts.** Where all contexts of a repeated anchor are equal, all
passages of its runs are repeated. Where contexts differ, which happens only
around the ends of a match, each distinct context is looked into once: in
stretches of passages first, and passage by passage where stretches differ too.

**First copies.** Places are ordered by document and byte. A context that stood
at an earlier place is a copy throughout. What is left are the first places of
contexts, where a passage is a copy if an earlier context holds it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.llm.text_arrays import U64, SubstringHash, blocks
from tickcast.session import stored

#: Bytes of the strings among which a passage's anchor is chosen.
ANCHOR_BYTES = 48
#: Passages that are compared at once around the ends of a match.
STRETCH = 16
LOW = U64((1 << 24) - 1)
RUNS = ("doc_id long, text_key long, anchors array<long>, contexts array<long>, "
        "starts array<long>, counts array<int>, leads array<int>")
PLACE = "struct<doc_id: long, text_key: long, start: long>"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` successive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, ~U64(0))
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def passage_runs(data: np.ndarray, offsets: np.ndarray, length: int, hashes: SubstringHash):
    """Runs of successive passages with one anchor: text number, anchor, context, first start, passage count, and
    the distance from that start to the anchor.

    ``data`` may hold any number of texts. It is worked through in stretches, so
    a text of any length takes bounded memory; a run cut there counts as two.
    """
    stretch = 1 << 20
    for begin in range(0, max(len(data) - length + 1, 0), stretch):
        part = data[begin:begin + stretch + length - 1]
        sums = hashes.sums(part)
        at = np.arange(len(part) - ANCHOR_BYTES + 1)
        short = hashes.of(sums, at, at + ANCHOR_BYTES)
        # The position in the low bits makes the leftmost of equal hashes the smallest.
        chosen = sliding_minimum((short & ~LOW) | at.astype(U64), length - ANCHOR_BYTES + 1)
        anchor = (chosen & LOW).astype(np.int64)
        start = np.arange(len(anchor))
        text = np.searchsorted(offsets, begin + start, "right") - 1
        inside = begin + start + length <= offsets[text + 1]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
        first = np.flatnonzero(new & inside)
        ends = np.append(np.flatnonzero(new | ~inside), len(anchor))
        count = ends[np.searchsorted(ends, first, "right")] - first
        context = hashes.of(sums, first, first + count - 1 + length) + (anchor[first] - first).astype(U64)
        yield text[first], short[anchor[first]], context, begin + first - offsets[text[first]], count, anchor[first] - first


def suffix_runs(documents: DataFrame, length: int) -> DataFrame:
    """The runs of every text, as arrays, with a key of the text to find it again by."""
    def scan(batches) -> Iterator[pa.RecordBatch]:
        hashes = SubstringHash()
        for batch in batches:
            found = {k: [] for k in ("row", "anchors", "contexts", "starts", "counts", "leads")}
            for row, data, offsets in blocks(batch.column("text")):
                for text, *values in passage_runs(data, offsets, length, hashes):
                    for name, column in zip(found, (text + row, *values)):
                        found[name].append(column)
            row = np.concatenate(found.pop("row") or [np.zeros(0, np.int64)])
            limits = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
            arrays = [pa.ListArray.from_arrays(limits, pa.array(np.concatenate(v or [np.zeros(0, U64)]).astype(U64)
                                                                .view(np.int64)).cast(kind))
                      for v, kind in zip(found.values(), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), *arrays],
                                             names=["doc_id", "text_key", *found])

    return _keyed(documents).filter(F.octet_length("text") >= length).mapInArrow(scan, RUNS)


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")


class SuffixFamily:
    """Suffix arrays of the batches seen so far, in levels of doubling size.

    An entry has an anchor, the number of its occurrences, one context and
    whether there are others.
    """

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, runs: DataFrame) -> DataFrame:
        """Take in a batch and return the anchors that repeat in it or between it and the levels."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, last), (_, other) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, stored(merged(last.unionByName(other)), "suffix-level")))
        entries = stored(merged(runs.select(F.explode(F.arrays_zip("anchors", "contexts")).alias("r")).select(
            F.col("r.anchors").alias("anchor"), F.lit(1).alias("n"), F.col("r.contexts").alias("context"),
            F.lit(False).alias("mixed"))), "suffix-level")
        scanned = entries.withColumn("new", F.lit(True))
        for _, level in self.levels:
            scanned = scanned.unionByName(level.withColumn("new", F.lit(False)))
        self.levels.append((1, entries))
        return merged(scanned, F.max("new").alias("new")).filter("new and n > 1").drop("new")


def merged(entries: DataFrame, *more: Column) -> DataFrame:
    """One entry per anchor."""
    mixed = F.max("mixed") | (F.min("context") != F.max("context"))
    return entries.groupBy("anchor").agg(F.sum("n").cast("int").alias("n"), F.min("context").alias("context"), mixed.alias("mixed"), *more)


def repeated_spans(documents: DataFrame, length: int = 400, batches: int = 4, later: bool = False) -> DataFrame:
    """``doc_id``, ``text_key`` and ``spans``, the byte ranges of each text that repeated passages cover.

    The documents are indexed in ``batches`` parts, dealt by the hash of the id.
    Texts without a repeated passage have no row. With ``later`` the first copy
    of a passage, in order of ``doc_id``, is not covered; rows that are equal
    throughout count as one text.
    """
    runs = stored(suffix_runs(documents, length), "suffix-runs")
    family, found = SuffixFamily(), None
    for k in range(batches):
        hits = family.add(runs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == k))
        found = hits if found is None else found.unionByName(hits)
    repeated = merged(found).select("anchor", "mixed")
    single = runs.select("doc_id", "text_key", F.explode(F.arrays_zip("anchors", "contexts", "starts", "counts", "leads")).alias("r")) \
                 .select("doc_id", "text_key", *[F.col(f"r.{c}s").alias(c) for c in ("anchor", "context", "start", "count", "lead")])
    marked = stored(single.join(repeated, "anchor"), "marked")
    copies, unsure = marked.filter("not mixed"), marked.filter("mixed")
    if later:
        first = stored(marked.groupBy("context", "mixed").agg(F.min(F.struct("doc_id", "text_key", "start", "count", "lead")).alias("at"))
                       .select("context", "mixed", "at.*"), "first-places")
        copies, unsure = _with_runs(marked, first.select("doc_id", "text_key", "start"), "left_anti", "start"), first.filter("mixed")
    whole = copies.select("doc_id", "text_key", F.struct(
        "start", (F.col("start") + F.col("count") - 1 + length).alias("end")).alias("span"))
    inside = context_spans(documents, unsure, length, later)
    partly = unsure.select("doc_id", "text_key", "context", "start").join(inside, "context").select(
        "doc_id", "text_key", F.struct((F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end")).alias("span"))
    spans = whole.unionByName(partly).groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("span")).alias("spans"))
    # Read back from files, the spans have a known size, and texts are not moved to meet a few of them.
    return stored(spans.withColumn("spans", joined_ranges("spans", "start", "end")), "spans")


def joined_ranges(ranges: str, start: str, end: str) -> Column:
    """A sorted array of ranges with those that touch or overlap made one."""
    def add(done: Column, new: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last[start].alias(start), F.greatest(last[end], new[end]).alias(end))
        return F.when(F.size(done) == 0, F.array(new)).when(new[start] > last[end], F.concat(done, F.array(new))) \
                .otherwise(F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer)))

    return F.aggregate(ranges, F.filter(ranges, lambda x: F.lit(False)), add)


def context_spans(documents: DataFrame, runs: DataFrame, length: int, later: bool = False) -> DataFrame:
    """``context`` and the ranges ``from`` - ``to`` of its text that repeated passages cover, for runs whose contexts differ.

    With ``later``, for which each context has one run, passages count only where a context at an earlier place holds them.
    """
    place = F.struct("at.doc_id", "at.text_key", "at.start") if later else F.lit(None)
    first = [F.min("place").alias("first")] if later else []
    distinct = runs.groupBy("context").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_key", "start", "count", "lead")).alias("at"))
    wanted = distinct.select("at.doc_id", "at.text_key", F.struct("context", "n", "at.start", "at.count", "at.lead", place.cast(PLACE).alias("place")).alias("run")) \
                     .groupBy("doc_id", "text_key").agg(F.collect_list("run").alias("runs"))
    wanted = stored(wanted, "wanted-contexts")
    contexts = stored(context_texts(documents, wanted, length), "contexts")
    covered = F.struct(F.col("start").alias("from"), (F.col("start") + F.col("count") - 1 + length).alias("to"))
    twice = contexts.filter("n > 1").select("context", F.lit(0).alias("start"), "count")
    stretches = stored(passage_hashes(contexts.withColumn("parts", F.array(F.struct(F.lit(0).alias("start"), "count"))), length, STRETCH),
                       "stretches")
    # No passage of a stretch is repeated unless the core that they share is, and all are if the whole stretch is.
    groups = stretches.groupBy("core").agg(F.sum("n").alias("total"), F.min("hash").alias("low"), F.max("hash").alias("high"),
                                            *first) \
                      .filter("total > 1").withColumn("differ", F.col("low") != F.col("high")).drop("total", "low", "high")
    is_copy = (F.col("place") > F.col("first") if later else F.lit(True)).alias("is_copy")
    judged = stored(stretches.join(groups, "core").select("context", "start", "count", "differ", is_copy), "judged")
    unsure = judged.filter("differ").groupBy("context").agg(F.collect_list(F.struct("start", "count")).alias("parts"))
    single = stored(passage_hashes(contexts.join(unsure, "context"), length, 1).drop("core"), "passages")
    again = single.groupBy("hash").agg(F.sum("n").alias("n"), *first).filter("n > 1").drop("n")
    found = twice.unionByName(judged.filter("not differ and is_copy").select("context", "start", "count")) \
                 .unionByName(single.join(again, "hash").filter(is_copy).select("context", "start", "count"))
    ranges = found.groupBy("context").agg(F.array_sort(F.collect_set(covered)).alias("ranges"))
    return ranges.select("context", F.inline(joined_ranges("ranges", "from", "to")))


def context_texts(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The text of each wanted context, as bytes."""
    schema = f"context long, n long, place {PLACE}, count int, lead int, text binary"
    place = pa.struct([(name, pa.int64()) for name in ("doc_id", "text_key", "start")])

    def cut_out(batches):
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data = text.as_py().encode()
                rows += [(r["context"], r["n"], r["place"], r["count"], r["lead"], data[r["start"]:r["start"] + r["count"] - 1 + length])
                         for r in runs.as_py()]
            yield _batch(rows, context=pa.int64(), n=pa.int64(), place=place, count=pa.int32(), lead=pa.int32(), text=pa.binary())

    # A row that the input repeats brings its contexts once more; they count as repeated already.
    return _with_runs(_keyed(documents), wanted, "inner").mapInArrow(cut_out, schema)


def passage_hashes(contexts: DataFrame, length: int, stretch: int) -> DataFrame:
    """Hashes of all stretches of ``stretch`` passages in the given ``parts`` of contexts.

    Stretches are laid out from the anchor, so equal passages lie in stretches at
    equal distances. ``core`` is the hash of that distance and of the text that
    all passages of a full stretch have in common.
    """
    schema = f"context long, n long, place {PLACE}, start int, count int, hash long, core long"

    def scan(batches):
        hashes = SubstringHash()
        for batch in batches:
            found = []
            for row, (lead, text, parts) in enumerate(zip(*[batch.column(c) for c in ("lead", "text", "parts")])):
                sums, lead = hashes.sums(np.frombuffer(text.as_buffer(), np.uint8)), lead.as_py()
                for part in parts.as_py():
                    start = np.arange(part["start"], part["start"] + part["count"])
                    place = (lead - start) // stretch
                    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
                    count, begin, place = np.diff(np.append(first, len(start))), start[first], place[first]
                    last = lead - place * stretch
                    core = hashes.of(sums, last, last - stretch + 1 + length) + place.astype(U64)
                    found.append((np.full(len(first), row), begin, count,
                                  hashes.of(sums, begin, begin + count - 1 + length).view(np.int64), core.view(np.int64)))
            rows, *columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 5
            kinds = [pa.int32()] * 2 + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays([*[batch.column(c).take(pa.array(rows)) for c in ("context", "n", "place")],
                                              *[pa.array(c).cast(k) for c, k in zip(columns, kinds)]],
                                             names=["context", "n", "place", "start", "count", "hash", "core"])

    return contexts.select("context", "n", "place", "lead", "text", "parts").mapInArrow(scan, schema)


def _batch(rows: list[tuple], **kinds: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def _with_runs(texts: DataFrame, found: DataFrame, how: str, *more: str) -> DataFrame:
    names = {c: f"_{c}" for c in ("doc_id", "text_key", *more)}
    other = found.withColumnsRenamed(names)
    return texts.join(other, [texts[c].eqNullSafe(other[n]) for c, n in names.items()], how).drop(*names.values())


def cut(text: str | None, spans: list[dict] | None) -> tuple[bytes, int, int, int]:
    """The bytes that remain, and the numbers of all bytes, removed bytes and removed stretches."""
    data = (text or "").encode()
    kept, at, removed, stretches = [], 0, 0, 0
    reach = None
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if reach is None or start > reach:
            kept.append(data[at:start])
            stretches += 1
            reach, removed = end, removed + end - start
        elif end > reach:
            removed, reach = removed + end - reach, end
        at = reach
    return b"".join([*kept, data[at:]]), len(data), removed, stretches


CUT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"


def removal_digests(documents: DataFrame, length: int = 400, batches: int = 4) -> DataFrame:
    """What is left of each text without its repeated passages, with sizes and a digest of its bytes.

    In ``text`` a character that a cut splits is missing; the digest has its bytes.
    One row per input row; repeated rows are texts of their own, so a long text
    that is stored twice loses everything. Null counts as empty. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    def digest(parts):
        for batch in parts:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                kept, *numbers = cut(text.as_py(), spans.as_py())
                rows.append((*numbers, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.string()] * 2)]],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    spans = repeated_spans(documents, length, batches)
    return _with_runs(_keyed(documents), spans, "left").select("doc_id", "text", "spans").mapInArrow(digest, CUT)


def without_repeats(documents: DataFrame, length: int = 400, batches: int = 4) -> DataFrame:
    """``documents`` with all copies of repeated passages but the first cut from ``text``, and ``n_chars`` counted anew.

    A byte goes if it lies in a passage that has started before, in order of ``doc_id``.
    A character that a cut splits is dropped whole. Every row stays, even where
    nothing of its text does; a null text stays null.
    """
    @F.pandas_udf("string")
    def remaining(text, spans):
        return text.combine(spans, lambda t, s: t if s is None else cut(t, [x if isinstance(x, dict) else x.asDict() for x in s])[0]
                            .decode("utf-8", "ignore"))

    spans = repeated_spans(documents, length, batches, later=True)
    keyed = documents.withColumn("_text_key", F.xxhash64("text"))
    other = spans.withColumnsRenamed({"doc_id": "_doc", "text_key": "_key", "spans": "_spans"})
    joined = keyed.join(other, keyed["doc_id"].eqNullSafe(other["_doc"]) & (keyed["_text_key"] == other["_key"]), "left")
    out = joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(remaining("text", "_spans")))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.select(*[F.col(f"`{c}`") for c in documents.columns])
