"""Near-duplicate documents by an LSH forest over MinHash signatures, confirmed on whole shingle sets.

Each *order* of the forest is a list of minimum hashes by which all documents
are sorted. Documents that share most of their shingles share the first hashes
of an order more often than not, so they stand side by side in some of the
orders. Neighbours become candidates by the length of their common prefix, and
how long it must be follows from the region: where many documents agree on a
short prefix, only those that agree further are compared.

The orders are range-partitioned with ties broken by the document, so no value
that many documents share can crowd one task, and documents on either side of
a partition border are compared in a second, small pass. Candidates only lead
to a link if their full shingle sets are similar enough.

A region may hold more documents than each is compared with. Its candidates
still chain all of it into one *family*, linked or not, so every family that is
larger than the reach and not yet one group has all its sets compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.llm.links import connected_groups
from tickcast.llm.text_arrays import U64, SubstringHash, blocks, lower_ascii, mix, window_hashes, words
from tickcast.session import stored


@dataclass(frozen=True)
class Forest:
    """``orders`` sorted orders of ``depth`` hashes each.

    Two documents with similarity s share the first k hashes of an order with
    probability s**k. ``least_prefix`` hashes must agree for neighbours to be
    candidates, ``least_equal`` of all hashes of the order too, and each
    document is compared with up to ``reach`` that follow it.
    """

    orders: int = 16
    depth: int = 8
    least_prefix: int = 2
    least_equal: int = 5
    reach: int = 4


#: Shingle sets of a large family are compared in pairs of parts of about this many bytes.
PART_BYTES = 16 << 20

SIGNATURES = "doc_id long, text_key binary, n_shingles long, set_key binary, orders array<binary>"
PAIRS = "a binary, b binary, a_doc long, b_doc long, place int, set_key binary, doc_id long, signature binary, root binary"


class ShingleSets:
    """Distinct shingle hashes of whole texts, after lower-casing A-Z."""

    def __init__(self, size: int):
        self.size, self.hash = size, SubstringHash()

    def of(self, texts: pa.Array):
        """(row, sorted distinct hashes) of every text in order."""
        for row, data, offsets in blocks(texts):
            starts, ends, bounds = words(data, offsets)
            hashes = self.hash.of(self.hash.sums(lower_ascii(data)), starts, ends)
            runs, limits = window_hashes(hashes, bounds, self.size)
            for i in range(len(offsets) - 1):
                yield row + i, np.unique(runs[limits[i]:limits[i + 1]])


def set_key(shingles: np.ndarray) -> bytes | None:
    """128 bits that name a set of shingles; none for the empty set."""
    if not len(shingles):
        return None
    with np.errstate(over="ignore"):
        return np.array([shingles.sum(), mix(shingles ^ U64(len(shingles))).sum()], U64).tobytes()


def text_key() -> Column:
    """128 bits that name the exact text of a row."""
    return F.unhex(F.md5("text"))


def signatures(documents: DataFrame, shingle_size: int, forest: Forest) -> DataFrame:
    """Size and key of each document's shingle set, its signature in every order of the forest, and a key of its text."""
    def sign(batches):
        sets = ShingleSets(shingle_size)
        multipliers = mix(np.arange(1, forest.orders * forest.depth + 1, dtype=U64)) | U64(1)
        for batch in batches:
            sizes, keys, orders = [], [], []
            for _, shingles in sets.of(batch.column("text")):
                sizes.append(len(shingles))
                keys.append(set_key(shingles))
                if not len(shingles):
                    orders.append(None)
                    continue
                least = np.full(len(multipliers), ~U64(0))
                for part in range(0, len(shingles), 512):
                    products = shingles[part:part + 512, None] * multipliers
                    np.minimum(least, products.min(axis=0), out=least)
                packed = (least >> U64(32)).astype(">u4").tobytes()
                step = 4 * forest.depth
                orders.append([packed[k:k + step] for k in range(0, len(packed), step)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(orders, pa.list_(pa.binary()))], names=["doc_id", "text_key", "n_shingles", "set_key", "orders"])

    return documents.select(F.col("doc_id").cast("long"), "text", text_key().alias("text_key")).mapInArrow(sign, SIGNATURES)


def _neighbours(forest: Forest, borders: bool):
    """Compare each set with those that follow it in sorted rows; with ``borders``, pass on the outermost ones."""
    def compare(batches):
        recent: list[tuple] = []   # the last distinct sets: (place, set key, document, hashes, signature, group)
        seen = 0
        for batch in batches:
            found, edge = [], []
            for place, signature, key, doc, root in zip(*[batch.column(c).to_pylist()
                                                          for c in ("place", "signature", "set_key", "doc_id", "root")]):
                if recent and recent[-1][0] == place and recent[-1][1] == key:
                    continue
                here = (place, key, doc, np.frombuffer(signature, ">u4"), signature, root)
                found += _candidates(recent, here, forest)
                recent = [*recent[-forest.reach:], here]
                seen += 1
                if seen <= forest.reach:
                    edge.append(here)
            yield _pair_rows(found, edge if borders else [])
        if borders:
            yield _pair_rows([], recent[-forest.reach:] if seen > forest.reach else [])

    return compare


def _candidates(recent: list[tuple], here: tuple, forest: Forest) -> list[tuple]:
    """Pairs of ``here`` with earlier sets of its order that are not in its group yet.

    The region's depth is the prefix shared with the farthest set in reach: the
    nearest set needs ``least_prefix`` hashes, any farther one must agree at
    least as deeply as the whole region does.
    """
    place, key, doc, hashes, _, root = here
    out, needed = [], forest.least_prefix
    for other_place, other_key, other_doc, other, _, other_root in reversed(recent[-forest.reach:]):
        if other_place != place:
            break
        equal = hashes == other
        prefix = forest.depth if equal.all() else int(equal.argmin())
        if prefix < needed:
            break
        if equal.sum() >= forest.least_equal and other_key != key and (root is None or root != other_root):
            out.append((*((key, other_key, doc, other_doc) if key < other_key else (other_key, key, other_doc, doc)), place))
    return out


def _pair_rows(found: list[tuple], edge: list[tuple]) -> pa.RecordBatch:
    rows = [(*pair, None, None, None, None) for pair in found]
    rows += [(None, None, None, None, place, key, doc, signature, root) for place, key, doc, _, signature, root in edge]
    columns = list(zip(*rows)) or [()] * 9
    kinds = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["a", "b", "a_doc", "b_doc", "place", "set_key", "doc_id", "signature", "root"])


def candidate_pairs(signed: DataFrame, forest: Forest, groups: DataFrame | None = None) -> DataFrame:
    """Distinct pairs of set keys ``a < b`` that are neighbours in the first order.

    With ``groups(node, root)`` of the pairs found there, neighbours in the
    later orders that are not in one group yet. A large group of copies thus
    gives pairs in one order only.
    """
    rows = signed.filter("set_key is not null")
    if groups is None:
        rows = rows.select("doc_id", "set_key", F.lit(0).alias("place"), F.col("orders")[0].alias("signature"),
                           F.lit(None).cast("binary").alias("root"))
    else:
        rows = rows.join(groups.toDF("set_key", "root"), "set_key", "left") \
                   .select("doc_id", "set_key", "root", F.posexplode("orders").alias("place", "signature")).filter("place > 0")
    order = ["place", "signature", "set_key", "doc_id"]
    found = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(_neighbours(forest, borders=True), PAIRS), "neighbours")
    # A few rows of each partition, whatever the size of the input.
    outermost = found.filter("set_key is not null").select(*order, "root").repartition(1).sortWithinPartitions(*order)
    across = outermost.mapInArrow(_neighbours(forest, borders=False), PAIRS)
    return found.filter("a is not null").unionByName(across).groupBy("a", "b") \
                .agg(F.min("a_doc").alias("a_doc"), F.min("b_doc").alias("b_doc"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets have 100 * intersection >= percent * union."""
    def compare(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("a_set"), batch.column("b_set")):
                left, right = (np.frombuffer(x.as_buffer(), U64) for x in (left, right))
                common = len(left) + len(right) - len(np.union1d(left, right))
                keep.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.select("a", "b").join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("a_set")), "a") \
                  .join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("b_set")), "b")
    return joined.select("a", "b", "a_set", "b_set").mapInArrow(compare, "a binary, b binary")


def linking_pairs(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar ``sets`` that join all ``groups`` which any similar pair connects.

    Every two sets of different groups are compared, unless links found before
    have joined them. The set whose shingles are the most common comes first,
    since an original is more like its copies than they are like one another.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    _, shingles, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    group = np.unique(groups[order], return_inverse=True)[1]
    links, marked = [], np.zeros(len(counts), bool)

    def link(i: int, largest: int | None) -> None:
        low = np.searchsorted(100 * sizes, percent * sizes[i])
        high = np.searchsorted(percent * sizes, 100 * sizes[i], "right")
        own = shingles[bounds[i]:bounds[i + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[shingles[bounds[low]:bounds[high]]], bounds[low:high] - bounds[low], dtype=np.int64)
        marked[own] = False
        similar = low + np.flatnonzero(100 * common >= percent * (sizes[low:high] + sizes[i] - common))
        joined, first = np.unique(group[similar], return_index=True)
        links.extend((int(order[i]), int(order[similar[k]])) for g, k in zip(joined, first) if g != group[i])
        group[np.isin(group, joined)] = largest if largest in joined else group[i]

    central = np.argsort(-np.add.reduceat(counts[shingles], bounds[:-1]) / sizes, kind="stable")
    link(central[0], None)
    largest = int(np.bincount(group).argmax())
    for i in central[1:]:
        if group[i] != largest:
            link(i, largest)
    return links


def family_links(pairs: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, reach: int,
                 part_bytes: int = PART_BYTES) -> DataFrame:
    """Links that are still missing between the ``groups(node, root)`` of families with more sets than the reach.

    A family is what the candidate ``pairs`` connect, whether or not they were
    confirmed. Large families are dealt to tasks by pairs of their parts.
    """
    apart = pairs.select("a", "b").join(groups.toDF("a", "a_root"), "a", "left").join(groups.toDF("b", "b_root"), "b", "left") \
                 .select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
    families = connected_groups(apart).toDF("root", "family")
    members = stored(sets.select("set_key", F.octet_length("shingles").alias("bytes")).join(groups.toDF("set_key", "root"), "set_key", "left")
                     .withColumn("root", F.coalesce("root", "set_key")).join(families, "root"), "members")
    parts = members.groupBy("family").agg(F.count("*").alias("n"), F.ceil(F.sum("bytes") / part_bytes).alias("parts")) \
                   .filter(F.col("n") > reach + 1).drop("n")
    part, other = F.pmod(F.xxhash64("set_key"), "parts"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = members.join(parts, "family").select("set_key", "root", "family", "parts", part.alias("part"), other.alias("other")) \
                   .filter("parts = 1 or part <> other") \
                   .select("set_key", "root", "family", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))

    def compare(rows: pa.Table) -> pa.Table:
        keys = rows.column("set_key").to_pylist()
        found = linking_pairs([np.frombuffer(x.as_buffer(), U64) for x in rows.column("shingles")],
                              np.array([r.hex() for r in rows.column("root").to_pylist()]), percent)
        return pa.table({"a": pa.array([keys[i] for i, _ in found], pa.binary()), "b": pa.array([keys[j] for _, j in found], pa.binary())})

    return dealt.join(sets, "set_key").groupBy("family", "i", "j").applyInArrow(compare, "a binary, b binary")


def shingle_sets(documents: DataFrame, wanted: DataFrame, shingle_size: int) -> DataFrame:
    """``set_key`` and packed ``shingles`` of the sets in ``wanted(doc_id, set_key)``, each once."""
    def collect(batches):
        sets = ShingleSets(shingle_size)
        for batch in batches:
            found = [(set_key(s), s.tobytes()) for _, s in sets.of(batch.column("text"))]
            keys, values = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(values, pa.binary())],
                                             names=["set_key", "shingles"])

    # The wanted ids grow with the documents, so they are joined by a shuffle at every size and never broadcast.
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(wanted.select("doc_id").distinct().hint("merge"), "doc_id")
    # No join finds a text without an id.
    texts = texts.select("text").unionByName(documents.filter("doc_id is null").select("text"))
    found = texts.mapInArrow(collect, "set_key binary, shingles binary")
    return found.join(wanted.select("set_key").distinct(), "set_key", "left_semi").dropDuplicates(["set_key"])


def pair_ends(pairs: DataFrame) -> DataFrame:
    """``doc_id`` and ``set_key`` of both sides of the candidate pairs."""
    return pairs.select(F.col("a_doc").alias("doc_id"), F.col("a").alias("set_key")) \
                .unionByName(pairs.select(F.col("b_doc").alias("doc_id"), F.col("b").alias("set_key"))).distinct()


def rooted_rows(documents: DataFrame, shingle_size: int, percent: int, forest: Forest) -> DataFrame:
    """``doc_id``, ``text_key`` and ``n_shingles`` of every row, and the ``root`` that names its group; none without words."""
    signed = stored(signatures(documents, shingle_size, forest), "signatures")
    # Neighbours of the first order link most of a large group; later orders only need to join what is still apart.
    first = stored(candidate_pairs(signed, forest), "candidates")
    first_sets = stored(shingle_sets(documents, pair_ends(first), shingle_size), "sets")
    links = stored(confirmed(first, first_sets, percent), "confirmed")
    groups = connected_groups(links)
    later = stored(candidate_pairs(signed, forest, groups), "candidates")
    new_ends = pair_ends(later).join(first_sets.select("set_key"), "set_key", "left_anti")
    sets = first_sets.unionByName(stored(shingle_sets(documents, new_ends, shingle_size), "sets"))
    groups = stored(connected_groups(links.unionByName(confirmed(later, sets, percent))), "groups")
    pairs = first.unionByName(later)
    missing = stored(family_links(pairs, groups, sets, percent, forest.reach), "missing")
    if not missing.isEmpty():
        groups = stored(connected_groups(groups.toDF("a", "b").unionByName(missing)), "groups")
    return signed.select("doc_id", "text_key", "n_shingles", "set_key").join(groups.toDF("set_key", "root"), "set_key", "left") \
                 .select("doc_id", "text_key", "n_shingles", F.coalesce("root", "set_key").alias("root"))

def near_duplicate_groups(documents: DataFrame, shingle_size: int = 5, percent: int = 80,
                          forest: Forest = Forest()) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are
    lower-cased (A-Z) runs of non-space characters. A text with fewer than
    ``shingle_size`` words has its whole word sequence as its one shingle; a null
    or wordless text has none and is linked with nothing. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its group) and ``kept`` (true for that document). Repeated rows share their
    group and its ``kept`` flag; a row without an id is kept only where no row
    of its group has one.
    """
    rooted = rooted_rows(documents, shingle_size, percent, forest)
    least = rooted.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")) \
                  .filter("n > 1").drop("n")
    out = rooted.join(least, "root", "left").withColumn("component_id", F.coalesce("least", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id",
                      F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))


def first_of_groups(documents: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row left of each group of near duplicates, the one with the smallest id.

    Rows are told apart by id and text, so different texts that share an id, or
    have none, are judged each by its own group. Rows with an id go before those
    without. Rows without words all stay; of rows with the same id and text one does.
    """
    rows = rooted_rows(documents, shingle_size, percent, Forest()).filter("root is not null") \
        .select("root", F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "text_key").alias("row"))
    first = rows.groupBy("root").agg(F.min("row").alias("first"), F.max("row").alias("last")).filter("first <> last")
    dropped = rows.join(first, "root").filter("row <> first").select("row.doc_id", "row.text_key").distinct() \
                  .toDF("_dropped_id", "_dropped_text")
    names = [F.col(f"`{c}`") for c in documents.columns]
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    distinct = documents.filter(worded).withColumn("_text_key", text_key()).dropDuplicates(["doc_id", "_text_key"])
    same = F.col("doc_id").eqNullSafe(F.col("_dropped_id")) & (F.col("_text_key") == F.col("_dropped_text"))
    return distinct.join(dropped, same, "left_anti").select(*names).unionByName(documents.filter(~worded))
