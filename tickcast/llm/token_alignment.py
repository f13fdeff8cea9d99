"""Align the tokens of two tokenizers on the same texts.

Both tokenizers cut a text into tokens that cover its bytes. Where tokens of both
end at the same byte, the text falls into groups; inside a group, tokens are
linked where their bytes overlap. The ends are intersected by galloping: each end
of the shorter list is searched in the longer one, first in doubling steps and
then by halving. The ranks found give the groups and, by their differences, the
range of tokens that each token overlaps.

Neither tokenizer joins bytes across a single space between visible characters, so
texts are cut there, and each distinct part is encoded and aligned only once in a while.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.byte_bpe import byte_characters
from tickcast.llm.sending import sent
from tickcast.session import stored

PART_ENDS = re.compile(r"(?<=[^ ]) (?=\S)")
#: Distinct parts that a task remembers before it starts afresh, and their characters.
REMEMBERED = 400_000
REMEMBERED_CHARACTERS = 16_000_000
#: Characters of texts that are split and aligned together.
BLOCK = 1_000_000
#: Linked pairs whose counts are sent to the tasks at once (17 bytes each); more are sent in several passes.
PAIRS_AT_ONCE = 4_000_000


def ranks_in(longer: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of the rising ``ends``, the position of the first value in ``longer`` that is not less.

    The search begins where tokens of equal length would put the end. It doubles
    its steps to either side until the end lies between two values, then halves
    the distance. All ends move at once. The last value of ``longer`` is not less than any end.
    """
    low = np.arange(len(ends)) * len(longer) // max(len(ends), 1)
    high, step = low.copy(), 1
    while (far := longer[low] >= ends).any() and low[far].any():
        low[far] = np.maximum(low[far] - step, 0)
        step *= 2
    step = 1
    while (far := longer[high] < ends).any():
        high[far] = np.minimum(high[far] + step, len(longer) - 1)
        step *= 2
    while (low < high).any():
        middle = (low + high) // 2
        less = longer[middle] < ends
        low, high = np.where(less & (low < high), middle + 1, low), np.where(less, high, middle)
    return low


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, a_cuts, b_cuts) of two lists of token ends with the same last one.

    ``a`` and ``b`` are the positions of each two tokens that overlap, in order;
    the cuts are the numbers of tokens up to each common end.
    """
    if len(a_ends) > len(b_ends):
        b, a, b_cuts, a_cuts = overlaps(b_ends, a_ends)
        return a, b, a_cuts, b_cuts
    ranks = ranks_in(b_ends, a_ends)
    common = b_ends[ranks] == a_ends
    first = np.concatenate([[0], (ranks + common)[:-1]]).astype(np.int64)
    counts = ranks - first + 1
    a = np.repeat(np.arange(len(a_ends)), counts)
    b = np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts - first, counts)
    return a, b, np.flatnonzero(common) + 1, ranks[common] + 1


@dataclass(frozen=True)
class Tokenizers:
    """The files of a byte-level BPE tokenizer (A, JSON) and of a sentence piece model (B)."""

    a: str
    b: bytes

    @classmethod
    def read(cls, json_path: str, model_path: str) -> Tokenizers:
        with open(json_path, encoding="utf-8") as a, open(model_path, "rb") as b:
            return cls(a.read(), b.read())


class Vocabulary:
    """Bytes of every token, and the token's id as text followed by each separator."""

    def __init__(self, tokens: list[bytes], last: str):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens])
        self.written = np.array([[f"{i}{mark}" for mark in ("," + last)] for i in range(len(tokens))], object)


SIZES = ["n_a", "n_b", "n_groups", "n_links"]


class Aligner:
    """Encodes and aligns parts of texts and remembers what came out."""

    def __init__(self, files: Tokenizers):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tokenizers

        self.a = tokenizers.Tokenizer.from_str(files.a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.b)
        byte = {c: i for i, c in enumerate(byte_characters())}
        names = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) \
            else self.b.id_to_piece(i).replace("▁", " ").encode()
        self.vocabularies = (Vocabulary([bytes(byte[c] for c in name) for name in names], "|"),
                             Vocabulary([piece(i) for i in range(self.b.get_piece_size())], ";"))
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.characters = 0
        self.written: list[str | None] = []  # groups as text; None if the tokens differ from the part
        self.sizes = np.zeros((0, len(SIZES)), np.int64)
        self.pairs, self.pair_ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def split(self, texts: list[str]) -> list[list[str]]:
        """The parts of each text; all are aligned afterwards."""
        if len(self.number) > REMEMBERED or self.characters > REMEMBERED_CHARACTERS:
            self.forget()
        split = [PART_ENDS.split(text) for text in texts]
        new = [part for part in dict.fromkeys(chain.from_iterable(split)) if part not in self.number]
        # Parts joined by single spaces are encoded as they are alone, unless they have spaces at their ends.
        plain = [part for part in new if part and part[-1] != " " and not part[0].isspace()]
        learnt = [*self._align(plain), *chain.from_iterable(self._align([part]) for part in set(new).difference(plain))]
        if learnt:
            parts, written, sizes, pairs = zip(*learnt)
            for group in parts:
                self.number.update(zip(group, range(len(self.number), len(self.number) + len(group))))
                self.characters += sum(map(len, group))
            self.written += chain.from_iterable(written)
            self.sizes = np.concatenate([self.sizes, *sizes])
            self.pairs = np.concatenate([self.pairs, *pairs])
            self.pair_ends = np.concatenate([[0], np.cumsum(self.sizes[:, 3])])
        return split

    def _align(self, parts: list[str]) -> Iterator[tuple]:
        """(parts, groups as text, sizes, linked pairs) of parts that are encoded together."""
        if not parts:
            return
        text = " ".join(parts)
        ids = [np.array(self.a.encode(" " + text, add_special_tokens=False).ids, np.int64), np.array(self.b.encode(text), np.int64)]
        whole = f" {text}".encode()
        if not text or any(b"".join(map(v.tokens.__getitem__, i.tolist())) != whole for v, i in zip(self.vocabularies, ids)):
            if len(parts) == 1:
                yield parts, [None], np.zeros((1, len(SIZES)), np.int64), np.zeros(0, np.int64)
            else:
                half = len(parts) // 2
                yield from self._align(parts[:half])
                yield from self._align(parts[half:])
            return
        ends = [np.cumsum(v.lengths[i]) for v, i in zip(self.vocabularies, ids)]
        a, b, *cuts = overlaps(*ends)
        part_ends = np.cumsum([len(part.encode()) + 1 for part in parts])
        last_groups = np.searchsorted(ends[0][cuts[0] - 1], part_ends, "right")
        bounds = np.stack([cuts[0][last_groups - 1], cuts[1][last_groups - 1], last_groups,
                           np.searchsorted(a, cuts[0][last_groups - 1])], 1)
        yield parts, self._written(ids, cuts, last_groups), np.diff(bounds, axis=0, prepend=0), ids[0][a] << 32 | ids[1][b]

    def _written(self, ids, cuts, last_groups) -> list[str]:
        """``a,a|b;`` for each group: the ids of A, then those of B, by part."""
        pieces, places = [], []
        for side, (vocabulary, own, cut) in enumerate(zip(self.vocabularies, ids, cuts)):
            last = np.zeros(len(own), np.int64)
            last[cut - 1] = 1
            pieces.append(vocabulary.written[own, last])
            places.append(2 * (np.cumsum(last) - last) + side)
        order = np.argsort(np.concatenate(places), kind="stable")
        pieces = np.concatenate(pieces)[order].tolist()
        tokens = (cuts[0] + cuts[1])[last_groups - 1].tolist()
        return ["".join(pieces[i:k]) for i, k in zip([0, *tokens], tokens)]

    def groups(self, parts: list[str]) -> str | None:
        """The groups of a text as ``a1,a2|b1;a3|b2``; None if it is empty or the tokens do not cover it exactly."""
        written = [self.written[i] for i in map(self.number.__getitem__, parts)]
        return None if None in written else "".join(written)[:-1]

    def figures(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sizes of a text, its distinct linked pairs and how often each occurs."""
        numbers = np.fromiter(map(self.number.__getitem__, parts), np.int64, len(parts))
        sizes = self.sizes[numbers]
        counts = sizes[:, 3]
        first = np.repeat(self.pair_ends[numbers] - np.cumsum(counts) + counts, counts)
        return sizes.sum(0), *np.unique(self.pairs[first + np.arange(len(first))], return_counts=True)


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) with about ``BLOCK`` characters; null is empty."""
    first, held, characters = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text.as_py() or "")
        characters += len(held[-1])
        if characters >= BLOCK or i == len(texts) - 1:
            yield first, held
            first, held, characters = i + 1, [], 0


def document_links(documents: DataFrame, files: Tokenizers) -> DataFrame:
    """Per document: numbers of tokens, groups and links, a digest of the groups, and its linked ``pairs`` with their ``times``."""
    received = sent(documents, files)

    def links(batches) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(received())
        for batch in batches:
            for first, texts in _blocks(batch.column("text")):
                sizes, digests, pairs, times = [], [], [], []
                for parts in aligner.split(texts):
                    groups = aligner.groups(parts)
                    found = aligner.figures(parts) if groups is not None else (np.zeros(len(SIZES), np.int64), *[np.zeros(0, np.int64)] * 2)
                    digests.append("" if groups is None else hashlib.sha256(groups.encode()).hexdigest())
                    for made, value in zip((sizes, pairs, times), found):
                        made.append(value)
                ends = pa.array(np.concatenate([[0], np.cumsum([len(p) for p in pairs])]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), kind)) for x, kind in ((pairs, pa.int64()), (times, pa.int32()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), *(pa.array(np.ascontiguousarray(c)) for c in np.stack(sizes, 1)),
                     pa.array(digests), *lists], names=["doc_id", *SIZES, "groups_sha256", "pairs", "times"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        links, f"doc_id long, {', '.join(f'{c} long' for c in SIZES)}, groups_sha256 string, pairs array<long>, times array<int>")


def link_counts(links: DataFrame) -> DataFrame:
    """How many links of all documents join each ``pair`` (A's id times 2^32 plus B's), and whether no other A has more with that B (``best``)."""
    each = links.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("x.pairs", "x.times")
    pairs = each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("links")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))
    return pairs.join(most, "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def alignment_digests(documents: DataFrame, files: Tokenizers, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Per document: numbers of tokens, groups and links, how common its links are, and a digest of its groups.

    ``n_best`` counts links to the A token that B's token is linked with most
    often in all documents, ties included; ``count_sum`` adds up how often each
    link's pair occurs in all of them. A text that is null or empty, or whose
    bytes one tokenizer changes, has no tokens. Repeated rows count each time.
    There are at most as many pairs as the two vocabularies allow, whatever the
    number of documents; their counts are sent to the tasks in slices of ``pairs_at_once``.
    """
    links = stored(document_links(documents, files), "document_links")
    counts = stored(link_counts(links), "link_counts")
    slices = max(1, -(-counts.count() // pairs_at_once))
    out = links.withColumn("n_best", F.lit(0).cast("long")).withColumn("count_sum", F.lit(0).cast("long"))
    for i in range(slices):
        out = _with_sums(out, counts.filter(F.pmod(F.xxhash64("pair"), F.lit(slices)) == i).orderBy("pair").toArrow())
    return out.select("doc_id", *SIZES, "n_best", "count_sum", "groups_sha256")


def _with_sums(links: DataFrame, counts: pa.Table) -> DataFrame:
    """Add what one slice of the counts says about each document's links."""
    received = sent(links, [counts.column(c).to_numpy() for c in ("pair", "links", "best")])

    def add(batches) -> Iterator[pa.RecordBatch]:
        known, links, best = received()
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times").flatten().to_numpy().astype(np.int64)
            found = pairs.flatten().to_numpy()
            at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
            inside = known[at] == found if len(known) else np.zeros(len(found), bool)
            ends = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
            sums = {}
            for name, value in (("n_best", best), ("count_sum", links)):
                values = np.where(inside, value[at], 0) * times if len(known) else times * 0
                totals = np.concatenate([[0], np.cumsum(values)])
                sums[name] = pa.array(np.diff(totals[ends]) + batch.column(name).to_numpy())
            yield pa.RecordBatch.from_arrays([sums.get(c, batch.column(c)) for c in batch.schema.names], names=batch.schema.names)

    return links.mapInArrow(add, links.schema)


def aligned_texts(df: DataFrame, files: Tokenizers, text: str = "text") -> DataFrame:
    """Every row of ``df`` with ``token_groups``: the ids of A and of B that cover the same bytes, in order.

    No groups where the tokens do not cover exactly the text. A column of that name is replaced.
    """
    received = sent(df, files)
    kept = df.drop("token_groups")
    schema = kept.withColumn("token_groups", F.lit(None).cast("array<struct<a:array<int>,b:array<int>>>")).schema
    kind = pa.list_(pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))]))
    ids = lambda side: [int(i) for i in side.split(",")]

    def align(batches) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(received())
        for batch in batches:
            for first, texts in _blocks(batch.column(text)):
                for i, parts in enumerate(aligner.split(texts), first):  # row by row: groups take far more room than text
                    groups = [dict(zip("ab", map(ids, group.split("|")))) for group in (aligner.groups(parts) or "").split(";") if group]
                    yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, pa.array([groups], kind)],
                                                     names=[*batch.schema.names, "token_groups"])

    return kept.mapInArrow(align, schema)
