"""Byte-level BPE: encode whole texts to token ids with character offsets, and decode ids back to bytes.

The rank file is read once by the calling process and sent to the tasks, which
hand each distinct word to the ``tokenizers`` library and reuse its ids. That library works on printable stand-ins for bytes, so a table maps every
byte to its stand-in character for encoding and back for decoding. A token may
end inside a character: its offset is then the character that holds its first
byte, and decoding joins bytes before anything is read as UTF-8.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.sending import sent

#: Splits text into the pieces that are encoded separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words, and distinct pieces, whose ids a task remembers before it starts afresh.
REMEMBERED = 200_000
#: Characters of texts whose ids are returned together; a longer text is returned alone.
TOGETHER = 1_000_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else one from U+0100 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by id, from a file with one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def merge_list(tokens: list[bytes]) -> list[tuple[bytes, bytes]]:
    """The two parts that each longer token is joined from, in rank order.

    The parts are what the tokens of lower rank leave of it.
    """
    rank = {token: i for i, token in enumerate(tokens)}
    merges = []
    for i, token in enumerate(tokens):
        parts = [token[k:k + 1] for k in range(len(token))]
        while len(parts) > 2:
            options = [(rank.get(a + b, i), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
            best, k = min(options)
            if best >= i:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        if len(parts) == 2:
            merges.append((parts[0], parts[1]))
    return merges


@dataclass(frozen=True)
class Vocabulary:
    """What a task needs to build its encoder: token bytes by id, and the merges in rank order."""

    tokens: list[bytes]
    merges: list[tuple[bytes, bytes]]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        tokens = read_ranks(path)
        return cls(tokens, merge_list(tokens))


class PieceIds(dict):
    """Packed ids of each distinct piece."""

    def __init__(self, vocabulary: Vocabulary):
        from tokenizers import models

        super().__init__()
        self.shown = dict(enumerate(byte_characters()))
        text = lambda token: token.decode("latin-1").translate(self.shown)
        self.tokenize = models.BPE(vocab={text(t): i for i, t in enumerate(vocabulary.tokens)},
                                   merges=[(text(a), text(b)) for a, b in vocabulary.merges],
                                   cache_capacity=0).tokenize

    def __missing__(self, piece: str) -> bytes:
        tokens = self.tokenize(piece.encode().decode("latin-1").translate(self.shown))
        packed = self[piece] = array("I", [token.id for token in tokens]).tobytes()
        return packed


class WordIds(dict):
    """Packed ids of a space and the characters up to the next space, by those characters.

    A piece always begins at a space that a visible character follows, so text
    can be cut there and every part encoded, and remembered, by itself. Other
    spaces belong to longer white space; they raise ``LookupError``.
    """

    def __init__(self, vocabulary: Vocabulary):
        import regex

        super().__init__()
        self.split = regex.compile(PIECES).findall
        self.pieces = PieceIds(vocabulary)

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise LookupError(word)
        packed = self[word] = self.ids(" " + word)
        return packed

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def trim(self) -> None:
        """Forget everything once too much is remembered."""
        for known in (self, self.pieces):
            if len(known) > REMEMBERED:
                known.clear()


class Codec:
    """Encoder and decoder of one task."""

    def __init__(self, vocabulary: Vocabulary):
        self.words = WordIds(vocabulary)
        self.tokens = vocabulary.tokens
        self.lengths = np.array([len(t) for t in self.tokens])

    def encode(self, text: str) -> np.ndarray:
        """Ids as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        self.words.trim()
        try:
            packed = self.words.ids(first) + b"".join(map(self.words.__getitem__, rest))
        except LookupError:
            packed = self.words.ids(text)
        return np.frombuffer(packed, "<u4")

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def character_offsets(self, text: str, ids: np.ndarray) -> np.ndarray:
        """For each id, the position in ``text`` of the character that holds its first byte."""
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        first = np.cumsum(self.lengths[ids]) - self.lengths[ids]
        return character[first]


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Every row of ``df`` with ``token_ids`` and ``token_starts`` (character offsets) appended.

    The whole text is encoded, without special tokens; a null or empty text has
    no ids. Columns of the same names are replaced.
    """
    received = sent(df, Vocabulary.read(ranks_path))
    kept = df.drop("token_ids", "token_starts")
    schema = kept.withColumn("token_ids", F.lit(None).cast("array<int>")) \
                 .withColumn("token_starts", F.lit(None).cast("array<int>")).schema

    def encode(batches):
        codec = Codec(received())
        for batch in batches:
            first, found, characters = 0, [], 0
            for row, value in enumerate(batch.column(text), 1):
                value = value.as_py() or ""
                ids = codec.encode(value)
                found.append((ids.astype(np.int32), codec.character_offsets(value, ids).astype(np.int32)))
                characters += len(value)
                if characters >= TOGETHER or row == len(batch):
                    ends = pa.array(np.concatenate([[0], np.cumsum([len(ids) for ids, _ in found])]), pa.int32())
                    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(column))) for column in zip(*found)]
                    yield pa.RecordBatch.from_arrays([*batch.slice(first, row - first).columns, *lists],
                                                     names=[*batch.schema.names, "token_ids", "token_starts"])
                    first, found, characters = row, [], 0

    return kept.mapInArrow(encode, schema)


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "token_ids") -> DataFrame:
    """Every row of ``df`` with ``decoded``, the bytes that its ids stand for (null ids: none)."""
    received = sent(df, Vocabulary.read(ranks_path))
    kept = df.drop("decoded")
    schema = kept.withColumn("decoded", F.lit(None).cast("binary")).schema

    def decode(batches):
        codec = Codec(received())
        for batch in batches:
            rows = batch.column(ids).to_pylist()
            decoded = [codec.decode(np.array(r or [], np.int64)) for r in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    return kept.mapInArrow(decode, schema)


ROUND_TRIP = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def round_trip_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every document and return digests of its ids and of its decoded bytes.

    One row for each input row, repeated rows included. Null text counts as
    empty; columns other than ``doc_id`` and ``text`` are not read.
    """
    received = sent(documents, Vocabulary.read(ranks_path))

    def digests(batches):
        codec = Codec(received())
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = codec.encode(text.as_py() or "")
                rows.append((len(ids), sha(ids), sha(codec.decode(ids))))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), *[pa.array(c, pa.string()) for c in columns[1:]]],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(digests, ROUND_TRIP)
