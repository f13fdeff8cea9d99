"""Whole texts as UTF-8 byte arrays: words, word windows and substring hashes of many texts at once.

A *block* is a run of texts laid end to end: ``data`` holds their bytes and
``offsets[i]:offsets[i + 1]`` are those of text ``i``. Words are maximal runs of
bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, and never reach into the next text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64


def blocks(texts: pa.Array, target: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, data, offsets) of runs of whole texts with about ``target`` bytes; null is empty.

    A longer text is a block of its own.
    """
    if not len(texts):
        return
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, positions, content = texts.buffers()
    offsets = np.frombuffer(positions, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + target, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, content[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and ``bounds``: text i has the words bounds[i]:bounds[i + 1]."""
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    after_space = np.ones(len(data), bool)
    after_space[1:] = ~solid[:-1]
    before_space = np.ones(len(data), bool)
    before_space[:-1] = ~solid[1:]
    starts = np.flatnonzero(solid & (after_space | edge[:-1]))
    ends = np.flatnonzero(solid & (before_space | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers one to one."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class SubstringHash:
    """64-bit hashes of substrings; equal substrings of any two blocks have equal hashes."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self):
        self.powers = self.inverses = np.ones(1, U64)
        self.values = mix(np.arange(1, 257, dtype=U64) * U64(0xD1342543DE82EF95))

    def _grow(self, n: int) -> None:
        if n > len(self.powers):
            n = max(n, 1 << 21)
            for name, base in (("powers", self.BASE), ("inverses", pow(self.BASE, -1, 1 << 64))):
                factors = np.full(n, base, U64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums that ``of`` takes differences from."""
        self._grow(len(data) + 1)
        out = np.zeros(len(data) + 1, U64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, starts, ends) -> np.ndarray:
        """Hashes of the substrings starts[i]:ends[i]."""
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` successive words, and the bounds of each text's runs.

    A text with fewer words, but at least one, has its whole sequence as its only run.
    """
    counts = np.diff(bounds)
    n = len(hashes)
    runs = np.zeros(n, U64)
    if n >= size:
        last = n - size + 1
        for k in range(size):
            runs[:last] = mix(runs[:last] * U64(3) + hashes[k:k + last])
    inside = np.arange(n) - np.repeat(bounds[:-1], counts) <= np.repeat(counts, counts) - size
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.full(1, counts[i], U64)
        for h in hashes[bounds[i]:bounds[i + 1]]:
            value = mix(value * U64(5) + h)
        runs[bounds[i]] = value[0]
        inside[bounds[i]] = True
    kept = np.where((counts > 0) & (counts < size), 1, np.maximum(counts - size + 1, 0))
    return runs[inside], np.concatenate([[0], np.cumsum(kept)])
