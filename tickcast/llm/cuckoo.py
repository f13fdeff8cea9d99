"""A set of 64-bit hashes in two bytes each, from which hashes can be removed again."""

from __future__ import annotations

import pickle

import numpy as np

from tickcast.llm.text_arrays import mix

SLOTS = 4
#: A table takes no more once this share of its slots is used; placing gets slow far beyond it.
FULL = 0.8
#: Moves after which placing counts as failed.
TURNS = 200


class CuckooFilter:
    """Every hash leaves a 16-bit fingerprint in one of two buckets.

    A hash that was added is always found; another one is found by chance about
    once in 8,000 times. ``remove`` may only be given hashes that were added, or
    it could take the fingerprint of another one. The filter grows by further tables.
    """

    def __init__(self, packed: bytes | None = None):
        self.tables: list[np.ndarray] = pickle.loads(packed) if packed else []

    def packed(self) -> bytes:
        return pickle.dumps(self.tables)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), bool)
        for table in self.tables:
            prints, first = _place_of(hashes, table)
            for at in (first, _other(first, prints, table)):
                found |= (table[at] == prints[:, None]).any(1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Add distinct hashes, to the newest table if they fit."""
        if not len(hashes):
            return
        if self.tables and (self.tables[-1] > 0).sum() + len(hashes) <= FULL * self.tables[-1].size:
            table = _filled(self.tables[-1].copy(), hashes)
            if table is not None:
                self.tables[-1] = table
                return
        buckets = 1 << int(np.ceil(np.log2(max(len(hashes) / (SLOTS * FULL), 16))))
        while (table := _filled(np.zeros((buckets, SLOTS), np.uint16), hashes)) is None:
            buckets *= 2
        self.tables.append(table)

    def remove(self, hashes: np.ndarray) -> None:
        for table in reversed(self.tables):
            prints, first = _place_of(hashes, table)
            left = np.ones(len(hashes), bool)
            for i, (print_, a, b) in enumerate(zip(prints, first, _other(first, prints, table))):
                for bucket in (table[a], table[b]):
                    slots = np.flatnonzero(bucket == print_)
                    if len(slots):
                        bucket[slots[0]] = 0
                        left[i] = False
                        break
            hashes = hashes[left]


def _place_of(hashes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint (never 0, which marks a free slot) and first bucket of each hash."""
    prints = (hashes >> np.uint64(48)).astype(np.uint16)
    return np.maximum(prints, 1), (hashes & np.uint64(len(table) - 1)).astype(np.int64)


def _other(bucket: np.ndarray, prints: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The other bucket of a fingerprint; applied twice, it leads back."""
    return bucket ^ (mix(prints.astype(np.uint64) + np.uint64(1)) & np.uint64(len(table) - 1)).astype(np.int64)


def _filled(table: np.ndarray, hashes: np.ndarray) -> np.ndarray | None:
    """``table`` with the hashes added, or None if some found no place.

    In each turn one fingerprint enters each wanted bucket; where the bucket is
    full it replaces one that moves on to its other bucket.
    """
    prints, at = _place_of(hashes, table)
    for turn in range(TURNS):
        if not len(prints):
            return table
        _, first = np.unique(at, return_index=True)
        waiting = np.ones(len(at), bool)
        waiting[first] = False
        buckets, entering = at[first], prints[first]
        free = table[buckets] == 0
        slot = np.where(free.any(1), free.argmax(1), turn % SLOTS)
        moved = table[buckets, slot]
        table[buckets, slot] = entering
        out = moved > 0
        prints = np.concatenate([prints[waiting], moved[out]])
        at = np.concatenate([at[waiting], _other(buckets[out], moved[out], table)])
    return None if len(prints) else table
