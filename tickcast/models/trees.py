"""Regression trees for one series, grown level by level with whole-array operations.

A series has a few hundred training rows, so a single tree is small work; what
counts is that several trees grow together. The rows of all trees lie in one
list, sorted by node and feature value, and each level scores every cut of every
node at once. Rows leave the list as soon as their node can gain nothing more.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

NO_GAIN = 1e-15


@dataclass
class Trees:
    """Nodes of several trees. A node's children are ``left`` and ``left + 1``; a leaf has ``left`` -1."""

    root: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray   # squared error that the node's cut removes, per training row of the tree
    level: np.ndarray

    def predict(self, X: np.ndarray, depth: int | None = None, least_gain: float = 0.0) -> np.ndarray:
        """Predictions by tree and row, as if growth had stopped at ``depth`` or below ``least_gain``."""
        node = np.repeat(self.root[:, None], len(X), axis=1)
        rows = np.arange(len(X))
        while True:
            inner = (self.left[node] >= 0) & (self.gain[node] >= least_gain)
            if depth is not None:
                inner &= self.level[node] < depth
            if not inner.any():
                return self.value[node]
            right = X[rows, self.feature[node]] > self.cut[node]
            node = np.where(inner, self.left[node] + right, node)

    def joined(self, other: Trees) -> Trees:
        moved = Trees(other.root + len(self.value), other.feature, other.cut,
                      np.where(other.left >= 0, other.left + len(self.value), -1), other.value, other.gain, other.level)
        return Trees(*(np.concatenate([getattr(self, f.name), getattr(moved, f.name)]) for f in fields(Trees)))

    @classmethod
    def together(cls, parts: list[Trees]) -> Trees:
        """Join many trees at once."""
        sizes = np.array([len(t.value) for t in parts])
        starts = np.cumsum(sizes) - sizes
        arrays = {f.name: np.concatenate([getattr(t, f.name) for t in parts]) for f in fields(cls)}
        arrays["root"] += np.repeat(starts, [len(t.root) for t in parts])
        arrays["left"] = np.where(arrays["left"] >= 0, arrays["left"] + np.repeat(starts, sizes), -1)
        return cls(**arrays)

    def arrays(self) -> dict[str, np.ndarray]:
        return {f.name: getattr(self, f.name) for f in fields(Trees)}

    @classmethod
    def of_arrays(cls, arrays: dict[str, np.ndarray]) -> Trees:
        whole = ("root", "feature", "left", "level")
        return cls(**{f.name: np.asarray(arrays[f.name], np.int64 if f.name in whole else float) for f in fields(cls)})


def random_share(seed: int, tree: np.ndarray, node: np.ndarray, feature: np.ndarray) -> np.ndarray:
    """A number from 0 to 1 for each tree, node (1 for the root, 2k and 2k + 1 below k) and feature."""
    x = np.uint64(seed)
    for part in (tree, node, feature):
        x = (x ^ np.asarray(part).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        x = x ^ (x >> np.uint64(29))
    return (x >> np.uint64(11)) / float(1 << 53)


def value_ranks(X: np.ndarray) -> np.ndarray:
    """Place of each value among the different values of its feature, by feature and row."""
    columns = np.ascontiguousarray(X.T)
    order = np.argsort(columns, axis=1, kind="stable")
    values = np.take_along_axis(columns, order, 1)
    ranks = np.zeros(columns.shape, np.min_scalar_type(len(X)))  # short integers are sorted and moved fastest
    np.put_along_axis(ranks, order[:, 1:], np.cumsum(values[:, 1:] > values[:, :-1], axis=1).astype(ranks.dtype), 1)
    return ranks


def sorted_rows(ranks: np.ndarray, trees: int = 1) -> np.ndarray:
    """Rows of each feature in order of value, by tree."""
    by_tree = ranks.reshape(len(ranks), trees, -1)
    order = np.argsort(by_tree, axis=2, kind="stable")
    return (order + by_tree.shape[2] * np.arange(trees)[:, None]).reshape(ranks.shape)


def taken(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[places]`` for places that are known to exist, which need no check."""
    return values.take(places, out=np.empty(places.shape, values.dtype), mode="clip")


def pairs(left: np.ndarray, both: np.ndarray) -> np.ndarray:
    """Values of the left and the right children in turn, from those of the left ones and of their parents."""
    out = np.empty(2 * len(left), left.dtype)
    out[::2], out[1::2] = left, both - left
    return out


@dataclass
class Cuts:
    """The best cut of each node: its score, and which rows (in the order of the list) go to the right."""

    feature: np.ndarray
    cut: np.ndarray
    score: np.ndarray
    left_count: np.ndarray
    left_sum: np.ndarray
    right: np.ndarray


def best_cuts(X, y, order, places, ranks, starts, counts, sums, penalty, unit) -> Cuts:
    """Try all cuts between different values.

    With L and S the sums of the left side and of the node, the squares of both
    sides are ``(L - S * left / all)^2 * all / (left * right)`` and a part that all
    cuts of the node share, where each side counts ``penalty`` rows more.
    """
    n = order.shape[1]
    of, at = np.repeat(np.arange(len(counts)), counts), np.arange(n)
    score = taken(y, order)
    left = at - starts[of] + 1 + penalty
    whole = counts + 2 * penalty
    running = np.cumsum(score, axis=1)
    before = running[0].take(starts - 1)
    before[0] = 0.0
    share = left / whole[of]
    last = starts + counts - 1
    share[last] = 0.5
    weight = 1 / (share * (1 - share) * whole[of])
    weight[last] = 0.0
    np.subtract(running, before[of] + sums[of] * share, out=score)
    score *= score
    score *= weight
    score[:, :-1] *= places[:, 1:] != places[:, :-1]
    best = np.maximum.reduceat(score, starts, axis=1)
    enough = best.max(0) - unit / 2
    feature = (best >= enough).argmax(0)
    hits = np.flatnonzero(score[feature[of], at] >= enough[of])
    at = hits[np.searchsorted(hits, starts)]
    after = np.minimum(at + 1, n - 1)
    left_sum = running[feature, at] - np.where(starts > 0, running[feature, starts - 1], 0.0)
    low, high = X[order[feature, at], feature], X[order[feature, after], feature]
    cut = (low + high) / 2
    cut = np.where(cut < high, cut, low)  # halfway between neighbouring numbers may be the upper one
    right = ranks[feature[of], order[0]] > places[feature, at][of]
    top = np.where(enough > 0, score[feature, at] + sums ** 2 / whole, -np.inf)
    return Cuts(feature, cut, top, at + 1 - starts, left_sum, right)


def random_cuts(columns, y, rows, share, starts, counts, sums, penalty, unit) -> Cuts:
    """Try one cut for each node and feature, at ``share`` of the way from the least to the largest value."""
    values = columns.take(rows, axis=1, mode="clip")
    low, high = np.minimum.reduceat(values, starts, axis=1), np.maximum.reduceat(values, starts, axis=1)
    cuts = low + (high - low) * share
    left = values <= np.repeat(cuts, counts, axis=1)
    left_count = np.add.reduceat(left, starts, axis=1, dtype=np.int64)
    left_sum = np.add.reduceat(left * y[rows], starts, axis=1)
    right_count = counts - left_count
    with np.errstate(divide="ignore", invalid="ignore"):
        score = left_sum ** 2 / (left_count + penalty) + (sums - left_sum) ** 2 / (right_count + penalty)
    score[right_count == 0] = -np.inf
    feature, node = (score >= score.max(0) - unit / 2).argmax(0), np.arange(len(counts))
    right = ~left[np.repeat(feature, counts), np.arange(len(rows))]
    return Cuts(feature, cuts[feature, node], score[feature, node], left_count[feature, node], left_sum[feature, node], right)


def grow(X: np.ndarray, y: np.ndarray, depth: int, trees: int = 1, least_gain: float | np.ndarray = 0.0, penalty: float = 0.0,
         seed: int | None = None, first: int = 0, ranks: np.ndarray | None = None,
         order: np.ndarray | None = None, sizes: np.ndarray | None = None) -> tuple[Trees, np.ndarray]:
    """Grow ``trees`` trees, each on its own successive share of the rows; also return each row's leaf.

    A node is cut where the sum of squares ``sum(y)^2 / (rows + penalty)`` of both
    sides is largest, if this removes at least ``least_gain`` of squared error
    per row of the tree; ties go to the first cut of the first feature. Leaves
    predict ``sum(y) / (rows + penalty)``. With ``seed`` every feature has one
    random cut for each node, drawn for trees numbered from ``first``, else all
    cuts between different values are tried. ``ranks`` and ``order`` are those of
    :func:`value_ranks` and :func:`sorted_rows`, if they are known. The shares are
    equal unless ``sizes`` gives them, which needs ``order``; ``least_gain`` may differ by tree.
    """
    sizes = np.full(trees, len(X) // trees) if sizes is None else sizes
    size, least = sizes, np.broadcast_to(least_gain, trees)  # by listed node
    if seed is None:
        ranks = value_ranks(X) if ranks is None else ranks
        order = sorted_rows(ranks, trees) if order is None else order
        places = np.take_along_axis(ranks, order, 1)
    else:
        order, columns = np.arange(len(X))[None], np.ascontiguousarray(X.T)
    every = np.arange(X.shape[1])[:, None]
    squares = y * y
    unit = 1e-10 * (np.mean(squares) or 1.0)  # scores that differ by less are equal but for rounding
    counts, sums = sizes, np.add.reduceat(y, np.cumsum(sizes) - sizes)
    names = np.ones(trees, np.uint64)   # 1 for the root, 2k and 2k + 1 for the children of k
    tree = first + np.arange(trees)
    ids = np.arange(trees)              # numbers of the listed nodes
    values, made = [sums / (counts + penalty)], []
    leaf = np.repeat(np.arange(trees), sizes)
    side = np.zeros(len(X), np.int8)
    total = trees
    for level in range(depth):
        starts = np.cumsum(counts) - counts
        if seed is None:
            found = best_cuts(X, y, order, places, ranks, starts, counts, sums, penalty, unit)
        else:
            found = random_cuts(columns, y, order[0], random_share(seed, tree, names, every), starts, counts, sums, penalty, unit)
        gain = (found.score - sums ** 2 / (counts + penalty)) / size
        split = np.isfinite(gain) & (gain > NO_GAIN) & (gain >= least)
        cut = np.flatnonzero(split)
        if not len(cut):
            break
        made.append((ids[cut], found.feature[cut], found.cut[cut], gain[cut]))
        # Children stand in pairs.
        stays = np.repeat(split, counts)
        rows = order[0][stays]
        child = np.repeat(2 * np.arange(len(cut)), counts[cut]) + found.right[stays]
        counts = pairs(found.left_count[cut], counts[cut])
        sums = pairs(found.left_sum[cut], sums[cut])
        k = len(counts)
        means = sums / (counts + penalty)
        values.append(means)
        leaf[rows] = total + child
        # No cut removes more than all of a node's squared error. Of the nodes that go on, the left ones are listed first.
        size, least = np.repeat(size[cut], 2), np.repeat(least[cut], 2)
        most = (np.bincount(child, squares[rows], k) - sums * means) / size
        goes_on = (counts > 1) & (most > NO_GAIN) & (most >= least * (1 - 1e-9))
        on = np.concatenate([2 * np.flatnonzero(goes_on[::2]), 2 * np.flatnonzero(goes_on[1::2]) + 1])
        if not len(on):
            break
        side[order[0]] = 0
        side[rows] = np.where(goes_on, 1 + np.arange(k) % 2, 0)[child]
        sides = taken(side, order).ravel()
        kept = np.concatenate([np.flatnonzero(sides == k).reshape(len(order), -1) for k in (1, 2)], axis=1)
        order = taken(order.ravel(), kept)
        if seed is None:
            places = taken(places.ravel(), kept)
        if seed is not None:
            names, tree = 2 * names[cut[on // 2]] + (on % 2).astype(np.uint64), tree[cut[on // 2]]
        counts, sums, ids, size, least = counts[on], sums[on], total + on, size[on], least[on]
        total += k
    value = np.concatenate(values)
    grown = Trees(np.arange(trees), np.zeros(len(value), np.int64), np.zeros(len(value)), np.full(len(value), -1), value,
                  np.zeros(len(value)), np.repeat(np.arange(len(values)), [len(v) for v in values]))
    if made:
        node, feature, cut, gain = (np.concatenate(c) for c in zip(*made))
        grown.feature[node], grown.cut[node], grown.gain[node] = feature, cut, gain
        grown.left[node] = trees + 2 * np.arange(len(node))
    return grown, leaf
