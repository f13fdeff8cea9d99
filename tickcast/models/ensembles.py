"""Tree ensembles for one series: forests, boosting, voting and stacking.

Each estimator has ``fit(X, y)`` and ``predict(X)``. Those that a later day goes
on with also have ``partial_fit(X, y)`` for new rows alone, and ``arrays`` and
``restore`` to keep them in a table.
"""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from itertools import product

import numpy as np

from tickcast.models.linear import RidgeModel
from tickcast.models.trees import Trees, grow, sorted_rows, value_ranks

FOLDS = 5
#: Trees that are grown together. Their rows should fit the processor's cache.
TREES_AT_ONCE = 20
#: Extremely randomised trees that draw their cuts from one seed.
TREES_PER_SEED = 100


def folds(n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(training rows, held-out rows) of five successive blocks."""
    blocks = [block for block in np.array_split(np.arange(n), FOLDS) if len(block)]
    return [(np.setdiff1d(np.arange(n), block), block) for block in blocks if len(block) < n]


def chosen_ridge(X: np.ndarray, y: np.ndarray, alphas) -> RidgeModel:
    """Ridge with the penalty of the least squared error over the folds."""
    errors = [sum(((RidgeModel(a).fit(X[t], y[t]).predict(X[h]) - y[h]) ** 2).sum() for t, h in folds(len(y))) for a in alphas]
    return RidgeModel(alphas[int(np.argmin(errors))]).fit(X, y)


class DecisionTree:
    depth = 21

    def fit(self, X: np.ndarray, y: np.ndarray) -> DecisionTree:
        self.trees_ = grow(X, y, self.depth)[0]
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        return self.trees_.predict(X)[0]


class Forest:
    """Mean of trees, each grown on as many rows drawn with replacement as there are."""

    def __init__(self, seed: int = 21, trees: int = 200, depth: int = 42, least_gain: float = 1e-8):
        self.seed, self.count, self.depth, self.least_gain = seed, trees, depth, least_gain

    def fit(self, X: np.ndarray, y: np.ndarray) -> Forest:
        rng = np.random.default_rng(self.seed)
        ranks, grown = value_ranks(X), []
        for first in range(0, self.count, TREES_AT_ONCE):
            n = min(TREES_AT_ONCE, self.count - first)
            rows = rng.integers(0, len(y), n * len(y))
            grown.append(grow(X[rows], y[rows], self.depth, n, self.least_gain, ranks=ranks[:, rows])[0])
        self.trees_ = Trees.together(grown)
        return self

    def partial_fit(self, X: np.ndarray, y: np.ndarray) -> Forest:
        """Add one tree, grown on the new rows only."""
        rows = np.random.default_rng(self.seed + len(self.trees_.root)).integers(0, len(y), len(y))
        self.trees_ = self.trees_.joined(grow(X[rows], y[rows], self.depth, 1, self.least_gain)[0])
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        return self.trees_.predict(X).mean(0)

    def arrays(self) -> dict[str, np.ndarray]:
        return self.trees_.arrays() | {"settings": np.array([self.depth, self.least_gain])}

    def restore(self, arrays: dict[str, np.ndarray]) -> Forest:
        self.trees_ = Trees.of_arrays(arrays)
        self.depth, self.least_gain = int(arrays["settings"][0]), float(arrays["settings"][1])
        return self


class ChosenForest(Forest):
    """A forest whose size, least gain and depth have the least squared error over the folds.

    A deep forest contains those of fewer trees, less depth or a higher least
    gain, so one forest for each fold serves every candidate.
    """

    SIZES, GAINS, DEPTHS = (100, 200), (1e-7, 1e-8, 1e-9), (10, 21, 42)

    def fit(self, X: np.ndarray, y: np.ndarray) -> ChosenForest:
        candidates = list(product(self.SIZES, self.GAINS, self.DEPTHS))
        errors = np.zeros(len(candidates))
        for train, held in folds(len(y)):
            largest = Forest(self.seed, max(self.SIZES), max(self.DEPTHS), min(self.GAINS)).fit(X[train], y[train]).trees_
            for gain, depth in product(self.GAINS, self.DEPTHS):
                each = largest.predict(X[held], depth, gain)
                for size in self.SIZES:
                    errors[candidates.index((size, gain, depth))] += ((each[:size].mean(0) - y[held]) ** 2).sum()
        self.count, self.least_gain, self.depth = candidates[int(np.argmin(errors))]
        return super().fit(X, y)


class ExtraTrees:
    """Mean of trees that try one random cut for each feature and node, all grown on every row."""

    def __init__(self, seed: int = 21, trees: int = 200, depth: int = 21):
        self.seed, self.count, self.depth = seed, trees, depth

    def fit(self, X: np.ndarray, y: np.ndarray) -> ExtraTrees:
        grown = []
        for first in range(0, self.count, TREES_AT_ONCE):
            n = min(TREES_AT_ONCE, self.count - first)
            seed, place = self.seed + first // TREES_PER_SEED, first % TREES_PER_SEED
            grown.append(grow(np.tile(X, (n, 1)), np.tile(y, n), self.depth, n, seed=seed, first=place)[0])
        self.trees_ = Trees.together(grown)
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        return self.trees_.predict(X).mean(0)


class AdaBoost:
    """AdaBoost.R2 (Drucker, 1997) with linear loss: the weighted median of trees grown on rows drawn by weight."""

    def __init__(self, seed: int = 21, rounds: int = 200, rate: float = 0.5, depth: int = 21, least_gain: float = 5e-6):
        self.seed, self.rounds, self.rate, self.depth, self.least_gain = seed, rounds, rate, depth, least_gain

    def fit(self, X: np.ndarray, y: np.ndarray) -> AdaBoost:
        rng = np.random.default_rng(self.seed)
        share, ranks = np.full(len(y), 1 / len(y)), value_ranks(X)
        self.trees_, self.weights_ = [], []
        for _ in range(self.rounds):
            rows = rng.choice(len(y), len(y), p=share)
            tree = grow(X[rows], y[rows], self.depth, least_gain=self.least_gain, ranks=ranks[:, rows])[0]
            errors = np.abs(tree.predict(X)[0] - y)
            loss = errors / (errors.max() or 1.0)
            mean = float(share @ loss)
            if mean >= 0.5 and self.trees_:
                break
            self.trees_.append(tree)
            if mean <= 0 or mean >= 0.5:
                self.weights_.append(1.0)
                break
            beta = mean / (1 - mean)
            self.weights_.append(self.rate * np.log(1 / beta))
            share = share * beta ** ((1 - loss) * self.rate)
            share /= share.sum()
        self.all_ = Trees.together(self.trees_)
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        each = self.all_.predict(X)
        order = np.argsort(each, axis=0, kind="stable")
        reached = np.cumsum(np.array(self.weights_)[order], axis=0)
        median = (reached >= reached[-1] / 2).argmax(0)
        return each[order[median, np.arange(len(X))], np.arange(len(X))]


class Boosting:
    """Rounds of trees fitted to what the ones before leave over, for squared loss.

    A leaf predicts ``sum of what is left / (rows + penalty)`` and counts
    ``rate`` times. ``partial_fit`` continues with as many rounds again on new
    rows alone. Rounds without any cut only add up in ``base_``.
    """

    def __init__(self, rounds: int, rate: float, depth: int, penalty: float = 0.0, least_gain: float = 0.0, total_gain: float = 0.0):
        self.rounds, self.rate, self.depth, self.penalty = rounds, rate, depth, penalty
        self.least_gain, self.total_gain = least_gain, total_gain

    def fit(self, X: np.ndarray, y: np.ndarray) -> Boosting:
        self.base_, self.trees_ = float(y.mean()), None
        return self.partial_fit(X, y)

    def partial_fit(self, X: np.ndarray, y: np.ndarray) -> Boosting:
        if len(y) == 1:  # one row has no cut, so every round only moves the base
            left = float(y[0] - self.predict(X)[0])
            for _ in range(self.rounds):
                step = left / (1 + self.penalty) * self.rate
                left -= step
                self.base_ += step
            return self
        left, ranks, grown = y - self.predict(X), value_ranks(X), []
        order = sorted_rows(ranks)
        for _ in range(self.rounds):
            tree, leaf = grow(X, left, self.depth, 1, max(self.least_gain, self.total_gain / len(y)), self.penalty,
                              ranks=ranks, order=order)
            tree.value *= self.rate
            left = left - tree.value[leaf]
            if len(tree.value) == 1:
                self.base_ += float(tree.value[0])
            else:
                grown.append(tree)
        if grown:
            new = Trees.together(grown)
            self.trees_ = new if self.trees_ is None else self.trees_.joined(new)
        return self

    def fit_each(self, parts: list[tuple[np.ndarray, np.ndarray]]) -> list[Boosting]:
        """One model for each ``(X, y)``, as ``fit`` makes them. A round grows the trees of all models together."""
        sizes = np.array([len(y) for _, y in parts])
        starts = np.cumsum(sizes) - sizes
        X, means = np.concatenate([X for X, _ in parts]), np.array([y.mean() for _, y in parts])
        left = np.concatenate([y for _, y in parts]) - np.repeat(means, sizes)
        ranks, grown = value_ranks(X), []
        order = np.concatenate([start + sorted_rows(ranks[:, start:start + n]) for start, n in zip(starts, sizes)], axis=1)
        least = np.maximum(self.least_gain, self.total_gain / sizes)
        for _ in range(self.rounds):
            trees, leaf = grow(X, left, self.depth, len(parts), least, self.penalty, ranks=ranks, order=order, sizes=sizes)
            trees.value *= self.rate
            left = left - trees.value[leaf]
            grown.append(trees)
        models = [copy(self) for _ in parts]
        for k, model in enumerate(models):
            model.base_, model.trees_ = float(means[k]), Trees.together(grown)
            model.trees_.root = model.trees_.root[k::len(parts)]
        return models

    def predict(self, X: np.ndarray) -> np.ndarray:
        return np.full(len(X), self.base_) if self.trees_ is None else self.base_ + self.trees_.predict(X).sum(0)

    def arrays(self) -> dict[str, np.ndarray]:
        return {"base": np.array([self.base_])} | ({} if self.trees_ is None else self.trees_.arrays())

    def restore(self, arrays: dict[str, np.ndarray]) -> Boosting:
        self.base_ = float(arrays["base"][0])
        self.trees_ = Trees.of_arrays(arrays) if "root" in arrays else None
        return self


def gradient_boosting() -> Boosting:
    return Boosting(rounds=200, rate=0.5, depth=21, least_gain=5e-6)


def regularised_boosting(rounds: int = 1000, rate: float = 0.001, depth: int = 21) -> Boosting:
    """Boosting with a penalty of one row in each leaf; a cut must remove 1e-6 of squared error in all."""
    return Boosting(rounds, rate, depth, penalty=1.0, total_gain=1e-6)


class Voting:
    """Weighted mean of members, each made by a function that fits it to the rows."""

    def __init__(self, members: list[Callable], weights: tuple[float, ...]):
        self.members, self.weights = members, weights

    def fit(self, X: np.ndarray, y: np.ndarray) -> Voting:
        self.fitted_ = [member(X, y) for member in self.members]
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        return np.average([model.predict(X) for model in self.fitted_], axis=0, weights=self.weights)


def standard_voting(seed: int) -> Voting:
    """Ridge, forest, unpenalised linear and boosted model, weighted 1:8:1:4."""
    return Voting([lambda X, y: chosen_ridge(X, y, (0.001, 0.01, 0.1)), Forest(seed, 500, 42, 1e-7).fit,
                   RidgeModel(0.0).fit, regularised_boosting(500, 0.1, 6).fit], (1, 8, 1, 4))


class Stacking:
    """A ridge over the members' predictions, learnt from rows that the members had not seen."""

    def __init__(self, members: list[Callable], alphas: tuple[float, ...] = (0.01, 0.1)):
        self.members, self.alphas = members, alphas

    def fit(self, X: np.ndarray, y: np.ndarray) -> Stacking:
        unseen, parts = np.zeros((len(y), len(self.members))), folds(len(y))
        data = [*[(X[train], y[train]) for train, _ in parts], (X, y)]
        self.fitted_ = []
        for k, member in enumerate(self.members):
            *partial, whole = member().fit_each(data) if hasattr(member(), "fit_each") else [member().fit(*rows) for rows in data]
            for (_, held), model in zip(parts, partial):
                unseen[held, k] = model.predict(X[held])
            self.fitted_.append(whole)
        self.final_ = chosen_ridge(unseen, y, self.alphas)
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        return self.final_.predict(np.stack([model.predict(X) for model in self.fitted_], 1))


def standard_stacking(seed: int) -> Stacking:
    """A forest and a boosted model below a ridge."""
    return Stacking([lambda: Forest(seed, 200, 42, 1e-8), lambda: regularised_boosting(200, 0.001, 6)])
