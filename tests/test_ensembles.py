"""Ensembles and support vectors on small made-up series."""

import numpy as np
import pytest

from tickcast.models.ensembles import (AdaBoost, Boosting, ChosenForest, ExtraTrees, Forest, Stacking, chosen_ridge, folds,
                                       regularised_boosting)
from tickcast.models.linear import RidgeModel
from tickcast.models.support_vectors import ChosenSupportVectors, SupportVectors, kernel, solve


def rows(n=90, seed=1):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 4))
    return X, np.sin(2 * X[:, 0]) + 0.5 * X[:, 1] + 0.1 * rng.normal(size=n)


def test_penalised_leaves_by_hand():
    # One cut at 1.5; what is left over the mean 5 is -3, -1 | 1, 3, and each leaf divides by its rows and one more.
    X, y = np.array([[0.0], [1.0], [2.0], [3.0]]), np.array([2.0, 4.0, 6.0, 8.0])
    one = Boosting(rounds=1, rate=0.5, depth=1, penalty=1.0).fit(X, y)
    assert np.allclose(one.predict(X), 5 + 0.5 * np.array([-4 / 3, -4 / 3, 4 / 3, 4 / 3]))
    two = Boosting(rounds=2, rate=0.5, depth=1, penalty=1.0).fit(X, y)
    left = (-4 + 4 / 3) / 3  # the second round divides what the first left over
    assert np.allclose(two.predict(X), one.predict(X) + 0.5 * np.array([left, left, -left, -left]))


def test_thousand_rounds_approach_the_labels():
    X, y = rows(40)
    model = regularised_boosting().fit(X, y)
    assert model.rounds == 1000
    before, after = ((y - y.mean()) ** 2).mean(), ((y - model.predict(X)) ** 2).mean()
    assert 0.1 * before < after < 0.6 * before  # rate 0.001 closes about half of the gap


def test_boosted_models_grown_together_equal_single_ones():
    rng = np.random.default_rng(8)
    parts = [(rng.normal(size=(n, 4)), rng.normal(size=n)) for n in (50, 41, 1, 40)]
    settings = {"rounds": 30, "rate": 0.1, "depth": 4, "penalty": 1.0, "total_gain": 0.5}
    together, new = Boosting(**settings).fit_each(parts), rng.normal(size=(20, 4))
    for model, (X, y) in zip(together, parts, strict=True):
        np.testing.assert_allclose(model.predict(new), Boosting(**settings).fit(X, y).predict(new), atol=1e-12)


@pytest.mark.parametrize("make", [lambda: Boosting(40, 0.1, 5, 1.0), lambda: Forest(3, 20), lambda: ChosenForest(3)])
def test_stored_and_resumed_equals_uninterrupted(make):
    X, y = rows(60)
    whole = make().fit(X[:50], y[:50])
    stored = {k: np.array(v, float).ravel() for k, v in whole.arrays().items()}
    resumed = make().restore(stored)
    for part in (slice(50, 51), slice(51, 60)):
        whole.partial_fit(X[part], y[part])
        resumed = make().restore({k: np.array(v, float) for k, v in resumed.partial_fit(X[part], y[part]).arrays().items()})
    assert np.allclose(whole.predict(X), resumed.predict(X))


def test_rounds_may_be_split_over_fits():
    X, y = rows()
    whole = Boosting(30, 0.1, 4, 1.0).fit(X, y)
    parts = Boosting(10, 0.1, 4, 1.0).fit(X, y).partial_fit(X, y).partial_fit(X, y)
    assert np.allclose(whole.predict(X), parts.predict(X))


def test_grid_search_equals_fitting_every_candidate():
    X, y = rows(50)

    class Small(ChosenForest):
        SIZES, GAINS, DEPTHS = (5, 10), (1e-1, 1e-3), (2, 6)

    found = Small(4).fit(X, y)
    errors = {}
    for size in Small.SIZES:
        for gain in Small.GAINS:
            for depth in Small.DEPTHS:
                each = [np.zeros(0)]
                for train, held in folds(len(y)):
                    forest = Forest(4, max(Small.SIZES), depth, gain).fit(X[train], y[train])
                    each.append((forest.trees_.predict(X[held])[:size].mean(0) - y[held]) ** 2)
                errors[size, gain, depth] = np.concatenate(each).sum()
    assert np.isclose(errors[found.count, found.least_gain, found.depth], min(errors.values()))
    assert len(found.trees_.root) == found.count


def test_adaboost_is_the_weighted_median_of_its_trees():
    X, y = rows()
    model = AdaBoost(2, rounds=9, depth=3).fit(X, y)
    each = np.stack([tree.predict(X)[0] for tree in model.trees_])
    for column, got in zip(each.T, model.predict(X)):
        order = np.argsort(column, kind="stable")
        reached = np.cumsum(np.array(model.weights_)[order])
        assert got == column[order][np.searchsorted(reached, reached[-1] / 2)]


def test_members_beat_the_mean_on_held_out_rows():
    X, y = rows(300)
    train, test = slice(0, 200), slice(200, 300)
    variance = ((y[test] - y[train].mean()) ** 2).mean()
    stacked = Stacking([lambda: Forest(1, 30), lambda: Boosting(60, 0.1, 4, 1.0)])
    for model in (Forest(1, 50), ExtraTrees(1, 50), AdaBoost(1, 30), stacked):
        assert ((model.fit(X[train], y[train]).predict(X[test]) - y[test]) ** 2).mean() < 0.35 * variance


def test_chosen_ridge_has_the_least_fold_error():
    X, y = rows(40)
    errors = {a: sum(((RidgeModel(a).fit(X[t], y[t]).predict(X[h]) - y[h]) ** 2).sum() for t, h in folds(40)) for a in (0.001, 10.0, 1e4)}
    assert chosen_ridge(X, y, list(errors)).alpha == min(errors, key=errors.get)


@pytest.mark.parametrize("name", ["rbf", "poly"])
def test_support_vectors_close_the_duality_gap(name):
    X, y = rows(60)
    K, epsilon, C = kernel(X, X, name, 3, 0.25), 0.1, 2.0
    weights, intercept = solve(K, y, epsilon, C, 1e-8)
    errors = np.maximum(np.abs(K @ weights + intercept - y) - epsilon, 0)
    assert abs(weights.sum()) < 1e-9 and np.abs(weights).max() <= C + 1e-12
    primal = weights @ K @ weights / 2 + C * errors.sum()
    dual = -weights @ K @ weights / 2 + y @ weights - epsilon * np.abs(weights).sum()
    assert abs(primal - dual) < 1e-4 * abs(primal)


def test_wide_tolerance_gives_the_middle_and_a_narrow_one_follows_the_inputs():
    X, y = rows(160)
    assert np.allclose(ChosenSupportVectors().fit(X, y / 100).predict(X), (y.max() + y.min()) / 200)
    close = ChosenSupportVectors(epsilons=(0.05,), degrees=(3,), tolerances=(1e-4,)).fit(X[:120], y[:120])
    assert isinstance(close, SupportVectors)
    assert ((close.predict(X[120:]) - y[120:]) ** 2).mean() < 0.4 * y.var()


def test_kernels_are_shared_by_fits_and_left_out_where_a_constant_is_enough(monkeypatch):
    import tickcast.models.support_vectors as module
    sizes = []
    monkeypatch.setattr(module, "kernel", lambda A, B, *rest: sizes.append((len(A), len(B))) or kernel(A, B, *rest))
    X, y = rows(40)
    ChosenSupportVectors().fit(X, y / 100).predict(X)
    assert sizes == []
    ChosenSupportVectors(("rbf",), (3,), (0.1, 0.2), (1.0, 2.0), (1e-3,)).fit(X, y)
    assert sum(a == b for a, b in sizes) == 5 + 1  # one for each fold, one for the chosen settings


def test_rounds_on_a_single_row_grow_no_trees(monkeypatch):
    import tickcast.models.ensembles as module
    X, y = rows(30)
    model = Boosting(20, 0.1, 4, 1.0).fit(X, y)
    before = model.predict(X[:1])[0]
    monkeypatch.setattr(module, "grow", None)
    after = model.partial_fit(X[:1], y[:1] + 1).predict(X[:1])[0]
    assert np.isclose(y[0] + 1 - after, (y[0] + 1 - before) * (1 - 0.1 / 2) ** 20)


def test_adaboost_asks_all_trees_at_once(monkeypatch):
    from tickcast.models.trees import Trees
    X, y = rows()
    model, calls, predict = AdaBoost(2, rounds=9, depth=3).fit(X, y), [], Trees.predict
    monkeypatch.setattr(Trees, "predict", lambda self, *rest: calls.append(len(self.root)) or predict(self, *rest))
    model.predict(X)
    assert calls == [len(model.trees_)]
