"""Trees grown together against a plain recursive build."""

import numpy as np
import pytest

from tickcast.models import ensembles, trees
from tickcast.models.trees import Trees, grow, random_share


def plain_tree(X, y, depth, least_gain=0.0, penalty=0.0, seed=None, tree=0, name=1, size=None):
    """(value, feature, cut, left, right) by trying each cut in turn."""
    size = size or len(y)
    value = y.sum() / (len(y) + penalty)
    best = None
    for f in range(X.shape[1]):
        values = np.unique(X[:, f])
        cuts = (values[1:] + values[:-1]) / 2
        if seed is not None:
            share = float(random_share(seed, np.array([tree]), np.array([name]), np.array([f]))[0])
            cuts = [values[0] + (values[-1] - values[0]) * share] if len(values) > 1 else []
        for cut in cuts:
            left = X[:, f] <= cut
            score = sum(y[s].sum() ** 2 / (s.sum() + penalty) for s in (left, ~left))
            if best is None or score > best[0] + 1e-9:
                best = (score, f, cut, left)
    if depth == 0 or best is None or (best[0] - y.sum() ** 2 / (len(y) + penalty)) / size < max(least_gain, 1e-14):
        return (value,)
    _, f, cut, left = best
    rest = dict(least_gain=least_gain, penalty=penalty, seed=seed, tree=tree, size=size)
    return value, f, cut, plain_tree(X[left], y[left], depth - 1, name=2 * name, **rest), plain_tree(X[~left], y[~left], depth - 1, name=2 * name + 1, **rest)


def look_up(node, x):
    while len(node) > 1:
        node = node[3] if x[node[1]] <= node[2] else node[4]
    return node[0]


@pytest.mark.parametrize("options", [{}, {"penalty": 1.0}, {"least_gain": 0.02}, {"seed": 21}, {"seed": 4, "penalty": 0.5}])
@pytest.mark.parametrize("depth", [1, 3, 21])
def test_equals_a_recursive_build(options, depth):
    rng = np.random.default_rng(depth)
    trees, n = 4, 60
    X = rng.normal(size=(trees * n, 5)).round(1)
    X[:, 4] = 1.0
    y = X[:, 0] * X[:, 1] + rng.normal(size=trees * n)
    grown, leaf = grow(X, y, depth, trees, **options)
    test = rng.normal(size=(50, 5))
    got = grown.predict(test)
    for t in range(trees):
        own = slice(t * n, (t + 1) * n)
        plain = plain_tree(X[own], y[own], depth, tree=t, **options)
        assert np.allclose(got[t], [look_up(plain, x) for x in test])
        assert np.allclose(grown.value[leaf[own]], [look_up(plain, x) for x in X[own]])


def test_a_deep_tree_holds_the_shallow_and_the_pruned_ones():
    rng = np.random.default_rng(2)
    X, y = rng.normal(size=(120, 3)), rng.normal(size=120)
    deep, _ = grow(X, y, 21)
    assert np.allclose(deep.predict(X), y)
    assert np.allclose(deep.predict(X, depth=4, least_gain=0.01), grow(X, y, 4, least_gain=0.01)[0].predict(X))


def test_constant_label_and_a_single_row_are_leaves():
    for n in (1, 5):
        tree, _ = grow(np.arange(2.0 * n).reshape(n, 2), np.ones(n), 21)
        assert len(tree.value) == 1 and tree.value[0] == 1


def test_joined_trees_and_stored_arrays_predict_alike():
    rng = np.random.default_rng(3)
    X, y = rng.normal(size=(80, 3)), rng.normal(size=80)
    a, b = grow(X, y, 5)[0], grow(X, -y, 3)[0]
    both = Trees.of_arrays({k: v.astype(float) for k, v in a.joined(b).arrays().items()})
    assert np.allclose(both.predict(X), np.concatenate([a.predict(X), b.predict(X)]))


def test_neighbouring_numbers_can_be_told_apart():
    low = np.nextafter(1.0, 2.0)
    X, y = np.array([[low], [np.nextafter(low, 2.0)]]), np.array([1.0, 3.0])
    tree, leaf = grow(X, y, 3)
    assert np.allclose(tree.predict(X), y) and np.allclose(tree.value[leaf], y)


def test_rows_that_can_gain_nothing_are_not_sorted_on(monkeypatch):
    looked_at, plain = [], trees.best_cuts
    monkeypatch.setattr(trees, "best_cuts", lambda X, y, order, *rest: looked_at.append(order.shape[1]) or plain(X, y, order, *rest))
    X = np.arange(64.0)[:, None]
    grow(X, np.where(X[:, 0] < 48, 0.0, X[:, 0]), 21)
    assert looked_at[:2] == [64, 16]


def test_random_trees_do_not_depend_on_how_many_grow_together(monkeypatch):
    rng = np.random.default_rng(5)
    X, y = rng.normal(size=(50, 3)), rng.normal(size=50)
    found = []
    for together in (4, 25):
        monkeypatch.setattr(ensembles, "TREES_AT_ONCE", together)
        found.append(ensembles.ExtraTrees(3, 100, 6).fit(X, y).predict(X))
    assert np.allclose(*found)
