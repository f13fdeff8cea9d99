import numpy as np

from tickcast.models.arima import ArimaModel, choose_d
from tickcast.models.linear import PolyRidgeModel, polynomial_terms
from tickcast.models.network import MLPRegressor
from tickcast.operators.grouped import RidgeModel, recurse


def test_ridge_matches_direct_solve():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(80, 5))
    y = X @ np.array([0.5, -1.0, 0.0, 2.0, 0.3]) + 0.1 + rng.normal(scale=0.01, size=80)
    m = RidgeModel(alpha=2.0).fit(X, y)
    Xa = np.column_stack([np.ones(80), X])
    pen = 2.0 * np.eye(6)
    pen[0, 0] = 0
    beta = np.linalg.solve(Xa.T @ Xa + pen, Xa.T @ y)
    assert np.allclose(m.coef_, beta[1:], atol=1e-10)
    assert np.isclose(m.intercept_, beta[0], atol=1e-10)


def test_polynomial_terms_count():
    assert len(polynomial_terms(21, 3)) == 2023


def test_poly_ridge_recovers_a_product_signal():
    rng = np.random.default_rng(2)
    X = rng.normal(size=(200, 3))
    y = X[:, 0] * X[:, 1] + 0.5 * X[:, 2] ** 3
    m = PolyRidgeModel(alpha=1e-8).fit(X, y)
    Xt = rng.normal(size=(20, 3))
    assert np.allclose(m.predict(Xt), Xt[:, 0] * Xt[:, 1] + 0.5 * Xt[:, 2] ** 3, atol=1e-4)


def test_recursion_shifts_predictions_into_lags():
    class Echo:
        def predict(self, X):
            return X[:, 0] * 0.5  # half of the latest lag

    x_T = np.zeros(21)
    x_T[0] = 0.08
    path = recurse(Echo(), x_T, 3, 14)
    assert np.allclose(path, [0.04, 0.02, 0.01, 0.005])


def test_arima_recovers_planted_ar1():
    rng = np.random.default_rng(3)
    z = np.zeros(600)
    for t in range(1, 600):
        z[t] = 0.6 * z[t - 1] + rng.normal()
    y = 100 + np.cumsum(z)  # one difference away from AR(1)
    assert choose_d(y) == 1
    m = ArimaModel(max_order=3).fit(y, None)
    assert m.d_ == 1
    if m.p_ >= 1 and m.q_ == 0:
        assert abs(m.beta_[1] - 0.6) < 0.1
    f = m.forecast(5, None)
    assert f.shape == (5,) and np.isfinite(f).all()


def test_network_learns_a_linear_map():
    rng = np.random.default_rng(4)
    X = rng.normal(size=(3000, 4))
    y = X @ np.array([0.3, -0.2, 0.1, 0.4])
    net = MLPRegressor(hidden=(16, 8), learning_rate=3e-3, seed=1)
    before = np.mean((MLPRegressor(hidden=(16, 8), seed=1).fit(X[:1], y[:1]).predict(X) - y) ** 2)
    net.fit(X, y)
    after = np.mean((net.predict(X) - y) ** 2)
    assert after < before * 0.2


def test_with_steps_runs_transforms_in_order(spark):
    from pyspark.sql import functions as F

    from tickcast.operators.grouped import with_steps

    df = spark.range(3).withColumn("x", F.col("id") * 2)
    out = with_steps(df, lambda t: t.withColumn("y", F.col("x") + 1),
                     before=[lambda t: t.filter("id > 0")], after=[lambda t: t.select("id", "y")])
    assert sorted(tuple(r) for r in out.collect()) == [(1, 3), (2, 5)]


def test_arima_forecasts_a_series_of_25_days():
    rng = np.random.default_rng(5)
    closes = 100 * np.exp(np.cumsum(rng.normal(scale=0.01, size=25)))
    path = ArimaModel(30).path(closes, rng.normal(size=(25, 7)), rng.normal(size=(5, 7)))
    assert len(path) == 6 and path[0] == 0 and np.isfinite(path).all()


def test_arima_forecasts_do_not_explode():
    rng = np.random.default_rng(6)
    for _ in range(20):
        closes = 100 * np.exp(np.cumsum(rng.normal(scale=0.03, size=120)))
        path = ArimaModel(30).path(closes, np.zeros((120, 7)), np.zeros((30, 7)))
        assert np.isfinite(path).all() and abs(path.sum()) < 2


def test_terms_are_multiplied_together_rather_than_one_by_one():
    from tickcast.models.linear import expand

    class Counted(np.ndarray):
        reads = 0

        def __getitem__(self, item):
            Counted.reads += 1
            return super().__getitem__(item)

    X = np.random.default_rng(1).normal(size=(3, 21))
    terms = polynomial_terms(21)
    assert np.array_equal(expand(X.view(Counted), terms), np.stack([np.prod(X[:, t], axis=1) for t in terms], 1))
    assert Counted.reads < 20
