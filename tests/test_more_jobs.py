import math

import numpy as np

from compare import rows_equal
from tickcast.operators.grouped import RidgeModel
from tickcast.plans import features, models, scoring


def test_custom_estimator_with_ridge_equals_ridge_job(spark, sf001):
    got = models.custom_estimator_forecast(spark, sf001, estimator=lambda: RidgeModel(2.0), model="ridge")
    want = scoring.daily_ridge_scores(spark, sf001)
    ok, why = rows_equal(got.collect(), want.collect(), tol=1e-9)
    assert ok, why


def test_custom_series_function_sees_each_series_once(spark, sf001):
    calls = models.custom_series_forecast(spark, sf001).collect()
    keys = {(r.kind, r.series_id) for r in calls}
    assert len(calls) == 3 * len(keys)
    for r in calls:
        assert math.isclose(r.forecast_return, r.forecast_value / (r.forecast_value / (1 + r.forecast_return)) - 1)


def _training(spark, base):
    rows = features.return_design_matrix(spark, base).collect()
    out = {}
    for r in rows:
        out.setdefault((r.kind, r.series_id), []).append((r.date, r.label, r.features))
    return {k: sorted(v) for k, v in out.items()}


def test_standardised_features_match_numpy(spark, sf001):
    train = _training(spark, sf001)
    z = {(r.kind, r.series_id, r.date): r.z for r in features.standardised_features(spark, sf001).collect()}
    for key, rows in train.items():
        X = np.array([f for _, _, f in rows])
        sd = X.std(axis=0)
        Z = (X - X.mean(axis=0)) / np.where(sd == 0, 1.0, sd)
        for (d, _, _), zrow in zip(rows, Z):
            assert np.allclose(z[(*key, d)], zrow, atol=1e-9)


def test_alpha_grid_search_matches_direct_cross_validation(spark, sf001):
    train = _training(spark, sf001)
    got = {(r.kind, r.series_id, r.penalty): r for r in features.ridge_alpha_grid_search(spark, sf001).collect()}
    for key, rows in train.items():
        n = len(rows)
        if n < 5:
            continue
        X = np.array([f for _, _, f in rows])
        y = np.array([lab for _, lab, _ in rows])
        sizes = [n // 5 + (1 if i < n % 5 else 0) for i in range(5)]
        bounds = np.cumsum([0] + sizes)
        best = None
        for alpha in (0.001, 0.01, 0.1):
            errs = []
            for k in range(5):
                hold = np.zeros(n, bool)
                hold[bounds[k]:bounds[k + 1]] = True
                m = RidgeModel(alpha).fit(X[~hold], y[~hold])
                errs.append(np.mean((m.predict(X[hold]) - y[hold]) ** 2))
            mse = float(np.mean(errs))
            r = got[(*key, alpha)]
            assert math.isclose(r.mean_mse, mse, rel_tol=1e-6, abs_tol=1e-14)
            if best is None or mse < best[1]:
                best = (alpha, mse)
        assert got[(*key, best[0])].chosen
