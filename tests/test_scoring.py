import datetime as dt
import math

import pytest

from brute_scoring import ridge_scores as brute_ridge_scores
from tickcast.plans import scoring, standard
from tickcast.sources.tables import Tables


def _close(a, b, tol=1e-7):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_daily_ridge_matches_brute_force(spark, request, scale):
    base = request.getfixturevalue(scale)
    T = dt.date(2020, 6, 30)
    got = scoring.daily_ridge_scores(spark, base).collect()
    want = brute_ridge_scores(base, T, standard.EXCHANGE, standard.INDEX_NAME, standard.INSTITUTION, (5, 10, 30))
    got_map = {(r.code, r.horizon): r for r in got}
    assert len(got) == len(got_map) == len(want)
    for code, h, isin, ir, sr, score, status in want:
        r = got_map[(code, h)]
        assert r.status == status, (code, h)
        assert r.isin == isin
        assert _close(r.index_return, ir) and _close(r.security_return, sr) and _close(r.score, score, 1e-6)


def test_walk_forward_equals_days_run_alone(spark, sf001):
    s = standard.settings(start=dt.date(2020, 6, 27), end=dt.date(2020, 6, 30))
    t = Tables(spark, sf001)
    together = {(r.code, r.as_of, r.horizon): r for r in scoring.ridge_scores(t, s).collect()}
    for d in [dt.date(2020, 6, 27), dt.date(2020, 6, 28), dt.date(2020, 6, 30)]:
        alone = scoring.ridge_scores(t, s.for_day(d)).collect()
        assert alone
        for r in alone:
            o = together[(r.code, r.as_of, r.horizon)]
            assert o.status == r.status
            assert _close(o.score, r.score, 1e-6)
