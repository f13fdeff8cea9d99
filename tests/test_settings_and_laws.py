import datetime as dt
import math

import pytest

from tickcast.config import RunSettings, parse_horizons
from tickcast.plans import scoring, standard
from tickcast.sources.tables import Tables


@pytest.mark.parametrize("kwargs", [
    {"model": "no_such_model"},
    {"horizons": ""},
    {"horizons": "5,5"},
    {"horizons": "5,-1"},
    {"start": dt.date(2020, 7, 1), "end": dt.date(2020, 6, 1)},
])
def test_bad_settings_are_rejected_before_reading(kwargs):
    base = dict(start=dt.date(2020, 6, 1), end=dt.date(2020, 6, 30), horizons="5,10,30", exchange="X",
                index_name="X ALL")
    base.update(kwargs)
    with pytest.raises(ValueError):
        RunSettings(**base)


def test_horizons_are_sorted():
    assert parse_horizons("30,5,10") == (5, 10, 30)


def test_a_security_scores_the_same_alone(spark, sf001):
    t = Tables(spark, sf001)
    full = {(r.code, r.horizon): r for r in scoring.ridge_scores(t, standard.settings(
        start=standard.AS_OF, end=standard.AS_OF)).collect()}
    code = sorted({c for c, _ in full})[0]
    alone = scoring.ridge_scores(t, standard.settings(start=standard.AS_OF, end=standard.AS_OF, code=code)).collect()
    assert {r.code for r in alone} == {code}
    for r in alone:
        f = full[(r.code, r.horizon)]
        assert r.status == f.status
        assert (r.score is None and f.score is None) or math.isclose(r.score, f.score, rel_tol=1e-12)
