"""Small hand-worked cases on tables the tests build (all names and values are made up)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickcast.config import RunSettings
from tickcast.operators import features as fo
from tickcast.operators import macro as mo
from tickcast.operators.timeseries import fill_calendar, security_series
from tickcast.plans import scoring
from tickcast.sources.schemas import TABLES
from tickcast.sources.tables import Tables

D = dt.date


def write_tables(spark, root, **rows):
    for name, schema in TABLES.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def bar(row_id, code, day, o, c, exchange="XT", isin=None):
    hi, lo = max(o, c), min(o, c)
    return (row_id, exchange, code, isin, day, float(o), float(hi), float(lo), float(c), 1, dt.datetime(2020, 1, 1))


def test_weekend_carries_friday_bar(spark):
    prices = spark.createDataFrame([bar(1, "A", D(2020, 1, 3), 100, 102), bar(2, "A", D(2020, 1, 6), 102, 103)],
                                   TABLES["security_prices"])
    dense = fill_calendar(security_series(prices, "XT"), D(2020, 1, 6)).collect()
    by_day = {r.date: r for r in dense}
    for d in (D(2020, 1, 4), D(2020, 1, 5)):
        assert by_day[d].close == 102 and by_day[d].log_return == 0
        assert math.isclose(by_day[d].movement, 0.02)
    # With the window starting on Saturday, no earlier bar seeds it: the series starts on Monday.
    late = fill_calendar(security_series(prices, "XT", start=D(2020, 1, 4)), D(2020, 1, 6)).collect()
    assert min(r.date for r in late) == D(2020, 1, 6)


def test_macro_fills(spark):
    rows = [(1, "Bank", "repo", "01-01-2020", 6.0), (2, "Bank", "repo", "4-1-2020", 7.0)]
    infl = [(1, "Bank", "cpi", "2020-01-01", 6.0), (2, "Bank", "cpi", "2020-01-04", 7.0)]
    i = spark.createDataFrame(rows, TABLES["interest_rates"])
    f = spark.createDataFrame(infl, TABLES["inflation_rates"])
    fwd = [r.rate for r in mo.daily_interest(i, "Bank", "repo").orderBy("date").collect()]
    back = [r.rate for r in mo.daily_inflation(f, "Bank", "cpi").orderBy("date").collect()]
    assert fwd == [6, 6, 6, 7] and back == [6, 7, 7, 7]
    daily = mo.macro_daily(i, f, "Bank", "repo", "cpi", D(2020, 1, 1), D(2020, 1, 2))
    path = {r.date: r for r in mo.hold_after(daily, D(2020, 1, 2), 3, D(2020, 1, 1)).collect()}
    for d in (D(2020, 1, 2), D(2020, 1, 3), D(2020, 1, 5)):
        assert math.isclose(path[d].interest, 0.06) and math.isclose(path[d].inflation, 0.07)


def test_movement_lags_after_as_of(spark):
    T = D(2020, 3, 10)
    moves = [0.01, 0.02, 0.03, 0.04, 0.05]
    prices = spark.createDataFrame(
        [bar(k, "A", T - dt.timedelta(days=4 - k), 100, 100 * (1 + m)) for k, m in enumerate(moves)],
        TABLES["security_prices"])
    dense = fill_calendar(security_series(prices, "XT"), T)
    lags = {r.date: [r[f"lag_{i}"] for i in range(5)] for r in fo.movement_lags(dense, T, 8).collect()}
    want = {0: [0.05, 0.04, 0.03, 0.02, 0.01], 1: [0.05, 0.05, 0.04, 0.03, 0.02],
            3: [0.05, 0.05, 0.05, 0.05, 0.04], 5: [0.05] * 5, 6: [0.0] * 5}
    for k, row in want.items():
        got = lags[T + dt.timedelta(days=k)]
        assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(got, row)), k


def _market(n_days=80, start=D(2020, 1, 1)):
    """A security growing 0.1% a day and an index growing 0.05% a day, with flat candles."""
    prices, levels = [], []
    for t in range(n_days):
        day = start + dt.timedelta(days=t)
        s = 100 * math.exp(0.001 * t)
        x = 1000 * math.exp(0.0005 * t)
        prices.append(bar(t + 1, "A", day, s, s, isin="XA1"))
        levels.append((t + 1, "XT", "XT ALL", day, x, x, x, x))
    return prices, levels


def test_ridge_score_of_steady_growth(spark, tmp_path):
    prices, levels = _market()
    listing = [(1, "XT", "A", "XA1", "A Corp", "Active", None), (2, "XT", "B", None, "B Corp", "Active", None),
               (3, "XT", "C", None, "C Corp", "Active", None)]
    # B has ten days of history only; C has none.
    prices += [bar(1000 + k, "B", D(2020, 3, 11) + dt.timedelta(days=k), 50, 50) for k in range(10)]
    rates = [(1, "Bank", "repo", "01-12-2019", 5.0)]
    infl = [(1, "Bank", "cpi", "2019-12-01", 3.0), (2, "Bank", "cpi", "2021-01-01", 3.0)]
    root = write_tables(spark, tmp_path, securities=listing, security_prices=prices, index_levels=levels,
                        interest_rates=rates, inflation_rates=infl)
    T = D(2020, 3, 20)
    s = RunSettings(start=T, end=T, horizons="10", exchange="XT", index_name="XT ALL", months=2,
                    institution="Bank", interest_type="repo", inflation_type="cpi")
    out = {r.code: r for r in scoring.ridge_scores(Tables(spark, root), s).collect()}
    a = out["A"]
    assert a.status == "ok" and a.isin == "XA1"
    assert math.isclose(a.security_return, 0.010050, abs_tol=1e-6)
    assert math.isclose(a.index_return, 0.005013, abs_tol=1e-6)
    assert math.isclose(a.score, 0.503765, abs_tol=1e-5)
    assert out["B"].status == "failed" and out["B"].score is None
    assert out["C"].status == "failed" and out["C"].isin is None


def test_training_rows_of_one_month(spark, tmp_path):
    prices, levels = _market(31)
    rates = [(1, "Bank", "repo", "01-12-2019", 5.0)]
    infl = [(1, "Bank", "cpi", "2019-12-01", 3.0), (2, "Bank", "cpi", "2021-01-01", 3.0)]
    root = write_tables(spark, tmp_path, security_prices=prices, index_levels=levels,
                        interest_rates=rates, inflation_rates=infl)
    T = D(2020, 1, 31)
    s = RunSettings(start=T, end=T, horizons="5", exchange="XT", index_name="XT ALL", months=1,
                    institution="Bank", interest_type="repo", inflation_type="cpi")
    inputs = scoring.RunInputs(Tables(spark, root), s, all_codes=True)
    rows = fo.training_rows(inputs.features("return"), T).filter(F.col("series_id") == "A").collect()
    assert sorted(r.date for r in rows) == [D(2020, 1, 16) + dt.timedelta(days=k) for k in range(15)]


@pytest.mark.parametrize("shuffle", [1, 5])
def test_scores_ignore_partitioning(spark, sf001, shuffle):
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle))
    try:
        rows = scoring.daily_ridge_scores(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    base = {(r.code, r.horizon): r.score for r in scoring.daily_ridge_scores(spark, sf001).collect()}
    for r in rows:
        b = base[(r.code, r.horizon)]
        assert (r.score is None and b is None) or math.isclose(r.score, b, rel_tol=1e-9, abs_tol=1e-12)
