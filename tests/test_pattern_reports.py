import bisect
import datetime as dt
import math

from tickcast.plans import candles


def test_pattern_counts_and_forward_returns_match_direct_computation(spark, sf01):
    labels = candles.classify_candles_literal(spark, sf01).collect()
    shapes = candles.candle_shapes(spark, sf01).collect()
    closes = {}
    for r in spark.read.parquet(f"{sf01}/security_prices.parquet").collect():
        if all(v is not None and v > 0 for v in (r.open, r.high, r.low, r.close)):
            key = (r.exchange, r.code, r.date)
            if key not in closes or r.row_id < closes[key][0]:
                closes[key] = (r.row_id, r.close)
    assert len(closes) == len(shapes)
    series = {}
    for (ex, code, d), (_, c) in closes.items():
        series.setdefault((ex, code), []).append((d, c))
    for v in series.values():
        v.sort()

    counts, codes = {}, {}
    fwd = {}
    for r in labels:
        if r.pattern is None:
            continue
        k = (r.exchange, r.date.year, r.pattern)
        counts[k] = counts.get(k, 0) + 1
        codes.setdefault(k, set()).add(r.code)
        bars = series[(r.exchange, r.code)]
        dates = [d for d, _ in bars]
        base = bars[dates.index(r.date)][1]
        for h in (5, 10, 30):
            t = r.date + dt.timedelta(days=h)
            if t > dates[-1]:
                continue
            v = bars[bisect.bisect_right(dates, t) - 1][1]
            fwd.setdefault((r.pattern, h), []).append(v / base - 1)

    got = {(r.exchange, r.year, r.pattern): r for r in candles.pattern_counts(spark, sf01).collect()}
    assert set(got) == set(counts)
    for k, n in counts.items():
        assert got[k].bars == n and got[k].securities == len(codes[k])

    out = {(r.pattern, r.horizon): r for r in candles.pattern_forward_returns(spark, sf01).collect()}
    assert set(out) == set(fwd)
    for k, rets in fwd.items():
        assert out[k].occurrences == len(rets)
        assert math.isclose(out[k].mean_return, sum(rets) / len(rets), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(out[k].up_share, sum(x > 0 for x in rets) / len(rets))
