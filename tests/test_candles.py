"""Hand-worked candle cases: five bars, oldest first, labelled under both rule sets."""

import datetime as dt

import pytest

from tickcast.operators.candles import classify_candles, colour_counts

R = (101, 101, 100, 100)
G = (100, 101, 100, 101)


def bars(*spec):
    return [tuple(float(x) for x in b) for b in spec]


CASES = [
    (bars((110, 111, 99, 100), (101, 103, 100, 102), (102, 104, 101, 103), (103, 105, 102, 104), (104, 104, 96, 96)),
     "bearishEngulfing", "fallingThree"),
    (bars((100, 111, 99, 110), (109, 110, 107, 108), (108, 109, 106, 107), (107, 108, 105, 106), (106, 115, 106, 115)),
     "risingThree", "risingThree"),
    (bars(R, R, R, R, (100, 103, 95, 102)), "hammer", "hammer"),
    (bars(R, R, R, R, (100, 107, 99, 102)), "inverseHammer", "inverseHammer"),
    (bars(R, R, R, R, (99, 102, 99, 102)), "bullishEngulfing", "bullishEngulfing"),
    (bars(R, R, R, (110, 110, 100, 100), (99, 106, 99, 106)), "piercingLine", "piercingLine"),
    (bars(R, R, (110, 110, 100, 100), (99.5, 99.5, 99, 99), (100, 107, 100, 107)), "morningStar", "morningStar"),
    (bars(G, G, (100, 105, 100, 105), (97, 100, 97, 100), (105, 112, 105, 112)), "threeWhiteSoldiers", None),
    (bars(G, G, (100, 105, 100, 105), (105, 110, 105, 110), (110, 118, 110, 118)), None, "threeWhiteSoldiers"),
    (bars(G, G, G, G, (102, 103, 95, 100)), "hangingMan", "hangingMan"),
    (bars(G, G, G, G, (102, 107, 99, 100)), "shootingStar", "shootingStar"),
    (bars(G, G, G, G, (102, 102, 99, 99)), "bearishEngulfing", "bearishEngulfing"),
    (bars(G, G, (100, 110, 100, 110), (111, 111.5, 111, 111.5), (110, 110, 103, 103)), "eveningStar", "eveningStar"),
    (bars(R, R, (100, 100, 95, 95), (105, 105, 102, 102), (94, 94, 87, 87)), "threeBlackCrows", None),
    (bars(R, R, (100, 100, 95, 95), (94, 94, 90, 90), (89, 89, 82, 82)), None, "threeBlackCrows"),
    (bars(G, G, G, (100, 110, 100, 110), (112, 112, 104, 104)), "darkCloudCover", "darkCloudCover"),
    (bars(G, G, G, G, (100, 100, 100, 100)), None, None),
]


def frame(spark):
    rows = []
    start = dt.date(2020, 1, 6)
    for i, (spec, _, _) in enumerate(CASES):
        for k, (o, h, lo, c) in enumerate(spec):
            rows.append(("X", f"S{i:02d}", start + dt.timedelta(days=k), o, h, lo, c))
    return spark.createDataFrame(rows, "exchange string, code string, date date, open double, high double, "
                                       "low double, close double")


@pytest.mark.parametrize("rules,col", [("literal", 1), ("corrected", 2)])
def test_hand_worked_patterns(spark, rules, col):
    out = classify_candles(frame(spark), rules).collect()
    last = {r.code: r.pattern for r in out if r.date == dt.date(2020, 1, 10)}
    for i, case in enumerate(CASES):
        assert last[f"S{i:02d}"] == case[col], (i, rules)
    # Bars with fewer than four predecessors are never labelled.
    assert all(r.pattern is None for r in out if r.date < dt.date(2020, 1, 10))


def test_colour_counts_first_bars(spark):
    out = {(r.code, r.date): (r.reds, r.greens) for r in colour_counts(frame(spark)).collect()}
    assert out[("S02", dt.date(2020, 1, 6))] == (0, 0)
    assert out[("S02", dt.date(2020, 1, 8))] == (2, 0)
    assert out[("S09", dt.date(2020, 1, 10))] == (0, 4)
