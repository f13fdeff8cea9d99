"""A slow, direct pandas/numpy rendering of ridge scoring, used to check the Spark plan.

It walks each series day by day exactly as the rules are written: clean bars,
fill the calendar from the first bar in the window, build the 21 features,
fit a centred ridge with numpy, recurse, and score against the index.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd

PRICE = ["open", "high", "low", "close"]


def read(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def clean(df, key):
    ok = df[PRICE].notna().all(axis=1) & (df[PRICE] > 0).all(axis=1)
    return df[ok].sort_values("row_id").drop_duplicates(key + ["date"], keep="first")


def rate_obs(df, institution, rate_type, fmt):
    df = df[(df.institution == institution) & (df.rate_type == rate_type) & df.rate.notna()].copy()
    df["d"] = pd.to_datetime(df.date.str.strip(), format=fmt, errors="coerce").dt.date
    df = df[df.d.notna()].sort_values("row_id").drop_duplicates("d", keep="first")
    return df.sort_values("d")[["d", "rate"]].reset_index(drop=True)


def interest_at(obs, day):
    prior = obs[obs.d <= day]
    return None if prior.empty else prior.rate.iloc[-1] / 100


def inflation_at(obs, day):
    after = obs[obs.d >= day]
    if after.empty:
        return None if obs.empty else obs.rate.iloc[-1] / 100
    return after.rate.iloc[0] / 100


def series_path(bars, T, W, interest, inflation, horizon, alpha=2.0):
    """Predicted log returns for steps 0..horizon, or None."""
    S = T - dt.timedelta(days=W)
    b = bars[(bars.date >= S) & (bars.date <= T)].sort_values("date")
    if b.empty:
        return None, None
    F0 = b.date.iloc[0]
    days = [F0 + dt.timedelta(days=i) for i in range((T - F0).days + 1)]
    filled = b.set_index("date")[["open", "close"]].reindex(days).ffill()
    v = filled.close.to_numpy()
    m = (filled.close / filled.open - 1).to_numpy()
    r = np.full(len(days), np.nan)
    r[1:] = np.log(v[1:]) - np.log(v[:-1])

    def feats(i):
        x = [r[i - k] if i - k >= 0 else np.nan for k in range(1, 15)]
        ir, fl = interest_at(interest, days[i]), inflation_at(inflation, days[i])
        x += [np.nan if ir is None else ir, np.nan if fl is None else fl]
        x += [m[i - k] if i - k >= 0 else np.nan for k in range(5)]
        return np.array(x, dtype=float)

    X, y = [], []
    for i in range(15, len(days) - 1):
        x = feats(i)
        if np.isfinite(x).all() and np.isfinite(r[i]):
            X.append(x)
            y.append(r[i])
    if not X:
        return None, None
    X, y = np.array(X), np.array(y)
    mx, my = X.mean(axis=0), y.mean()
    Xc, yc = X - mx, y - my
    w = np.linalg.solve(Xc.T @ Xc + alpha * np.eye(X.shape[1]), Xc.T @ yc)
    b0 = my - mx @ w
    xT = feats(len(days) - 1)
    lags = list(xT[:14])
    macro = list(xT[14:16])
    moves = list(xT[16:21])
    out = []
    for s in range(horizon + 1):
        mv = [moves[max(i - s, 0)] for i in range(5)] if s <= 5 else [0.0] * 5
        x = np.array(lags + macro + mv)
        p = b0 + x @ w
        out.append(p)
        lags = [p] + lags[:-1]
    out = np.array(out)
    return (out if np.isfinite(out).all() else None), v[-2]


def ridge_scores(base, T, exchange, index_name, institution, horizons, months=12):
    W = 31 * months
    sec = read(base, "securities")
    universe = sorted(set(sec[(sec.exchange == exchange) & (sec.status == "Active")].code))
    prices = clean(read(base, "security_prices").query("exchange == @exchange"), ["exchange", "code"])
    levels = read(base, "index_levels")
    levels = clean(levels[(levels.exchange == exchange) & (levels.index_name == index_name)],
                   ["exchange", "index_name"])
    interest = rate_obs(read(base, "interest_rates"), institution, "repo", "%d-%m-%Y")
    inflation = rate_obs(read(base, "inflation_rates"), institution, "CPI - YoY - General", "%Y-%m-%d")
    H = max(horizons)
    ipath, _ = series_path(levels, T, W, interest, inflation, H)
    if ipath is None:
        return []
    rows = []
    S = T - dt.timedelta(days=W)
    for code in universe:
        b = prices[prices.code == code]
        path, _ = series_path(b, T, W, interest, inflation, H)
        win = b[(b.date >= S) & (b.date <= T)].sort_values("date")
        isin = None if win.empty else win["isin"].iloc[0]
        for h in horizons:
            if path is None:
                rows.append((code, h, isin, None, None, None, "failed"))
            else:
                ir = np.exp(ipath[1:h + 1].sum()) - 1
                sr = np.exp(path[1:h + 1].sum()) - 1
                rows.append((code, h, isin, ir, sr, 100 * (sr - ir), "ok"))
    return rows
