"""Non-seasonal ARIMA with regressors, chosen stepwise by AIC (numpy).

The differencing order ``d`` is the number of differences after which an
augmented Dickey-Fuller test rejects a unit root (at most 2). ARMA(p, q)
coefficients with the regressors are estimated in two least-squares stages
(Hannan and Rissanen, 1982): a long autoregression gives residuals, then the
differenced series is regressed on its lags, lagged residuals and the
regressors. Orders start at (1, 1) and move one step at a time while the AIC
improves, with p and q capped at ``max_order``. Regressors are differenced as often as the series.
"""

from __future__ import annotations

import numpy as np

ADF_CRITICAL_5PCT = -2.86  # ADF test with a constant, large sample, 5% level


def _lagmat(x: np.ndarray, lags: int) -> np.ndarray:
    n = len(x)
    out = np.full((n, lags), np.nan)
    for k in range(1, lags + 1):
        out[k:, k - 1] = x[:-k]
    return out


def _ols(X: np.ndarray, y: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, resid


def _settles(weights: np.ndarray) -> bool:
    """Whether ``x(t) = weights . x(t-1), x(t-2)...`` dies away from any start."""
    if not len(weights):
        return True
    step = np.eye(len(weights), k=-1)
    step[0] = weights
    return bool(np.abs(np.linalg.eigvals(step)).max() < 0.999)


def adf_stat(y: np.ndarray, lags: int = 1) -> float:
    """t statistic of the lagged level in an ADF regression with a constant."""
    dy = np.diff(y)
    if len(dy) < lags + 5:
        return 0.0
    X = np.column_stack([np.ones(len(dy)), y[:-1], _lagmat(dy, lags)])[lags:]
    z = dy[lags:]
    beta, resid = _ols(X, z)
    dof = max(len(z) - X.shape[1], 1)
    s2 = resid @ resid / dof
    cov = s2 * np.linalg.pinv(X.T @ X)
    se = np.sqrt(max(cov[1, 1], 1e-300))
    return float(beta[1] / se)


def choose_d(y: np.ndarray, max_d: int = 2) -> int:
    for d in range(max_d + 1):
        if adf_stat(np.diff(y, d) if d else y) < ADF_CRITICAL_5PCT:
            return d
    return max_d


class ArimaModel:
    def __init__(self, max_order: int = 5, long_ar: int = 10):
        self.max_order = max_order
        self.long_ar = long_ar

    def _design(self, z, e, x, p, q):
        cols = [np.ones(len(z))]
        if p:
            cols.append(_lagmat(z, p))
        if q:
            cols.append(_lagmat(e, q))
        if x is not None and x.shape[1]:
            cols.append(x)
        return np.column_stack(cols)

    def _fit_order(self, z, e, x, p, q):
        X = self._design(z, e, x, p, q)
        start = self.first_
        ok = np.isfinite(X[start:]).all(axis=1)
        Xs, ys = X[start:][ok], z[start:][ok]
        if len(ys) <= Xs.shape[1] + 2:
            return None
        beta, resid = _ols(Xs, ys)
        if not (_settles(beta[1:p + 1]) and _settles(-beta[p + 1:p + q + 1])):
            return None  # such a model's forecasts, or its shocks, would grow without end
        s2 = max(resid @ resid / len(ys), 1e-300)
        # All orders are judged on the same days, by an AIC corrected for short series.
        k = Xs.shape[1] + 1
        aic = np.log(s2) + 2 * k / (len(ys) - k - 1)
        return aic, beta

    def fit(self, y: np.ndarray, x: np.ndarray | None) -> "ArimaModel":
        y = np.asarray(y, dtype=float)
        self.d_ = choose_d(y)
        z = np.diff(y, self.d_) if self.d_ else y.copy()
        xz = None if x is None else np.diff(np.asarray(x, dtype=float), self.d_, axis=0)
        self.x_ = x
        m = self.lags_ = min(self.long_ar, max(len(z) // 4, 1))
        A = np.column_stack([np.ones(len(z)), _lagmat(z, m)])[m:]
        _, r = _ols(A, z[m:])
        e = np.concatenate([np.zeros(m), r])
        best, cache = None, {}

        def score(p, q):
            if (p, q) not in cache:
                cache[(p, q)] = self._fit_order(z, e, xz, p, q)
            return cache[(p, q)]

        p, q = 1, 1
        # The days that the highest order may use; a short series leaves no room for high orders.
        self.first_ = min(self.max_order + m, len(z) // 2)
        self.max_order = min(self.max_order, self.first_)
        cur = score(p, q)
        if cur is None:
            options = [(s, order) for order in ((1, 0), (0, 1), (0, 0)) if (s := score(*order)) is not None]
            cur, (p, q) = min(options, key=lambda option: option[0][0]) if options else (None, (0, 0))
        while cur is not None:
            best = (p, q, cur)
            moves = [(p + dp, q + dq) for dp, dq in ((1, 0), (-1, 0), (0, 1), (0, -1), (1, 1), (-1, -1))
                     if 0 <= p + dp <= self.max_order and 0 <= q + dq <= self.max_order]
            cand = [(mv, score(*mv)) for mv in moves]
            cand = [(mv, s) for mv, s in cand if s is not None and s[0] < cur[0]]
            if not cand:
                break
            (p, q), cur = min(cand, key=lambda c: c[1][0])
        if best is None:
            raise ValueError("series too short for any ARIMA order")
        self.p_, self.q_, (_, self.beta_) = best
        self.y_, self.z_, self.e_ = y, z, e
        return self

    def path(self, closes: np.ndarray, regressors: np.ndarray, future: np.ndarray) -> np.ndarray:
        """Daily log returns of the forecast closes, from the last close on (step 0 is 0)."""
        levels = self.fit(closes, regressors).forecast(len(future), future)
        return np.concatenate([[0.0], np.diff(np.log(np.concatenate([closes[-1:], levels])))])

    def forecast(self, steps: int, x_future: np.ndarray | None) -> np.ndarray:
        """Levels for the next ``steps`` days, future shocks set to zero."""
        z, e = list(self.z_), list(self.e_)
        if x_future is not None and self.x_ is not None:
            x_future = np.diff(np.vstack([self.x_[len(self.x_) - self.d_:], x_future]), self.d_, axis=0)
        b = self.beta_
        out = []
        for h in range(steps):
            val = b[0]
            k = 1
            for i in range(1, self.p_ + 1):
                val += b[k] * z[-i]
                k += 1
            for j in range(1, self.q_ + 1):
                val += b[k] * e[-j]
                k += 1
            if x_future is not None and len(b) > k:
                val += float(np.asarray(x_future[h], dtype=float) @ b[k:])
            z.append(val)
            e.append(0.0)
            out.append(val)
        levels = np.asarray(out)
        hist = self.y_
        for level in range(self.d_, 0, -1):
            base = np.diff(hist, level - 1)[-1] if level > 1 else hist[-1]
            levels = base + np.cumsum(levels)
        return levels
