"""Ridge regression from sums of cross-products.

For ``z = [1, x_1 .. x_p, y]`` the sums of ``z_i * z_j`` (``i <= j``) over a
set of rows are sufficient statistics for a ridge fit on those rows and for
its squared error on them. Spark aggregates them (partially, before the
shuffle) per group of rows; a vectorised pandas UDF solves the small systems.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast.operators.features import N_RETURN_FEATURES


def _pairs(n: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n) for j in range(i, n)]


def product_columns(n_features: int = N_RETURN_FEATURES) -> list[Column]:
    """``z_i * z_j`` for the upper triangle of ``z = [1, x, y]``; zero on incomplete rows."""
    z = [F.lit(1.0)] + [F.col("features")[k] for k in range(n_features)] + [F.col("label")]
    ok = F.col("complete")
    return [F.when(ok, z[i] * z[j]).otherwise(F.lit(0.0)).alias(f"_s{k}")
            for k, (i, j) in enumerate(_pairs(n_features + 2))]


def _unpack(sums: np.ndarray, p: int):
    """Batch of packed upper-triangle sums -> (n, Sx, Sy, Sxx, Sxy)."""
    m = p + 2
    full = np.zeros((sums.shape[0], m, m))
    iu = np.triu_indices(m)
    full[:, iu[0], iu[1]] = sums
    full = full + np.transpose(np.triu(full, 1), (0, 2, 1))
    n = full[:, 0, 0]
    sx = full[:, 0, 1:p + 1]
    sy = full[:, 0, p + 1]
    sxx = full[:, 1:p + 1, 1:p + 1]
    sxy = full[:, 1:p + 1, p + 1]
    return n, sx, sy, sxx, sxy


def solve_ridge(sums: np.ndarray, alpha: float, p: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ridge with a free intercept (centred), for a batch of packed sums.

    Returns (coefficients [b, p], intercepts [b], ok [b]); ``ok`` is false for an
    empty training set.
    """
    n, sx, sy, sxx, sxy = _unpack(sums, p)
    ok = n > 0
    safe_n = np.where(ok, n, 1.0)
    mx = sx / safe_n[:, None]
    my = sy / safe_n
    cxx = sxx - safe_n[:, None, None] * mx[:, :, None] * mx[:, None, :]
    cxy = sxy - safe_n[:, None] * mx * my[:, None]
    a = cxx + alpha * np.eye(p)[None, :, :]
    if alpha <= 0:
        coef = np.stack([np.linalg.lstsq(a[i], cxy[i], rcond=None)[0] for i in range(len(a))]) \
            if len(a) else np.zeros((0, p))
    else:
        coef = np.linalg.solve(a, cxy[:, :, None])[:, :, 0]
    intercept = my - np.einsum("bp,bp->b", mx, coef)
    return coef, intercept, ok


def cv_errors_udf(penalties: list[float], p: int = N_RETURN_FEATURES):
    """Pandas UDF: per-fold cross-product sums -> mean validation MSE for each penalty.

    Fold ``k`` is predicted by a ridge fitted on the sums of the other folds;
    its squared error follows from its own sums, ``Syy - 2 b'Szy + b'Szz b``,
    so no row is revisited.
    """

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def cv_errors(folds: pd.Series) -> pd.Series:
        out = []
        for entry in folds:
            sums = np.stack([np.asarray(f["sums"], dtype=float) for f in entry])
            total = sums.sum(axis=0)
            train = total[None, :] - sums
            n_fold = sums[:, 0]
            res = []
            for alpha in penalties:
                coef, icpt, _ = solve_ridge(train, float(alpha), p)
                beta = np.concatenate([icpt[:, None], coef], axis=1)  # [k, p+1] over z=[1, x]
                m = p + 2
                full = np.zeros((len(sums), m, m))
                iu = np.triu_indices(m)
                full[:, iu[0], iu[1]] = sums
                full = full + np.transpose(np.triu(full, 1), (0, 2, 1))
                szz = full[:, :p + 1, :p + 1]
                szy = full[:, :p + 1, p + 1]
                syy = full[:, p + 1, p + 1]
                sse = syy - 2 * np.einsum("kp,kp->k", beta, szy) + np.einsum("kp,kpq,kq->k", beta, szz, beta)
                res.append(float(np.mean(sse / n_fold)))
            out.append(res)
        return pd.Series(out)

    return cv_errors
