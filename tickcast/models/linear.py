"""Linear estimators for the grouped forecaster (fit on numpy arrays, predict row batches)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import combinations_with_replacement, groupby

import numpy as np

from tickcast.operators.grouped import RidgeModel

__all__ = ["RidgeModel", "PolyRidgeModel", "Standardiser", "polynomial_terms"]


class Standardiser:
    """Z-scores with the training mean and population deviation; a constant column is divided by 1."""

    def fit(self, X: np.ndarray) -> "Standardiser":
        self.mean_ = X.mean(axis=0)
        sd = X.std(axis=0)
        self.scale_ = np.where(sd == 0, 1.0, sd)
        return self

    def transform(self, X: np.ndarray) -> np.ndarray:
        return (X - self.mean_) / self.scale_


def polynomial_terms(n_inputs: int, degree: int = 3) -> list[tuple[int, ...]]:
    """Index tuples of every monomial of degree 1..``degree`` (no constant): 21 inputs give 2,023."""
    return [c for d in range(1, degree + 1) for c in combinations_with_replacement(range(n_inputs), d)]


@lru_cache
def term_factors(terms: tuple[tuple[int, ...], ...]) -> list[np.ndarray]:
    """Successive terms of one degree as an array: its rows hold the first, second... input of each term."""
    return [np.array(list(same)).T for _, same in groupby(terms, len)]


def expand(X: np.ndarray, terms: Sequence[tuple[int, ...]]) -> np.ndarray:
    parts = []
    for factors in term_factors(tuple(terms)):
        part = X[:, factors[0]]
        for factor in factors[1:]:
            part *= X[:, factor]
        parts.append(part)
    return np.hstack(parts)


class PolyRidgeModel:
    """Standardised cubic polynomial features, then ridge with a free intercept.

    Solved in dual form (an ``n x n`` system) when terms outnumber rows.
    """

    def __init__(self, alpha: float = 1e-5, degree: int = 3):
        self.alpha = alpha
        self.degree = degree

    def fit(self, X: np.ndarray, y: np.ndarray) -> "PolyRidgeModel":
        self.terms_ = tuple(polynomial_terms(X.shape[1], self.degree))
        P = expand(X, self.terms_)
        self.scaler_ = Standardiser().fit(P)
        P = self.scaler_.transform(P)
        mp, my = P.mean(axis=0), y.mean()
        Pc, yc = P - mp, y - my
        n, p = Pc.shape
        if p > n:
            gram = Pc @ Pc.T + self.alpha * np.eye(n)
            self.coef_ = Pc.T @ np.linalg.solve(gram, yc)
        else:
            self.coef_ = np.linalg.solve(Pc.T @ Pc + self.alpha * np.eye(p), Pc.T @ yc)
        self.intercept_ = my - mp @ self.coef_
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        return self.intercept_ + self.scaler_.transform(expand(X, self.terms_)) @ self.coef_
