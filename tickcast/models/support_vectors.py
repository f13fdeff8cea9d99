"""Support vector regression for one series, fitted exactly, with its settings chosen over folds."""

from __future__ import annotations

from itertools import product

import numpy as np

from tickcast.models.ensembles import folds
from tickcast.models.linear import Standardiser


def kernel(A: np.ndarray, B: np.ndarray, name: str, degree: int, gamma: float) -> np.ndarray:
    """``exp(-gamma |a - b|^2)`` for ``rbf``, ``(gamma a.b)^degree`` for ``poly``."""
    inner = A @ B.T
    if name == "poly":
        return (gamma * inner) ** degree
    return np.exp(-gamma * ((A ** 2).sum(1)[:, None] + (B ** 2).sum(1) - 2 * inner))


def solve(K: np.ndarray, y: np.ndarray, epsilon: float, C: float, tolerance: float, most_steps: int = 100_000) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise ``w'Kw / 2 + C * sum(max(0, |error| - epsilon))``.

    Each row has an upper and a lower multiplier between 0 and C. In every step
    the two that break the optimality conditions most are moved together
    (Fan, Chen and Lin, 2005) until none breaks them by more than ``tolerance``.
    """
    n = len(y)
    sign = np.repeat([1.0, -1.0], n)
    row = np.tile(np.arange(n), 2)
    alpha = np.zeros(2 * n)
    # Minus the gradient times the sign: what the multiplier gains per unit of movement.
    pull = np.concatenate([y - epsilon, y + epsilon])
    for _ in range(most_steps):
        up = np.where(sign > 0, alpha < C, alpha > 0)
        down = np.where(sign > 0, alpha > 0, alpha < C)
        i, j = np.where(up, pull, -np.inf).argmax(), np.where(down, pull, np.inf).argmin()
        if pull[i] - pull[j] <= tolerance:
            break
        a, b = row[i], row[j]
        curve = max(K[a, a] + K[b, b] - 2 * K[a, b], 1e-12)
        room_i = C - alpha[i] if sign[i] > 0 else alpha[i]
        room_j = alpha[j] if sign[j] > 0 else C - alpha[j]
        step = min((pull[i] - pull[j]) / curve, room_i, room_j)
        alpha[i] += sign[i] * step
        alpha[j] -= sign[j] * step
        change = step * (K[a] - K[b])
        pull = pull - np.concatenate([change, change])
    free = (alpha > 0) & (alpha < C)
    intercept = pull[free].mean() if free.any() else (pull[i] + pull[j]) / 2
    return alpha[:n] - alpha[n:], float(intercept)


class SupportVectors:
    """One choice of settings, on standardised features."""

    def __init__(self, name: str, degree: int, epsilon: float, C: float, tolerance: float):
        self.kernel = (name, degree)
        self.limits = (epsilon, C, tolerance)

    def fit(self, X: np.ndarray, y: np.ndarray, kernels: dict | None = None) -> SupportVectors:
        """``kernels`` keeps the kernels of these rows for fits with other limits."""
        epsilon, _, tolerance = self.limits
        high, low = (y - epsilon).max(), (y + epsilon).min()
        if high - low <= tolerance:  # a constant is within epsilon of every label, so no row gets a weight
            self.weights_, self.intercept_ = None, float((high + low) / 2)
            return self
        self.scale_ = Standardiser().fit(X)
        self.rows_ = self.scale_.transform(X)
        self.gamma_ = 1 / (X.shape[1] * (self.rows_.var() or 1.0))
        kernels = {} if kernels is None else kernels
        if self.kernel not in kernels:
            kernels[self.kernel] = kernel(self.rows_, self.rows_, *self.kernel, self.gamma_)
        self.weights_, self.intercept_ = solve(kernels[self.kernel], y, *self.limits)
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        if self.weights_ is None:
            return np.full(len(X), self.intercept_)
        return kernel(self.scale_.transform(X), self.rows_, *self.kernel, self.gamma_) @ self.weights_ + self.intercept_


class ChosenSupportVectors:
    """The settings with the least squared error over five successive folds, the first of equal ones.

    Returns of a day are far below the smallest ``epsilons``, so that every choice
    gives the same constant; pass smaller ones for a model that follows its inputs.
    """

    def __init__(self, kernels=("poly", "rbf"), degrees=(3, 5, 10), epsilons=(1.0, 2.0, 4.0), costs=(0.1, 2.0, 4.0), tolerances=(1e-7, 1e-8, 1e-10)):
        # The degree means nothing to the other kernel.
        shapes = [(k, d) for k, d in product(kernels, degrees) if k == "poly" or d == degrees[0]]
        self.candidates = [(*shape, *limits) for shape, *limits in product(shapes, epsilons, costs, tolerances)]

    def fit(self, X: np.ndarray, y: np.ndarray) -> SupportVectors:
        errors = np.zeros(len(self.candidates))
        for t, h in folds(len(y)):
            (rows, labels), kernels = (X[t], y[t]), {}
            errors += [((SupportVectors(*c).fit(rows, labels, kernels).predict(X[h]) - y[h]) ** 2).sum() for c in self.candidates]
        return SupportVectors(*self.candidates[int(np.argmin(errors))]).fit(X, y)
