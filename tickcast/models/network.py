"""A dense network regressor trained with Adam, one sample per step (numpy).

Layers 22-128-64-1 with ReLU, squared loss, no input scaling, Glorot-uniform
weights and zero biases, as a common deep-learning default. Training runs one
epoch over the rows in date order; ``partial_fit`` continues with a fresh
optimiser (used for daily fine-tuning).
"""

from __future__ import annotations

import numpy as np


class MLPRegressor:
    def __init__(self, hidden=(128, 64), learning_rate: float = 1e-4, epochs: int = 1, seed: int = 0,
                 beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-7):
        self.hidden = tuple(hidden)
        self.learning_rate = learning_rate
        self.epochs = epochs
        self.seed = seed
        self.beta1, self.beta2, self.eps = beta1, beta2, eps

    def _init(self, n_in: int) -> None:
        rng = np.random.default_rng(self.seed)
        sizes = (n_in, *self.hidden, 1)
        self.W_, self.b_ = [], []
        for a, b in zip(sizes[:-1], sizes[1:]):
            lim = np.sqrt(6.0 / (a + b))
            self.W_.append(rng.uniform(-lim, lim, size=(a, b)))
            self.b_.append(np.zeros(b))

    def _forward(self, x: np.ndarray):
        acts = [x]
        for i, (W, b) in enumerate(zip(self.W_, self.b_)):
            z = acts[-1] @ W + b
            acts.append(np.maximum(z, 0.0) if i < len(self.W_) - 1 else z)
        return acts

    def _train(self, X: np.ndarray, y: np.ndarray, learning_rate: float) -> None:
        params = self.W_ + self.b_
        m = [np.zeros_like(p) for p in params]
        v = [np.zeros_like(p) for p in params]
        t = 0
        n_layers = len(self.W_)
        for _ in range(self.epochs):
            for i in range(X.shape[0]):
                acts = self._forward(X[i:i + 1])
                grad_out = 2.0 * (acts[-1] - y[i])
                gW, gb = [None] * n_layers, [None] * n_layers
                delta = grad_out
                for k in range(n_layers - 1, -1, -1):
                    gW[k] = acts[k].T @ delta
                    gb[k] = delta.sum(axis=0)
                    if k > 0:
                        delta = (delta @ self.W_[k].T) * (acts[k] > 0)
                t += 1
                grads = gW + gb
                for j, g in enumerate(grads):
                    m[j] = self.beta1 * m[j] + (1 - self.beta1) * g
                    v[j] = self.beta2 * v[j] + (1 - self.beta2) * g * g
                    mh = m[j] / (1 - self.beta1 ** t)
                    vh = v[j] / (1 - self.beta2 ** t)
                    params[j] -= learning_rate * mh / (np.sqrt(vh) + self.eps)
        self.W_, self.b_ = params[:n_layers], params[n_layers:]

    def fit(self, X: np.ndarray, y: np.ndarray) -> "MLPRegressor":
        self._init(X.shape[1])
        self._train(X, np.asarray(y, dtype=float), self.learning_rate)
        return self

    def partial_fit(self, X: np.ndarray, y: np.ndarray, learning_rate: float = 1e-5) -> "MLPRegressor":
        self._train(X, np.asarray(y, dtype=float), learning_rate)
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        return self._forward(np.asarray(X, dtype=float))[-1][:, 0]

    def arrays(self) -> dict[str, np.ndarray]:
        """Weights and biases by layer."""
        return {f"{name}{i}": values for name, layers in (("weights", self.W_), ("biases", self.b_)) for i, values in enumerate(layers)}

    def restore(self, arrays: dict[str, np.ndarray]) -> "MLPRegressor":
        """Take over stored arrays, whatever their shape."""
        outputs = [*self.hidden, 1]
        self.b_ = [np.array(arrays[f"biases{i}"], float) for i in range(len(outputs))]
        self.W_ = [np.array(arrays[f"weights{i}"], float).reshape(-1, n) for i, n in enumerate(outputs)]
        return self
