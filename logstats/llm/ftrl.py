"""Multinomial logistic regression trained with follow-the-regularised-leader.

The elastic-net penalty keeps most weights at exactly zero (``l1``) and the
others small (``l2``). One example is one step, with a step size of its own
for every weight.
"""

from __future__ import annotations

import numpy as np

#: A sparse example: feature numbers, each once, and their values.
Example = tuple[np.ndarray, np.ndarray]


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(
    examples: list[Example],
    labels: np.ndarray,
    n_features: int,
    n_classes: int,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.1,
    l2: float = 0.1,
    epochs: int = 3,
    seed: int = 7,
) -> np.ndarray:
    """Weights of shape (features, classes)."""
    z = np.zeros((n_features, n_classes))
    n = np.zeros((n_features, n_classes))

    def leader(f: np.ndarray) -> np.ndarray:
        zf = z[f]
        return -np.sign(zf) * np.maximum(np.abs(zf) - l1, 0) / ((beta + np.sqrt(n[f])) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            f, x = examples[i]
            w = leader(f)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            was = n[f]
            now = was + g * g
            z[f] += g - (np.sqrt(now) - np.sqrt(was)) / alpha * w
            n[f] = now
    return leader(np.arange(n_features))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature between 0.05 and 20 that makes held-out labels likeliest (golden-section search)."""
    if not len(labels):
        return 1.0

    def loss(log_t: float) -> float:
        p = softmax(logits / np.exp(log_t))[np.arange(len(labels)), labels]
        return -np.log(np.maximum(p, 1e-12)).mean()

    low, high, ratio = np.log(0.05), np.log(20.0), (np.sqrt(5) - 1) / 2
    for _ in range(40):
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        low, high = (low, b) if loss(a) <= loss(b) else (a, high)
    return float(np.exp((low + high) / 2))
