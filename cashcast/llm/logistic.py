"""Logistic regression on rows given as short lists of feature numbers."""

import numpy as np


def scores(weights: np.ndarray, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
    """Probability of each of ``n`` rows; the last weight is the constant."""
    z = np.bincount(rows, weights[features], n) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(
    rows: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    weight: np.ndarray | None = None,
    ridge: float = 1e-4,
    steps: int = 300,
    pairs: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None,
    pair_penalty: float = 0.0,
    scale: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights by gradient descent with Adam steps; row ``rows[i]`` has feature ``features[i]``.

    ``pairs`` holds (pair number, feature, +1 or -1) of pairs of rows whose
    scores should agree; the squared difference of each pair's log odds is
    added to the loss, times ``pair_penalty``.  ``scale`` says how much each
    feature counts before the fit; a large one needs less evidence to get weight.
    """
    n = len(labels)
    u, m, v = (np.zeros(n_features + 1) for _ in range(3))
    scale = np.append(np.ones(n_features) if scale is None else scale, 1.0)
    if not n:
        return u
    weight = np.ones(n) if weight is None else weight
    total = weight.sum()
    u[-1] = np.log((weight @ labels + 0.5) / (weight @ (1 - labels) + 0.5))
    n_pairs = int(pairs[0].max()) + 1 if pairs is not None and len(pairs[0]) else 0
    for step in range(1, steps + 1):
        w = u * scale
        error = weight * (scores(w, rows, features, n) - labels) / total
        slope = np.append(np.bincount(features, error[rows], n_features), error.sum())
        if n_pairs:
            gap = np.bincount(pairs[0], w[pairs[1]] * pairs[2], n_pairs)
            slope[:-1] += pair_penalty * 2 / n_pairs * np.bincount(pairs[1], gap[pairs[0]] * pairs[2], n_features)
        slope = slope * scale
        slope[:-1] += ridge * u[:-1]
        m = 0.9 * m + 0.1 * slope
        v = 0.999 * v + 0.001 * slope**2
        u -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return u * scale
