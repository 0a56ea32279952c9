"""Isotonic calibration: scores turned into probabilities that never fall as the score rises."""

from __future__ import annotations

import numpy as np


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points (score, probability) of the best rising fit, by pooling neighbours that fall.

    Equal scores are pooled first. A label of each kind is added to every pool, as a prior in proportion
    to how common the kind is, so that small pools don't claim certainty.
    """
    values, place = np.unique(scores, return_inverse=True)
    weight = np.bincount(place).astype(float)
    total = np.bincount(place, weights=labels)
    pools: list[list[float]] = []
    for value, w, t in zip(values, weight, total, strict=True):
        pools.append([value, value, w, t])
        while len(pools) > 1 and pools[-2][3] / pools[-2][2] >= pools[-1][3] / pools[-1][2]:
            _, high, w2, t2 = pools.pop()
            pools[-1] = [pools[-1][0], high, pools[-1][2] + w2, pools[-1][3] + t2]
    base = labels.mean() if len(labels) else 0.5
    low, high, w, t = np.array(pools).T if pools else np.array([[0.0], [0.0], [0.0], [0.0]])
    chance = (t + base) / (w + 1)
    return np.column_stack([low, high]).ravel(), np.maximum.accumulate(np.repeat(chance, 2))


def calibrated(points: tuple[np.ndarray, np.ndarray], scores: np.ndarray) -> np.ndarray:
    """Probabilities for new scores, on the lines between the fitted points."""
    return np.interp(scores, *points)
