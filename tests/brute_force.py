"""Brute-force reference implementations of the searches and models, for small inputs."""

from fractions import Fraction
from math import floor

import numpy as np


def positions(bit_string: str) -> frozenset[int]:
    return frozenset(position for position, bit in enumerate(bit_string) if bit == "1")


def jaccard(left: frozenset, right: frozenset) -> Fraction:
    return 1 - Fraction(len(left & right), len(left | right))


def recommend(
    holdings: list[frozenset],
    candidates: dict[str, frozenset],
    top_n: int = 10,
    threshold: str = "0.6",
) -> list[tuple]:
    """Return (etf_ticker, etf_rank, avg_distance, n_matched) rows for one portfolio, using exact arithmetic."""
    scores, exact_threshold = [], Fraction(threshold)
    for ticker, bits in candidates.items():
        distances = [
            distance
            for holding in holdings
            if (distance := jaccard(holding, bits)) < exact_threshold
        ]
        if distances:
            scores.append(
                (
                    floor(sum(distances) / len(distances) * 10**4 + Fraction(1, 2))
                    / 10**4,
                    ticker,
                    len(distances),
                )
            )
    return [
        (ticker, rank, score, n)
        for rank, (score, ticker, n) in enumerate(sorted(scores)[:top_n], 1)
    ]


def greedy_cover(
    holdings: list[frozenset], candidates: dict[str, frozenset], threshold: str = "0.6"
) -> list[tuple]:
    """Return a portfolio's greedy set cover as (pick_number, etf_ticker, n_covered, worst_distance, n_left) rows."""
    selected = []
    exact_threshold = Fraction(threshold)
    while True:
        scores = []
        for ticker, bits in candidates.items():
            distances = [
                distance
                for holding in holdings
                if (distance := jaccard(holding, bits)) < exact_threshold
            ]
            if distances:
                scores.append((-len(distances), max(distances), ticker))
        if not scores:
            return selected
        neg_n_covered, max_distance, ticker = min(scores)
        holdings = [
            holding
            for holding in holdings
            if jaccard(holding, candidates[ticker]) >= exact_threshold
        ]
        selected.append(
            (
                len(selected) + 1,
                ticker,
                -neg_n_covered,
                float(max_distance),
                len(holdings),
            )
        )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left[:, None] - right[None]) ** 2).sum(axis=2)


def nearest_group(
    points: np.ndarray, train_points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the label of the nearest cluster centroid for each point."""
    unique_labels = np.unique(labels)
    centroids = np.array(
        [train_points[labels == label].mean(axis=0) for label in unique_labels]
    )
    return unique_labels[squared_distances(points, centroids).argmin(axis=1)]


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for sq_distances, label in zip(squared_distances(points, points), labels):
        n_others = (labels == label).sum() - 1
        a = sq_distances[labels == label].sum() / max(n_others, 1)
        b = min(
            sq_distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append((b - a) / max(a, b) if n_others else 0.0)
    return float(np.mean(scores))


def lloyd(
    points: np.ndarray, centroids: np.ndarray, n_iterations: int = 30
) -> np.ndarray:
    centroids = centroids.copy()
    for _ in range(n_iterations):
        labels = squared_distances(points, centroids).argmin(axis=1)
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return centroids
