"""Brute-force reference implementations for verifying the library's optimized algorithms."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one) + len(other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


def components(edges: Iterable[tuple]) -> set[frozenset]:
    connected_components: set[frozenset] = set()
    for edge in edges:
        overlapping = {
            component
            for component in connected_components
            if not component.isdisjoint(edge)
        }
        connected_components = connected_components - overlapping | {
            frozenset(edge).union(*overlapping)
        }
    return connected_components


def roc_area(labelled_scores: Iterable[tuple[int, float]]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labelled_scores = list(labelled_scores)
    positives, negatives = (
        [score for label, score in labelled_scores if label == target]
        for target in (1, 0)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant_pairs / (len(positives) * len(negatives))
