"""Forests of links: what a task knows about components before its links are shuffled."""

from __future__ import annotations

import numpy as np


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from each node to the smallest node of its component."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = places[: len(a)], places[len(a):]
    label = np.arange(len(nodes))
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        # Hang the roots of both ends under the smaller label, then shorten all paths.
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        if np.array_equal(before, label):
            break
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]
