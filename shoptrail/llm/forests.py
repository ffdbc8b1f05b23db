"""Union-find that reduces a task's edges to a spanning forest, so no task emits every pair in a component."""

import numpy as np


def union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the trees connected by the edges from ``left`` to ``right``, and return the updated roots.

    ``roots`` maps each node to the smallest node in its tree. Use ``np.arange(n)`` for a forest with no edges.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
