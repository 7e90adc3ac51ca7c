"""An R-tree over count vectors, based on Zhang, Wu, Wang and Xing, "A Transformation-Based
Framework for KNN Set Similarity Search" (2020).

Tokens are hashed into groups, and each set is represented by its vector of group counts. The sum of
the element-wise minima of two vectors is an upper bound on the overlap of their sets. The same sum
over the upper corners of two bounding boxes bounds the overlap of every pair of sets inside them.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from adledger.llm.arrays import parent_row_indices

GROUPS = 256
FANOUT = 8

_PAIR_BATCH_SIZE = 512


class Boxes(NamedTuple):
    """Bounding boxes for one R-tree level. The leaf level holds the count vectors themselves."""

    corners: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray
    # Bitmask: bit 0 if the box contains a set from the left side of the join, bit 1 for the right.
    sides: np.ndarray

    def parents(self) -> "Boxes":
        """Build the parent level, with one bounding box per ``FANOUT`` consecutive boxes."""
        starts = np.arange(0, len(self.sides), FANOUT)
        reducers = (np.maximum, np.minimum, np.maximum, np.bitwise_or)
        return Boxes(
            *(ufunc.reduceat(values, starts) for ufunc, values in zip(reducers, self))
        )


def candidate_pairs(
    tokens: np.ndarray, offsets: np.ndarray, sides: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of cross-side set pairs whose Jaccard upper bound is at least ``threshold``."""
    sizes = np.diff(offsets)
    flat_indices = parent_row_indices(sizes) * GROUPS + (tokens % GROUPS).view(np.int64)
    points = np.bincount(flat_indices, minlength=len(sizes) * GROUPS).reshape(
        -1, GROUPS
    )
    order = _bulk_load_order(np.column_stack([sizes, points]), np.arange(len(sizes)))
    points = points.astype(np.min_scalar_type(points.max()))
    levels = [Boxes(points[order], sizes[order], sizes[order], sides[order])]
    while len(levels[-1].sides) > FANOUT:
        levels.append(levels[-1].parents())

    first_child, second_child = np.divmod(np.arange(FANOUT**2), FANOUT)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, a, b = stack.pop()
        boxes = levels[height]
        a = np.add.outer(a * FANOUT, first_child).ravel()
        b = np.add.outer(b * FANOUT, second_child).ravel()
        mask = (a <= b if height else a < b) & (b < len(boxes.sides))
        a, b = a[mask], b[mask]
        min_overlap = min_required_overlap(
            boxes.least_size[a] + boxes.least_size[b], threshold
        )
        mask = np.minimum(boxes.most_size[a], boxes.most_size[b]) >= min_overlap
        mask &= boxes.sides[a] | boxes.sides[b] == 3
        a = a[mask]
        b = b[mask]
        min_overlap = min_overlap[mask]
        mask = (
            np.minimum(boxes.corners[a], boxes.corners[b]).sum(axis=1, dtype=np.uint32)
            >= min_overlap
        )
        a, b = a[mask], b[mask]
        if not height:
            yield order[a], order[b]
            continue
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            stack.append((height - 1, a[batch], b[batch]))


def min_required_overlap(total_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap for two sets of this combined size to meet a Jaccard threshold."""
    return -(
        -total_size
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # Top-down bulk load: sort by the dimension with the largest range and split into full subtrees.
    if len(indices) <= FANOUT:
        return indices
    indices = indices[
        np.argsort(
            points[indices, np.ptp(points[indices], axis=0).argmax()], kind="stable"
        )
    ]
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    subtrees = np.split(indices, range(subtree_size, len(indices), subtree_size))
    return np.concatenate([_bulk_load_order(points, subtree) for subtree in subtrees])
