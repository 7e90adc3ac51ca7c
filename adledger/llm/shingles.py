"""Hashed word shingle sets, and blocking keys that similar sets are guaranteed to share."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adledger.llm.arrays import (
    unpack_binary_array,
    changes,
    hash_strings,
    unpack_list_array,
    mix64,
    lengths_to_offsets,
    ranges,
    parent_row_indices,
    row_sums,
)
from adledger.llm.commonness import is_frequent_hash

_MIN_PARTS = 16
_SIZE_CLASS_GROWTH = Fraction(4, 3)
_INDEX_BITS, _SIZE_BITS = 32, 5


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, with offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A non-blank text with fewer than
    ``width`` words produces one shingle.
    """
    words, offsets = unpack_list_array(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    data, bounds = unpack_binary_array(words)
    lengths = np.diff(bounds)
    is_word = lengths > 0
    counts = np.diff(lengths_to_offsets(is_word)[offsets])

    # Zero-pad each text so that short texts still produce a full shingle.
    starts = lengths_to_offsets(counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ranges(starts[:-1], counts)] = hash_strings(
        data, bounds[:-1][is_word], lengths[is_word]
    )
    shingles = padded[:-width]
    for shift in range(1, width):
        shingles = mix64(shingles) + padded[shift : shift - width]
    sizes = np.maximum(counts - width + 1, counts > 0)
    shingles = mix64(shingles[ranges(starts[:-1], sizes)])
    offsets = lengths_to_offsets(sizes)

    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first = changes(shingles)
    is_first[offsets[:-1][sizes > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def compute_blocking_keys(
    shingles: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
    frequent_hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute blocking keys such that any two sets meeting the Jaccard ``threshold`` share one.

    Two such sets differ in at most ``d`` shingles, where ``d`` depends on the smaller set's size.
    When hash-partitioned identically into more than ``d`` parts, they differ in at most ``d``
    parts. They therefore share one of their ``d + 1`` rarest parts, whose hashes are the keys.
    Parts are ranked by their number of shingles not in ``frequent_hashes``, then by total size, so
    boilerplate creates no candidate pairs among texts with enough other content. The number of
    parts depends on the size class, and each set also emits keys for the size classes of smaller
    potential matches.
    """
    sizes = np.diff(offsets)
    limits = [8]
    while limits[-1] < sizes.max(initial=0):
        limits.append(math.ceil(limits[-1] * _SIZE_CLASS_GROWTH))
    limits = np.array(limits)
    min_class = np.searchsorted(
        limits, -(-sizes * threshold.numerator // threshold.denominator)
    )
    n_classes = np.where(sizes > 0, np.searchsorted(limits, sizes) - min_class + 1, 0)
    row_idx = parent_row_indices(n_classes)
    class_limit = limits[ranges(min_class, n_classes)]

    def max_differences(size: np.ndarray) -> np.ndarray:
        return (
            size * (threshold.denominator - threshold.numerator) // threshold.numerator
        )

    n_parts = np.maximum(2 * max_differences(class_limit), _MIN_PARTS)
    part_offsets = lengths_to_offsets(n_parts)
    values = shingles[ranges(offsets[row_idx], sizes[row_idx])]
    part_idx = (values >> 33).view(np.int64) * np.repeat(n_parts, sizes[row_idx]) >> 31
    part_idx += np.repeat(part_offsets[:-1], sizes[row_idx])
    part_sizes = np.bincount(part_idx, minlength=part_offsets[-1])
    bounds = lengths_to_offsets(part_sizes)
    part_hashes = row_sums(values, bounds)
    rare_counts = row_sums(1 - is_frequent_hash(frequent_hashes, values), bounds)

    max_count = (1 << _SIZE_BITS) - 1
    sort_keys = parent_row_indices(n_parts)
    for count in (rare_counts, part_sizes):
        sort_keys = sort_keys << _SIZE_BITS | max_count - np.minimum(count, max_count)
    sort_keys = np.sort(sort_keys << _INDEX_BITS | np.arange(len(sort_keys)))
    n_keys = max_differences(np.minimum(sizes[row_idx], class_limit)) + 1
    rarest_parts = sort_keys[ranges(part_offsets[:-1], n_keys)] & (1 << _INDEX_BITS) - 1
    part_ids = rarest_parts + np.repeat(
        (class_limit << _INDEX_BITS) - part_offsets[:-1], n_keys
    )
    keys = part_hashes[rarest_parts] + mix64(part_ids.view(np.uint64))
    return (
        keys.view(np.int64),
        lengths_to_offsets(n_keys)[lengths_to_offsets(n_classes)],
    )
