"""Anchors (minimizers): hashes that equal byte windows always share, and adjacent ones usually do.

A window's anchor is the minimum hash of its n-grams, which are at most half a full window long.
N-grams that are frequent in the corpus rank last, as in weighted minimizer sampling (Jain et al.,
2020). A window that extends beyond a frequent passage is therefore anchored outside it, so
documents containing that passage are grouped only on their shared windows, which can be aggregated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from adledger.llm.arrays import (
    unpack_binary_array,
    changes,
    build_list_array,
    lengths_to_offsets,
    ranges,
    rebatch,
)
from adledger.llm.commonness import build_frequent_hash_filter, is_frequent_hash
from adledger.session import limit_arrow_batch_size

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TextWindow:
    """A sliding window that ends at ``size`` bytes or, if earlier, on reaching ``words`` words.

    Words are delimited by ASCII whitespace, and partial words count. A window's end depends only
    on its own bytes.
    """

    size: int
    words: int | None = None

    def __post_init__(self):
        if self.size < 1:
            raise ValueError("A window needs at least one byte")
        if self.words is not None and self.words < 2:
            raise ValueError("A passage needs at least two words")

    @property
    def shortest(self) -> int:
        """The minimum window length in bytes."""
        return self.size if self.words is None else min(self.size, 2 * self.words - 1)

    def lengths(self, data: np.ndarray) -> np.ndarray:
        """Return the window length at each byte offset. Trailing windows extend past ``data``."""
        if self.words is None:
            return np.full(len(data), self.size, np.int32)
        is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        is_boundary = np.diff(is_word_byte, prepend=False, append=False)
        starts, stops = np.flatnonzero(is_boundary).reshape(-1, 2).T
        # Windows starting in a word or its preceding whitespace share the same end offset.
        ends = np.full(len(stops) + 1, len(data) + self.size, np.int32)
        last_word_starts = starts[self.words - 1 :]
        ends[: len(last_word_starts)] = last_word_starts + 1
        ends = np.repeat(ends, np.diff(stops, prepend=0, append=len(data)))
        return np.minimum(ends - np.arange(len(data), dtype=np.int32), self.size)


def compute_anchor_runs(
    chunks: DataFrame, window: TextWindow, stride: int
) -> DataFrame:
    """Replace ``bytes`` with runs of windows that share an anchor and start before ``stride``.

    The output arrays have one entry per run: ``anchors`` holds its anchor, ``starts`` and ``stops``
    its window offset range, and ``twice`` whether the anchor recurs (a possible repeat within it).
    """
    limit_arrow_batch_size(chunks.sparkSession)
    common = build_frequent_hash_filter(
        chunks.select("bytes"), _NgramHasher(window).within_rows
    )
    return chunks.mapInArrow(
        partial(_iter_anchor_runs, window, stride, common),
        chunks.drop("bytes").schema.toDDL()
        + ", anchors array<long>, starts array<int>, stops array<int>, twice array<boolean>",
    )


class _NgramHasher:
    """Compute the polynomial rolling hash of every n-gram using prefix sums."""

    def __init__(self, window: TextWindow):
        self.gram = min((window.size + 1) // 2, window.shortest)
        self._powers = self._inverses = np.zeros(0, np.uint64)

    def __call__(self, data: np.ndarray) -> np.ndarray:
        if len(self._powers) <= len(data):
            self._powers, self._inverses = (
                np.cumprod(np.full(len(data) * 5 // 4 + 1, base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
            )
        prefix_sums = lengths_to_offsets(
            (self._powers[1 : len(data) + 1] * data).view(np.int64)
        ).view(np.uint64)
        hashes = prefix_sums[self.gram :] - prefix_sums[: -self.gram]
        hashes *= self._inverses[: len(hashes)]
        return hashes

    def within_rows(self, rows: pa.Array) -> np.ndarray:
        """Return the hashes of n-grams that do not cross a row boundary."""
        data, offsets = unpack_binary_array(rows)
        return self(data)[ranges(offsets[:-1], np.diff(offsets) - self.gram + 1)]


def _iter_anchor_runs(
    window: TextWindow,
    stride: int,
    common: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    hasher = _NgramHasher(window)
    for batch in rebatch(batches, "bytes", 64 * 1024):
        data, offsets = unpack_binary_array(batch["bytes"])
        hashes = hasher(data)
        is_frequent = is_frequent_hash(common.value, hashes)
        ranks = (hashes >> 2).view(np.int64) | is_frequent.astype(np.int64) << 62
        lengths = window.lengths(data)[: len(ranks)]
        anchors = _range_minimum(ranks, lengths - (hasher.gram - 1))

        # Windows that cross a row boundary form separate runs, which are filtered out.
        ends = np.searchsorted(
            np.arange(len(lengths)) + lengths, offsets[1:], side="right"
        )
        ends = ends.clip(offsets[:-1], offsets[:-1] + stride)
        is_boundary = np.append(changes(anchors), True)
        is_boundary[offsets[:-1]] = is_boundary[ends] = True
        bounds = np.flatnonzero(is_boundary)
        is_repeat = (
            np.append(False, ranks[: len(anchors) - 1] == anchors[1:])
            & ~is_boundary[:-1]
        )
        has_repeat = np.logical_or.reduceat(is_repeat, bounds[:-1])
        row_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        valid_runs = np.flatnonzero(bounds[:-1] < ends[row_indices])
        row_indices = row_indices[valid_runs]
        columns = {
            "anchors": anchors[bounds[valid_runs]],
            "starts": (bounds[valid_runs] - offsets[row_indices]).astype(np.int32),
            "stops": (bounds[valid_runs + 1] - offsets[row_indices]).astype(np.int32),
            "twice": has_repeat[valid_runs],
        }
        result = batch.drop_columns("bytes")
        list_offsets = lengths_to_offsets(
            np.bincount(row_indices, minlength=len(batch))
        )
        for name, values in columns.items():
            result = result.append_column(name, build_list_array(values, list_offsets))
        yield result


def _range_minimum(values: np.ndarray, widths: np.ndarray) -> np.ndarray:
    # Sparse table: cover each range with two overlapping spans of the minimum width times 2^k.
    span, max_width = widths.min(), widths.max()
    values = _sliding_minimum(
        np.append(values, np.zeros(max_width, values.dtype)), span
    )
    minima = values[: len(widths)].copy()
    while span < max_width:
        idx = np.flatnonzero((widths > span) & (widths <= 2 * span))
        minima[idx] = np.minimum(
            values.take(idx), values.take(idx + (widths.take(idx) - span))
        )
        values = np.minimum(values[:-span], values[span:])
        span = 2 * span
    return minima


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
