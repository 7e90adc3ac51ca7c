"""Bin packing of pieces into sequences, with an optimality certificate for each partition.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing.
Dual-feasible functions (Fekete and Schepers, 2001) give a lower bound on the number of sequences
a partition needs. A partition that meets its bound is optimal and final. Partially filled
sequences from the others are reshuffled to combine pieces from different partitions, then
repacked wherever that reduces the sequence count.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adledger.llm.arrays import lengths_to_offsets
from adledger.llm.corpus import restore_original_columns
from adledger.operators.relational import (
    broadcast_if_fits,
    with_columns,
    lookup_join,
    aggregate_by,
    union_all,
)
from adledger.session import materialize_with_metrics

PARTITION_PIECES = 32_768

_ROUNDING_FUNCTIONS = 32
_PLACEMENT_BYTES = 64


@dataclass(frozen=True)
class PackingResult:
    """Piece placements, plus each partition's sequence count and lower bound."""

    # The input rows, with ``sequence_id`` and ``offset`` added or replaced.
    pieces: DataFrame
    # ``exchange`` (0 for the initial round), ``partition``, ``sequences`` and ``lower_bound``.
    certificates: DataFrame


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = PARTITION_PIECES,
    max_exchanges: int = 3,
) -> PackingResult:
    """Pack rows into sequences whose total ``length`` is at most ``capacity``.

    Pieces in a sequence are contiguous from offset 0. Duplicate rows are placed separately. Rows
    whose length is null, non-positive or above the capacity get a null placement. Packing shuffles
    only ids and lengths, not payloads. Exchange rounds stop early when no optimality gap remains
    or a round fails to reduce the sequence count.
    """
    indexed, input_metrics = materialize_with_metrics(
        pieces.selectExpr(
            "struct(*) AS original",
            "monotonically_increasing_id() AS item",
            "bigint(length) AS length",
        ),
        pieces="count(*)",
    )
    # Start with one sequence per piece. Pieces that fill a sequence are never repacked.
    initial = indexed.filter(f"length BETWEEN 1 AND {capacity}").selectExpr(
        "item", "length", "item AS sequence_id", "0L AS offset"
    )
    finalized = [initial.filter(f"length = {capacity}")]
    certificates = []
    pending = initial.filter(f"length < {capacity}")
    n_pending = input_metrics["pieces"]
    for exchange in range(max_exchanges + 1):
        n_partitions = max(1, math.ceil(n_pending / partition_pieces))
        partitioned = with_columns(
            pending,
            partition=f"pmod(xxhash64(sequence_id, {exchange}), {n_partitions})",
        )
        packed, metrics = materialize_with_metrics(
            partitioned.groupBy("partition").applyInArrow(
                lambda table: _repack(table, capacity),
                """item long, length long, sequence_id long, offset long, loose boolean,
                partition long, lower_bound long, saved long""",
            ),
            loose="count_if(loose)",
            saved="max(saved)",
        )
        certificate = aggregate_by(
            packed,
            ["partition"],
            sequences="count_if(offset = 0)",
            lower_bound="max(lower_bound)",
        )
        certificates.append(certificate.selectExpr(f"{exchange} AS exchange", "*"))
        finalized.append(packed.filter("NOT loose"))
        pending = packed.filter("loose").select(initial.columns)
        n_pending = metrics["loose"]
        if not n_pending or not metrics["saved"] or n_partitions == 1:
            break

    placements = union_all([*finalized, pending]).select(
        "item", "sequence_id", "offset"
    )
    placements = broadcast_if_fits(
        placements, input_metrics["pieces"] * _PLACEMENT_BYTES
    )
    joined = lookup_join(indexed.drop("length"), placements, ["item"])
    return PackingResult(
        restore_original_columns(joined, sequence_id="sequence_id", offset="offset"),
        union_all(certificates),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed pieces into training sequences with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return aggregate_by(
        packed.dropna(subset="sequence_id"), ["sequence_id"], parts=parts
    ).selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset in that bin.
    """
    bins, offsets = [], []
    bins_by_free_space = defaultdict(list)
    # Bit ``r`` is set while some bin has a remaining capacity of exactly ``r``.
    free_space_mask = 0
    for item, length in enumerate(lengths.tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual-feasible function transforms sizes so that items that fit in a bin still fit, which makes
    the transformed total a valid bound. Each function used here drops sizes below a cutoff and
    rounds sizes above ``capacity - cutoff`` up to a full bin. The rest are either unchanged or
    rounded down to multiples of ``1 / k`` of a bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    cutoffs = sizes[: (capacity + 1) // 2 + 1]
    n_large = lengths_to_offsets(counts[::-1])[cutoffs]

    def compute_bound(values: np.ndarray, bin_size: int) -> int:
        prefix_sums = lengths_to_offsets(values * counts)
        totals = (
            prefix_sums[capacity + 1 - cutoffs]
            - prefix_sums[cutoffs]
            + bin_size * n_large
        )
        return -(-int(totals.max()) // bin_size)

    def round_sizes(k: int) -> np.ndarray:
        quotient, remainder = np.divmod(sizes * (k + 1), capacity)
        return np.where(remainder == 0, sizes * k, quotient * capacity)

    bounds = (
        compute_bound(round_sizes(k), k * capacity)
        for k in range(1, _ROUNDING_FUNCTIONS + 1)
    )
    return max(compute_bound(sizes, capacity), *bounds)


def _repack(table: pa.Table, capacity: int) -> pa.Table:
    table = table.sort_by([("length", "descending"), ("item", "ascending")])
    items, lengths, sequence_ids, offsets = (
        table[name].to_numpy() for name in ("item", "length", "sequence_id", "offset")
    )
    bins, new_offsets = best_fit(lengths, capacity)
    n_saved = np.count_nonzero(offsets == 0) - np.count_nonzero(new_offsets == 0)
    if n_saved >= 0:
        sequence_ids, offsets = items[bins], new_offsets
    bound = lower_bound(lengths, capacity)
    unique_ids, sequence_idx = np.unique(sequence_ids, return_inverse=True)
    has_free_space = np.bincount(sequence_idx, lengths)[sequence_idx] < capacity
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "loose": has_free_space & (len(unique_ids) > bound),
            "partition": table["partition"],
            "lower_bound": np.full(len(table), bound),
            "saved": np.full(len(table), max(n_saved, 0)),
        }
    )
