"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) from byte n-gram counts.

Each byte is decomposed into eight binary decisions, with a separate tree for each bit prefix. Tree
nodes represent contexts of 0 to ``depth`` preceding bytes. Each node averages its
Krichevsky-Trofimov (KT) estimate with the product of its children's weighted probabilities.
Prediction mixes the estimates at all depths according to how well each fits the training data.

An n-gram is packed into an integer with the predicted byte in the most significant position,
followed by its context, most recent byte first. A node id consists of a leading 1, the bit prefix
and the context; dropping the lowest byte gives the parent id.

The trees are split into tiers of subtrees two bytes deep, so the alphabet size bounds the data that
must be co-located, regardless of context skew. Each tier passes its root weights to the tier above
and receives the affine transform that the higher tiers apply to its predicted probabilities.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from adledger.llm.arrays import (
    unpack_binary_array,
    sliding_uint64,
    build_list_array,
    ranges,
)
from adledger.llm.blocks import materialize_to_storage
from adledger.llm.vectors import to_matrix
from adledger.operators.relational import with_columns

MAX_DEPTH = 6

_TIER_BYTES = 2
_NGRAMS_PER_SHARD = 20_000

# Mixed probabilities of an n-gram's eight decisions when the tier below predicts probability 0,
# followed by the eight values when it predicts probability 1.
_MIXTURE_SCHEMA = "item long, mixture array<double>"


def grams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return the packed n-gram at each byte and the text offsets, left-padding texts with zeros."""
    data, offsets = unpack_binary_array(texts)
    padded = np.concatenate([np.zeros(depth, np.uint8), data])
    values = (
        sliding_uint64(padded)[: len(data)].view(np.int64) & (1 << 8 * depth + 8) - 1
    )
    prefix_lengths = np.minimum(np.diff(offsets), depth)
    padding_bits = 8 * (depth - ranges(0, prefix_lengths))
    values[ranges(offsets[:-1], prefix_lengths)] &= -1 << padding_bits
    return pa.array(values), offsets


def compute_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Add the code length ``bits`` for each distinct n-gram ``item`` with training count ``n``.

    Use a count of 0 to score an n-gram without training on it.
    """
    return _compute_tier(materialize_to_storage(counts), depth, are_leaves=True)


def _compute_tier(counts: DataFrame, depth: int, are_leaves: bool) -> DataFrame:
    root_depth = max(depth - _TIER_BYTES, 0)
    num_shards = counts.count() // _NGRAMS_PER_SHARD + 1
    dropped_bits = 8 * (depth - root_depth)

    def group_by_root(df: DataFrame, root_expr: str) -> GroupedData:
        shard_expr = (
            f"pmod(xxhash64({root_expr} & {256**root_depth - 1}), {num_shards})"
        )
        return with_columns(df, subtrees=shard_expr).groupBy("subtrees")

    def aggregate_roots(shard: pa.Table) -> pa.Table:
        level = _levels(shard, depth, root_depth)[-1]
        ngrams, index = np.unique(
            shard["item"].to_numpy() >> dropped_bits, return_inverse=True
        )
        weights = level.log_weighted[
            np.searchsorted(level.nodes, _binary_decisions(ngrams, root_depth)[0])
        ]
        totals = np.bincount(index, shard["n"].to_numpy())
        return pa.table(
            {"item": ngrams, "n": totals, "log_weighted": _group_by_ngram(weights)}
        )

    def mix_probabilities(shard: pa.Table, parent_mixtures: pa.Table) -> pa.Table:
        ngrams = shard["item"].to_numpy()
        nodes, bits = _binary_decisions(ngrams, depth)
        deepest_level, *ancestor_levels = _levels(shard, depth, root_depth)
        probs = (
            deepest_level.mixed(nodes, bits, 0.0)
            if are_leaves
            else np.reshape([0.0, 1.0], (2, 1, 1))
        )
        for level in ancestor_levels:
            nodes = nodes >> 8
            probs = level.mixed(nodes, bits, probs)
        if root_depth:
            root_index = pc.index_in(
                pa.array(ngrams >> dropped_bits), parent_mixtures["item"]
            )
            lower, upper = to_matrix(
                parent_mixtures["mixture"].take(root_index), 16
            ).T.reshape(2, 8, -1)
            probs = lower + probs * (upper - lower)
        if not are_leaves:
            return pa.table({"item": ngrams, "mixture": _group_by_ngram(probs)})
        return shard.drop_columns("subtrees").append_column(
            "bits", [-np.log2(probs).sum(axis=0)]
        )

    subtrees = group_by_root(counts, f"shiftright(item, {dropped_bits})")
    if root_depth:
        root_stats = subtrees.applyInArrow(
            aggregate_roots, "item long, n double, log_weighted array<double>"
        )
        parent_mixtures = _compute_tier(
            materialize_to_storage(root_stats), root_depth, are_leaves=False
        )
    else:
        parent_mixtures = counts.sparkSession.range(0).toDF("item")
    schema = f"{counts.schema.toDDL()}, bits double" if are_leaves else _MIXTURE_SCHEMA
    return subtrees.cogroup(group_by_root(parent_mixtures, "item")).applyInArrow(
        mix_probabilities, schema
    )


@dataclass(frozen=True)
class Level:
    """A set of context-tree nodes at the same depth, sorted by node id."""

    nodes: np.ndarray
    # Number of zeros and ones observed at each node.
    counts: np.ndarray
    log_weighted: np.ndarray
    # Fraction of the weighted probability contributed by the node's own KT estimate.
    own_share: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        counts: np.ndarray,
        child_log_probs: np.ndarray | None = None,
    ) -> "Level":
        """Build a level by summing counts per node, and child log probabilities for non-leaves."""
        nodes, index = np.unique(nodes, return_inverse=True)
        counts = np.stack([np.bincount(index, bit_counts) for bit_counts in counts])
        log_kt = _log_gamma(counts + 0.5).sum(axis=0) - _log_gamma(
            counts.sum(axis=0) + 1
        )
        log_kt -= math.log(math.pi)
        if child_log_probs is None:
            return cls(nodes, counts, log_kt, np.ones(len(nodes)))
        log_total = np.logaddexp(log_kt, np.bincount(index, child_log_probs))
        return cls(nodes, counts, log_total - math.log(2), np.exp(log_kt - log_total))

    def parents(self) -> "Level":
        """Aggregate these nodes into their parent level."""
        return self.of(self.nodes >> 8, self.counts, self.log_weighted)

    def mixed(
        self, nodes: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability by mixing its node's KT estimate with ``child_probs``."""
        index = np.searchsorted(self.nodes, nodes)
        estimate = (self.counts[bits, index] + 0.5) / (
            self.counts.sum(axis=0)[index] + 1
        )
        return child_probs + self.own_share[index] * (estimate - child_probs)


def _binary_decisions(ngrams: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    byte, context = np.divmod(ngrams, 1 << 8 * depth)
    remaining_bits = np.arange(8, 0, -1)[:, None]
    return (
        byte | 256
    ) >> remaining_bits << 8 * depth | context, byte >> remaining_bits - 1 & 1


def _group_by_ngram(values: np.ndarray) -> pa.ListArray:
    rows = values.reshape(-1, values.shape[-1]).T
    return build_list_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])


def _levels(shard: pa.Table, depth: int, root_depth: int) -> list[Level]:
    nodes, bits = _binary_decisions(shard["item"].to_numpy(), depth)
    counts = np.stack([1 - bits, bits]) * shard["n"].to_numpy()
    levels = [Level.of(nodes.ravel(), counts.reshape(2, -1))]
    if "log_weighted" in shard.column_names:
        # These are internal nodes, so use the weighted probabilities computed by the tier below.
        index = np.searchsorted(levels[0].nodes, nodes)
        levels[0].log_weighted[index] = to_matrix(shard["log_weighted"], 8).T
    for _ in range(depth - root_depth):
        levels.append(levels[-1].parents())
    return levels


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, index = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[index]
