"""Exact top-k maximum inner product search using branch and bound over a columnar layout.

The method follows de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN Search on Vertically
Decomposed Data" (2002). Each block of candidates is stored by dimension, and a query accumulates
its scores a few dimensions at a time. The remaining norms of both vectors bound how much a score
can still increase, and candidates that can no longer reach the top ``k`` are pruned.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adledger.llm.vectors import (
    BLOCK_VALUES,
    IS_FINITE_EXPR,
    SHAPE_AGGREGATES,
    block_count,
    cogroup_block_pairs,
    to_matrix,
)
from adledger.operators.relational import top_n_per_key, aggregate_by

_STEPS = 8

# Relative tolerance for floating-point rounding errors in the bounds.
_EPSILON = 1e-9


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)`` for each valid ``embedding``.

    Drops rows with a null id, vectors that are null or contain a null or non-finite component,
    and vectors whose squared norm would overflow 64 bits.
    """
    squared_norm_bound = f"aggregate(embedding, 0D, (total, x) -> total + pow(abs(double(x)) * {scale} + 1, 2))"
    valid_embeddings = embeddings.filter(
        f"vec_id IS NOT NULL AND {IS_FINITE_EXPR} AND {squared_norm_bound} < 9.2e18"
    )
    return valid_embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor(double(x) * {scale})) AS vector",
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, or all if there are fewer.

    Both inputs come from :func:`quantize_embeddings`. Returns ``query_id``, one-based ``rank``,
    ``vec_id`` and ``score``. Ties are broken by the smaller id, and candidates with the query's own
    id are excluded. Missing components are treated as zeros. Duplicate candidates are ranked once
    per occurrence; queries are deduplicated by id, keeping the minimum vector. The result is empty
    if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = aggregate_by(queries, ["vec_id"], vector="min(vector)")
    candidates = candidates.select("vec_id", "vector")
    query_shape, candidate_shape = (
        aggregate_by(df, [], **SHAPE_AGGREGATES).first() for df in (queries, candidates)
    )
    dimensions = max(query_shape.dimensions, candidate_shape.dimensions)

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        columns = Columns.of(
            candidate_block["vec_id"].to_numpy(),
            to_matrix(candidate_block["vector"], dimensions),
        )
        results = [np.empty((3, 0), np.int64)]
        vectors = to_matrix(query_block["query"], dimensions)
        for query_id, vector in zip(query_block["query_id"].to_numpy(), vectors):
            ids, scores, _ = columns.best(vector, k, excluded=query_id)
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])

    block_top_k = cogroup_block_pairs(
        queries.toDF("query_id", "query"),
        block_count(query_shape.rows, dimensions, block_values),
        candidates,
        block_count(candidate_shape.rows, dimensions, block_values),
    ).applyInArrow(search_block, "query_id long, vec_id long, score long")
    ranked = top_n_per_key(block_top_k, ["query_id"], "score DESC, vec_id", k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class Columns:
    """A block of candidates in columnar layout, with dimensions by descending sum of squares."""

    ids: np.ndarray
    dimensions: list[np.ndarray]
    values: list[np.ndarray]
    # For each step, every candidate's norm over the dimensions of that step and all later steps.
    remaining: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Columns":
        """Build the columnar layout from an integer matrix with one row per candidate."""
        dimension_order = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        dimensions = np.array_split(dimension_order, min(_STEPS, len(dimension_order)))
        values = [
            np.ascontiguousarray(vectors.T[step_dims]) for step_dims in dimensions
        ]
        return cls(ids, dimensions, values, _remaining_norms(values))

    def best(
        self, query: np.ndarray, k: int, excluded: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids and scores, and the number of candidates never pruned."""
        query_parts = [query[step_dims] for step_dims in self.dimensions]
        remaining_query_norms = _remaining_norms(query_parts)
        active = np.flatnonzero(self.ids != excluded)
        scores = np.zeros(len(active), np.int64)
        lower_bound = -np.inf
        for step, (query_part, values) in enumerate(zip(query_parts, self.values)):
            if step and len(active) > k:
                # Fully scoring the current top k gives a lower bound on the final k-th best score.
                top_indices = np.argpartition(scores, -k)[-k:]
                remaining_steps = zip(query_parts[step:], self.values[step:])
                full_scores = scores[top_indices] + sum(
                    q @ v[:, active[top_indices]] for q, v in remaining_steps
                )
                lower_bound = max(lower_bound, full_scores.min())
                max_gain = remaining_query_norms[step] * self.remaining[step][active]
                can_reach_top_k = (
                    scores + max_gain + _EPSILON * (np.abs(scores) + max_gain)
                    >= lower_bound
                )
                active, scores = active[can_reach_top_k], scores[can_reach_top_k]
            scores += np.einsum("d,dn->n", query_part, values.take(active, axis=1))
        selected = np.arange(len(active))
        if len(active) > k:
            selected = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        ids = self.ids[active[selected]]
        scores = scores[selected]
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order], len(active)


def _remaining_norms(parts: list[np.ndarray]) -> np.ndarray:
    squared_norms = np.array(
        [np.square(part, dtype=float).sum(axis=0) for part in parts]
    )
    return np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
