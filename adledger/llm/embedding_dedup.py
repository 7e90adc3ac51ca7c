"""Near-duplicate detection for embeddings: binary-code retrieval, then exact cosine reranking.

Identical vectors are deduplicated first. Each distinct vector is indexed in every Hamming table by
a substring of its code, and becomes a candidate if its bucket holds another code within the Hamming
radius. Candidates are reranked in tiles, which emit link counts and a spanning forest instead of
pairs. Vectors within half the threshold angle of the same pivot form a clique, so links in a dense
cluster of near duplicates are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adledger.llm import binary_codes
from adledger.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    build_list_array,
    rebatch,
    combine_chunks,
)
from adledger.llm.binary_codes import BinaryQuantizer, l2_normalize
from adledger.llm.tiles import PageLayout, group_by_tile, assign_tiles, with_components
from adledger.llm.vectors import (
    BLOCK_VALUES,
    IS_FINITE_EXPR,
    SHAPE_AGGREGATES,
    block_count,
    cogroup_block_pairs,
    to_matrix,
)
from adledger.operators.components import find_component_roots
from adledger.operators.relational import (
    broadcast_if_small,
    with_columns,
    lookup_join,
    aggregate_by,
    union_all,
    semi_join,
    anti_join,
)
from adledger.session import materialize, materialize_with_metrics

PAGE_ROWS = 1024

# All members of a larger bucket become candidates, to avoid comparing their codes in one task.
_HOT_BUCKET_THRESHOLD = 256
_ENTRIES_PER_GROUP = 20_000

# Prevents rounding error from admitting a vector that lies exactly on a boundary.
_EPSILON = 1e-9

_VECTOR_EXPR = f"IF({IS_FINITE_EXPR} AND exists(embedding, x -> x != 0), embedding, NULL) AS vector"


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    sample_rows: int = 4096,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for every row.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    There are no false positives. The index is fitted on at most ``sample_rows`` vectors, covers all
    vectors, and is sized to achieve ``recall`` for pairs exactly at the threshold; recall is higher
    for more similar pairs. Each connected component is identified by its minimum id, and the rows
    with that id are kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Shorter vectors are zero-padded. Duplicate rows link to each other. A row with a null id is
    linked as usual but is never kept. Empty input returns an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1")
    vectors_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", _VECTOR_EXPR
    ).selectExpr(
        "*",
        """IF(vector IS NULL, NULL, unhex(concat(
            lpad(hex(xxhash64(1, vector)), 16, '0'), lpad(hex(xxhash64(2, vector)), 16, '0'))))
        AS digest""",
    )
    distinct_df, shape = materialize_with_metrics(
        aggregate_by(
            vectors_df.dropna(subset="digest"),
            ["digest"],
            vector="first(vector)",
            copies="count(*)",
        ),
        **SHAPE_AGGREGATES,
    )
    dimensions = shape["dimensions"]
    sampled_df = distinct_df.filter(
        f"pmod(xxhash64(digest), {shape['rows'] + 1}) < {2 * sample_rows}"
    )
    sample = sampled_df.orderBy("digest").limit(sample_rows).toArrow()["vector"]
    unit_vectors = (
        _to_unit_vectors(sample, dimensions) if len(sample) else np.ones((1, 1))
    )
    coder = binary_codes.fit(unit_vectors, shape["rows"], threshold, recall)

    retrieved_df = materialize(_retrieve_candidates(distinct_df, shape["rows"], coder))
    candidates_df, metrics = materialize_with_metrics(
        _assign_cliques(retrieved_df, distinct_df, threshold), n="count(*)"
    )
    layout = PageLayout(metrics["n"], page_rows)
    paged_df = materialize(
        layout.place(layout.crowds_apart(candidates_df.drop("vector")))
    )
    tiles = group_by_tile(
        assign_tiles(paged_df),
        candidates_df.select("digest", "component", "vector", "copies"),
    )
    reranked_df = materialize(
        tiles.applyInArrow(
            lambda tile: _rerank(tile, dimensions, threshold),
            "a binary, b binary, links long",
        )
    )

    clique_sizes_df = aggregate_by(candidates_df, ["component"], members="sum(copies)")
    clique_members_df = lookup_join(candidates_df, clique_sizes_df, ["component"])
    link_counts_df = union_all(
        [
            distinct_df.filter("copies > 1").selectExpr(
                "digest", "copies - 1 AS links"
            ),
            clique_members_df.selectExpr("digest", "members - copies AS links"),
            reranked_df.selectExpr("a AS digest", "links"),
        ]
    )
    edges_df = reranked_df.select("a", "b").union(
        candidates_df.filter("close").select("digest", "pivot")
    )
    labelled_df = materialize(with_components(vectors_df.drop("vector"), edges_df))
    min_ids_df = aggregate_by(labelled_df, ["component"], first="min(vec_id)")
    linked_df = lookup_join(
        labelled_df,
        aggregate_by(link_counts_df, ["digest"], links="sum(links)"),
        ["digest"],
    )
    return lookup_join(linked_df, min_ids_df, ["component"]).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(first, vec_id) AS component_id",
        "(vec_id = coalesce(first, vec_id)) IS TRUE AS kept",
    )


def measure_link_recall(
    embeddings: DataFrame,
    result_df: DataFrame,
    threshold: float = 0.9,
    queries: str = "vec_id % 50 = 0",
) -> float:
    """Return the link recall of a :func:`find_near_duplicates` result on rows matching ``queries``.

    True links are counted by brute force against all rows. If there are none, recall is 1.
    """
    vectors_df = embeddings.selectExpr("vec_id", _VECTOR_EXPR).dropna(subset="vector")
    query_shape, corpus_shape = (
        aggregate_by(df, [], **SHAPE_AGGREGATES).first()
        for df in (vectors_df.filter(queries), vectors_df)
    )
    dimensions = corpus_shape.dimensions

    def count_matches(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        query_vectors = _to_unit_vectors(query_block["query"], dimensions)
        corpus_vectors = _to_unit_vectors(corpus_block["vector"], dimensions)
        return pa.table(
            {
                "n": [
                    sum(
                        int((corpus_vectors @ query >= threshold).sum())
                        for query in query_vectors
                    )
                ]
            }
        )

    counts_df = cogroup_block_pairs(
        vectors_df.filter(queries).toDF("query_id", "query"),
        block_count(query_shape.rows, dimensions, BLOCK_VALUES),
        vectors_df,
        block_count(corpus_shape.rows, dimensions, BLOCK_VALUES),
    ).applyInArrow(count_matches, "n long")
    true_links = (
        counts_df.selectExpr("coalesce(sum(n), 0)").first()[0] - query_shape.rows
    )
    found_links = (
        result_df.filter(queries).selectExpr("coalesce(sum(n_links), 0)").first()[0]
    )
    return found_links / true_links if true_links else 1.0


def _to_unit_vectors(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return l2_normalize(to_matrix(column, dimensions).astype(np.float64))


def _retrieve_candidates(
    distinct_df: DataFrame, n_vectors: int, coder: BinaryQuantizer
) -> DataFrame:
    # Return each ``digest`` with every bucket ``key`` under which it may have a near duplicate.
    encoded_df = distinct_df.mapInArrow(
        partial(_encode, coder), "digest binary, code binary, keys array<long>"
    )
    entries_df = materialize(encoded_df).selectExpr(
        "digest", "code", "explode(keys) AS key"
    )
    hot_keys_df = aggregate_by(entries_df, ["key"], crowd="count(*)").filter(
        f"crowd > {_HOT_BUCKET_THRESHOLD}"
    )
    hot_keys_df = broadcast_if_small(hot_keys_df.select("key"))
    n_groups = max(1, math.ceil(n_vectors * coder.tables / _ENTRIES_PER_GROUP))
    within_radius_df = (
        with_columns(
            anti_join(entries_df, hot_keys_df, ["key"]),
            buckets=f"pmod(xxhash64(key), {n_groups})",
        )
        .groupBy("buckets")
        .applyInArrow(
            lambda entries: _filter_within_radius(entries, coder.radius),
            "digest binary, key long",
        )
    )
    return within_radius_df.unionByName(
        semi_join(entries_df, hot_keys_df, ["key"]).select("digest", "key")
    )


def _assign_cliques(
    retrieved_df: DataFrame, distinct_df: DataFrame, threshold: float
) -> DataFrame:
    # A vector's pivot is the minimum digest across its buckets. Vectors ``close`` to the same pivot
    # form a ``component`` in which every pair is linked; any other vector is a singleton component.
    def dot_product_expr(a: str, b: str) -> str:
        terms = f"zip_with({a}, {b}, (x, y) -> coalesce(double(x) * y, 0))"
        return f"aggregate({terms}, 0D, (total, term) -> total + term)"

    pivots_df = lookup_join(
        retrieved_df, aggregate_by(retrieved_df, ["key"], pivot="min(digest)"), ["key"]
    )
    candidates_df = aggregate_by(
        pivots_df, ["digest"], pivot="min(pivot)", keys="collect_list(key)"
    )
    pivot_vectors_df = distinct_df.selectExpr("digest AS pivot", "vector AS axis")
    norm_product_expr = f"sqrt({dot_product_expr('vector', 'vector')} * {dot_product_expr('axis', 'axis')})"
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _EPSILON
    flagged_df = with_columns(
        lookup_join(
            lookup_join(candidates_df, distinct_df, ["digest"]),
            pivot_vectors_df,
            ["pivot"],
        ),
        close=f"{dot_product_expr('vector', 'axis')} >= {half_angle_cosine}D * {norm_product_expr}",
    )
    return with_columns(
        flagged_df.drop("axis"),
        component="IF(close, concat(pivot, X'00'), digest)",
        hub="xxhash64(pivot)",
        weight="1",
    )


def _encode(
    coder: BinaryQuantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "vector", 128 * 1024):
        bits = coder.bits(_to_unit_vectors(batch["vector"], len(coder.centre)))
        codes = np.packbits(bits, axis=1)
        keys = coder.keys(bits)
        row_offsets = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "digest": batch["digest"],
                "code": build_binary_array(codes.ravel(), row_offsets * codes.shape[1]),
                "keys": build_list_array(keys.ravel(), row_offsets * coder.tables),
            }
        )


def _filter_within_radius(entries: pa.Table, radius: int) -> pa.Table:
    entries = entries.sort_by("key")
    keys = entries["key"].to_numpy()
    codes = unpack_binary_array(entries["code"])[0].reshape(len(entries), -1)
    bucket_end = np.searchsorted(keys, keys, side="right")
    has_neighbour = np.zeros(len(entries), bool)
    active, offset = np.arange(len(entries)), 1
    while len(active := active[active + offset < bucket_end[active]]):
        matches = active[
            np.bitwise_count(codes[active] ^ codes[active + offset]).sum(axis=1)
            <= radius
        ]
        has_neighbour[matches] = has_neighbour[matches + offset] = True
        offset += 1
    return entries.select(["digest", "key"]).filter(has_neighbour)


def _rerank(tile: pa.Table, dimensions: int, threshold: float) -> pa.Table:
    # For each linked vector ``a``, return the root ``b`` of its spanning tree in this tile and
    # its link count in this tile, excluding links within its own clique.
    vectors = to_matrix(tile["vector"], dimensions).astype(np.float64)
    page, low, high, copies = (
        tile[name].to_numpy() for name in ("page", "low", "high", "copies")
    )
    left = np.flatnonzero(page == low)
    right = np.flatnonzero(page == high)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    clique_ids = (
        combine_chunks(tile["component"]).dictionary_encode().indices.to_numpy()
    )
    adjacency &= np.not_equal.outer(clique_ids[left], clique_ids[right])
    a, b = np.nonzero(np.triu(adjacency, 1) if low[0] == high[0] else adjacency)
    a, b = left[a], right[b]
    link_counts = np.bincount(a, copies[b], len(tile)) + np.bincount(
        b, copies[a], len(tile)
    )
    roots = tile["digest"].take(find_component_roots(len(tile), a, b))
    result = pa.table(
        {"a": tile["digest"], "b": roots, "links": link_counts.astype(np.int64)}
    )
    return result.filter(link_counts > 0)
