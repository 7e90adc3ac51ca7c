"""Connected components by local contraction.

The method follows Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions" (2018). Each pass merges nodes with their neighbours, so the graph shrinks
geometrically and even long chains need few passes. A pass uses only aggregations with a map-side
combine and joins that split hot keys, so nodes with millions of edges do not cause skew.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from adledger.operators.relational import broadcast_if_small, lookup_join, aggregate_by
from adledger.session import materialize, materialize_with_metrics

# Once the edge count is at or below this threshold, the remaining graph is solved in a single task.
EDGES_PER_TASK = 1_000_000
MAX_PASSES = 100

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ConvergenceError(RuntimeError):
    """Raised when graph contraction does not converge within the maximum number of passes."""


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Compute the connected components of the undirected edges ``(a, b)``, one row per ``node``.

    Two nodes share a ``component`` if and only if they are connected. Each component is labelled
    with one of its nodes. Self-loops are ignored.
    """
    contractions = []
    edges, edge_count = _materialize_and_count(edges)
    while edge_count > edges_per_task:
        if len(contractions) == max_passes:
            raise ConvergenceError(
                f"{edge_count} edges remain after {max_passes} passes"
            )
        node_mapping = materialize(_min_neighbours(edges))
        contractions.append(node_mapping)
        edges, edge_count = _materialize_and_count(_contract_edges(edges, node_mapping))

    node_type = edges.schema["a"].dataType.simpleString()
    labels = edges.coalesce(1).mapInArrow(
        _compute_local_components, f"node {node_type}, component {node_type}"
    )
    for node_mapping in reversed(contractions):
        labels = relabel(node_mapping, "component", broadcast_if_small(labels))
    return broadcast_if_small(labels)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unlabelled nodes unchanged."""
    node_mapping = labels.selectExpr(f"node AS {column}", "component AS _component")
    return lookup_join(df, node_mapping, [column]).selectExpr(
        f"* EXCEPT ({column}, _component)",
        f"coalesce(_component, {column}) AS {column}",
    )


def _materialize_and_count(edges: DataFrame) -> tuple[DataFrame, int]:
    edges, metrics = materialize_with_metrics(edges.filter("a != b"), edges="count(*)")
    return edges, metrics["edges"]


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    # Deduplicate before each join. Contraction turns a high-degree node's edges into duplicates,
    # which compress so well that Spark would not detect the skew.
    for endpoint in ("a", "b"):
        edges = relabel(edges.distinct(), endpoint, node_mapping)
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Order nodes by hash. Ordered by value, a chain of increasing IDs loses only one node per pass.
    min_endpoint_expr = "IF((xxhash64(a), a) < (xxhash64(b), b), a, b) AS lesser"
    endpoints = edges.selectExpr(min_endpoint_expr, "explode(array(a, b)) AS node")
    return aggregate_by(
        endpoints, ["node"], component="min_by(lesser, (xxhash64(lesser), lesser))"
    )


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given in-memory edges ``(a, b)``."""
    parents = np.arange(num_nodes, dtype=a.dtype)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[a] != parents[b]
        a = parents[a[roots_differ]]
        b = parents[b[roots_differ]]
    return parents


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[column] for column in "ab" for batch in batches]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    roots = find_component_roots(len(nodes), *np.split(endpoints.indices.to_numpy(), 2))
    yield pa.record_batch([nodes, nodes.take(roots)], names=["node", "component"])
