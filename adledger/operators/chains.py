"""Linked list traversal, such as following pagination cursors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adledger.operators.relational import (
    lookup_join,
    aggregate_by,
    semi_join,
    anti_join,
)
from adledger.session import materialize, materialize_with_metrics

# Groups with at most this many links are collected into an array and traversed in a single row.
LINKS_PER_ROW = 2_000


def traverse_chains(
    links: DataFrame, group_key: Sequence[str], links_per_row: int = LINKS_PER_ROW
) -> DataFrame:
    """Return the links reachable from the head of each group, with a 1-based ``step``.

    Each link points from ``node``, which must be unique within its group, to ``next_node``. The
    head is the link with a null node. Traversal stops at a null or unknown next node, or on a
    cycle. ``links`` is read several times, so it should be materialized.
    """
    group_sizes = aggregate_by(links, group_key, size="count(*)")
    large_groups, metrics = materialize_with_metrics(
        group_sizes.filter(f"size > {links_per_row}"), groups="count(*)"
    )
    if not metrics["groups"]:
        return _traverse_in_row(links, group_key)
    return _traverse_in_row(
        anti_join(links, large_groups, group_key), group_key
    ).unionByName(
        _traverse_by_pointer_doubling(
            semi_join(links, large_groups, group_key), group_key
        )
    )


def _traverse_in_row(links: DataFrame, group_key: Sequence[str]) -> DataFrame:
    link_fields = ", ".join(
        column for column in links.columns if column not in group_key
    )
    # Links are identified by their 1-based array index; 0 means no link.
    indexed = aggregate_by(
        links, group_key, links=f"collect_list(struct({link_fields}))"
    ).selectExpr(
        "*",
        "links.node AS nodes",
        "int(array_position(transform(nodes, node -> node IS NULL), true)) AS start",
        "transform(links, link -> int(coalesce(array_position(nodes, link.next_node), 0))) AS hops",
    )
    current_idx = "element_at(path, -1)"
    step_expr = f"IF({current_idx} = 0, path, array_append(path, element_at(hops, {current_idx})))"
    path_expr = f"aggregate(hops, array(start), (path, hop) -> {step_expr})"
    visited_expr = f"transform(array_remove(array_distinct({path_expr}), 0), at -> element_at(links, at))"
    return indexed.selectExpr(
        *group_key, f"posexplode({visited_expr}) AS (at, link)"
    ).selectExpr(*group_key, "link.*", "at + 1 AS step")


def _traverse_by_pointer_doubling(
    links: DataFrame, group_key: Sequence[str]
) -> DataFrame:
    # Pointer jumping: each iteration doubles both the traversed path length and the stride.
    links = materialize(links)
    node_key = [*group_key, "node"]
    heads = links.filter("node IS NULL")
    jumps = links.filter("node IS NOT NULL").selectExpr(
        *node_key, "next_node AS target"
    )
    visited = heads.selectExpr(*group_key, "next_node AS node", "2 AS step")
    stride, prev_count = 1, None
    while True:
        next_nodes = lookup_join(visited, jumps, node_key).selectExpr(
            *group_key, "target AS node", f"step + {stride} AS step"
        )
        min_steps = aggregate_by(
            visited.unionByName(next_nodes), node_key, step="int(min(step))"
        )
        visited, metrics = materialize_with_metrics(
            min_steps.filter("node IS NOT NULL"), nodes="count(*)"
        )
        if metrics["nodes"] == prev_count:
            break
        next_jumps = jumps.selectExpr(*group_key, "node AS target", "target AS beyond")
        doubled = lookup_join(jumps, next_jumps, [*group_key, "target"]).selectExpr(
            *node_key, "beyond AS target"
        )
        jumps = materialize(doubled.filter("target IS NOT NULL"))
        stride, prev_count = stride * 2, metrics["nodes"]
    reachable_links = lookup_join(links, visited, node_key).filter("step IS NOT NULL")
    return heads.selectExpr("*", "1 AS step").unionByName(reachable_links)
