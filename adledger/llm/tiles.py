"""Tiled comparison of items that share a key, avoiding pair enumeration and task skew.

Items are partitioned into pages of bounded weight. Items with the same ``hub``, a blocking key
shared by likely matches, are co-located, and a heavy hub is salted across several pages. A tile is
a single page or a pair of pages that share a key. An item is therefore shuffled once per page that
holds a candidate match, not once per key or candidate, and each pair belongs to exactly one tile.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from adledger.operators.components import connected_components, relabel
from adledger.operators.relational import (
    broadcast_if_fits,
    with_columns,
    lookup_join,
    aggregate_by,
)
from adledger.session import materialize_with_metrics

# A hub or component that exceeds this fraction of a page's weight gets dedicated pages.
_HEAVY_HUB_FRACTION = 1 / 8
_ROW_BYTES = 96


@dataclass(frozen=True)
class PageLayout:
    """Page partitioning for items (``digest``, ``hub``, ``weight``) with a known total weight."""

    total_weight: int
    page_weight: int

    def crowds_apart(self, items: DataFrame) -> DataFrame:
        """Give each heavy ``component`` its own hub, whose pages need no pairwise comparison."""
        items_with_load = self._with_load(items, "component")
        return with_columns(
            items_with_load, hub="IF(load IS NULL, hub, xxhash64(component, 0))"
        ).drop("load")

    def place(self, items: DataFrame) -> DataFrame:
        """Assign each item a ``page`` and a ``spare_page`` that salts heavy hubs differently."""

        def build_page_expr(seed: int) -> str:
            shared_page = (
                f"pmod(xxhash64(hub), {self.total_weight // self.page_weight + 1})"
            )
            salt = f"pmod(xxhash64(digest, {seed}), ceil(load / {self.page_weight}))"
            return f"IF(load IS NULL, {shared_page}, xxhash64(hub, {salt}))"

        return with_columns(
            self._with_load(items, "hub"),
            page=build_page_expr(0),
            spare_page=build_page_expr(1),
        ).drop("load")

    def _with_load(self, items: DataFrame, key_column: str) -> DataFrame:
        threshold = self.page_weight * _HEAVY_HUB_FRACTION
        heavy_keys = aggregate_by(items, [key_column], load="sum(weight)").filter(
            f"load > {threshold}"
        )
        max_bytes = int(self.total_weight / threshold) * _ROW_BYTES
        return lookup_join(
            items, broadcast_if_fits(heavy_keys, max_bytes), [key_column]
        )


def assign_tiles(paged_items: DataFrame) -> DataFrame:
    """Return the tiles ``(low, high)`` in which each ``digest`` on its ``page`` must be compared.

    ``paged_items`` also provides each item's ``keys`` and current ``component``. Items with the
    same hub and page are routed as a group, so keys are joined once per group, not once per item.
    A group skips a page if all items with the shared key, on both sides, are already in the same
    component.
    """
    item_keys = paged_items.selectExpr(
        "page", "hub", "component", "explode(keys) AS key"
    )
    page_window = "OVER (PARTITION BY key, page)"
    key_window = "OVER (PARTITION BY key)"
    group_stats = aggregate_by(
        item_keys,
        ["key", "page", "hub"],
        first="min(component)",
        last="max(component)",
        n="count(*)",
    )
    # ``ours`` and ``theirs`` hold a key's component in the group and on the page, if it is unique.
    # A key's ``lead`` component is never joined to pages where no other component has that key.
    annotated_groups = with_columns(
        group_stats,
        ours="IF(first = last, first, NULL)",
        lead=f"max(struct(first = last, n, first)) {key_window}.first",
        spreads=f"min(page) {key_window} < max(page) {key_window}",
    )
    groups, metrics = materialize_with_metrics(
        with_columns(
            annotated_groups.filter("spreads"),
            theirs=f"IF(min(first) {page_window} = max(last) {page_window}, first, NULL)",
        ),
        bytes=f"count(*) * {2 * _ROW_BYTES}",
    )
    candidate_pages = groups.selectExpr(
        "key AS their_key",
        "page AS other",
        "theirs",
        "explode(IF(theirs = lead, array(false), array(false, true))) AS for_lead",
    )
    join_condition = F.expr("key <=> their_key AND (ours <=> lead) <=> for_lead")
    group_routes = (
        groups.drop("theirs")
        .join(
            broadcast_if_fits(candidate_pages.distinct(), metrics["bytes"]),
            join_condition,
        )
        .filter("page != other AND (ours = theirs) IS NOT TRUE")
        .select("page", "hub", "other")
        .distinct()
    )
    cross_page_items = paged_items.join(group_routes, ["page", "hub"]).select(
        "digest", "page", "other"
    )
    return cross_page_items.union(
        paged_items.select("digest", "page", "page")
    ).selectExpr(
        "digest", "page", "least(page, other) AS low", "greatest(page, other) AS high"
    )


def group_by_tile(assignments: DataFrame, payloads: DataFrame) -> GroupedData:
    """Join tile assignments to ``payloads`` on ``digest`` and group the result by tile."""
    # Tiles are compute-heavy for their size, so their partitions must not be coalesced.
    num_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    joined = lookup_join(assignments, payloads, ["digest"])
    return joined.repartition(num_partitions, "low", "high").groupBy("low", "high")


def with_components(items: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each ``digest``, given edges ``(a, b)`` between digests."""
    return relabel(
        with_columns(items, component="digest"),
        "component",
        connected_components(edges),
    )
