"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. The distinct sets are assigned to tiles of bounded
size by blocking keys that similar sets are guaranteed to share. Each tile indexes its sets in an
R-tree of count vectors, self-joins the tree, and verifies the resulting candidate pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.arrays import (
    changes,
    build_list_array,
    lengths_to_offsets,
    ranges,
    rebatch,
    row_sums,
    combine_chunks,
)
from adledger.llm.commonness import SAMPLE_BYTES, build_frequent_hash_filter
from adledger.llm.corpus import (
    DOCUMENT_KEY_EXPR,
    select_texts,
    restore_original_columns,
    join_document_results,
)
from adledger.llm.count_tree import GROUPS, candidate_pairs, min_required_overlap
from adledger.llm.shingles import compute_blocking_keys, shingle_sets
from adledger.llm.tiles import PageLayout, group_by_tile, assign_tiles, with_components
from adledger.operators.relational import (
    with_columns,
    lookup_join,
    aggregate_by,
    semi_join,
)
from adledger.session import materialize, materialize_with_metrics

# A set's weight is its shingle count plus the length of its count vector.
PAGE_WEIGHT = 400_000

# Hot keys, detected by sampling this fraction of the sets, bypass the shuffle by key. This only
# mitigates skew: hot keys are assumed to be shared, and all other keys are checked exactly.
_CROWD_SAMPLE = 0.02
_CROWD_COUNT = 3
_MAX_CROWDED_KEYS = 100_000


class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A set holds the distinct n-grams of ``width`` words, split on ASCII whitespace with A-Z
    lowercased. Shorter texts produce one shingle. A text that is null or has no words has an empty
    set and is never linked, even to an exact duplicate. Ids may be null or duplicated; each row is
    matched on its own text. The constructor eagerly reads the documents and finds candidate sets.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        page_weight: int = PAGE_WEIGHT,
    ):
        if width < 1 or not 0.001 <= threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be from 0.001 to 1"
            )
        self._docs, self._width = docs, width
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        frequent_filter = build_frequent_hash_filter(
            select_texts(docs).select("text"),
            lambda texts: shingle_sets(texts, width)[0],
            2 * SAMPLE_BYTES,
        )
        signatures_df = materialize(
            select_texts(docs, f"{DOCUMENT_KEY_EXPR} AS document").mapInArrow(
                partial(_compute_signatures, width, self._threshold, frequent_filter),
                """document struct<anonymous: boolean, id: long, version: long>,
                n_shingles long, digest binary, keys array<long>""",
            )
        )
        self._members = signatures_df.drop("keys")
        distinct_sets_df = aggregate_by(
            self._members.dropna(subset="digest"),
            ["digest"],
            document="min(document)",
            weight=f"max(n_shingles) + {GROUPS}",
        )
        self._suspects, metrics = materialize_with_metrics(
            with_columns(distinct_sets_df, route="xxhash64(digest)").join(
                _shared_keys(signatures_df), "route"
            ),
            weight="coalesce(sum(weight), 0)",
        )
        self._pages = PageLayout(metrics["weight"], page_weight)
        joined_df = join_document_results(
            docs.select("doc_id", "text"), self._suspects.select("document", "digest")
        )
        candidate_texts_df = select_texts(
            joined_df.dropna(subset="digest").select("original.*", "digest"), "digest"
        )
        self._texts = materialize(candidate_texts_df.dropDuplicates(["digest"]))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

        ``component_id`` is the minimum id in the connected component, or null if all ids are null.
        """
        return self._classes().selectExpr(
            "document.id AS doc_id",
            "n_shingles",
            "coalesce(first, document).id AS component_id",
        )

    def survivors(self) -> DataFrame:
        """Return the first row of each component (by id, nulls last) and all rows with no words."""
        keep_flags_df = aggregate_by(
            self._classes().dropna(subset="first"),
            ["document"],
            stays="any(document = first)",
            rows="count(*)",
        )
        flagged_df = join_document_results(
            self._docs, keep_flags_df.filter("NOT stays OR rows > 1").drop("rows")
        )
        deduplicated_df = flagged_df.filter("stays").dropDuplicates(["document"])
        return restore_original_columns(
            flagged_df.filter("stays IS NULL").unionByName(deduplicated_df)
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``set_id``, the minimum id sharing its non-empty set."""
        set_ids_df = aggregate_by(self._members, ["digest"], set_id="min(document.id)")
        members_df = lookup_join(self._members, set_ids_df, ["digest"])
        return members_df.selectExpr("document.id AS doc_id", "set_id")

    def links(self) -> DataFrame:
        """Return ``set_id``, ``other_set_id`` and ``similarity`` once per pair of linked sets."""
        paged_df = self._pages.place(with_columns(self._suspects, component="digest"))
        return self._compare(
            assign_tiles(materialize(paged_df)), spanning=False
        ).selectExpr(
            "IF(b_id < a_id, b_id, a_id) AS set_id",
            "IF(b_id < a_id, a_id, b_id) AS other_set_id",
            "similarity",
        )

    def _classes(self) -> DataFrame:
        labelled_df = materialize(
            with_components(self._members, self._spanning_links())
        )
        representatives_df = aggregate_by(
            labelled_df, ["component"], first="min(document)"
        )
        return lookup_join(labelled_df, representatives_df, ["component"])

    def _spanning_links(self) -> DataFrame:
        # Self-join each page first. The pages of a large hub overlap, so a cluster of near
        # duplicates merges into one component in linear time.
        paged_df = materialize(self._pages.place(self._suspects))
        diagonal_tiles_df = paged_df.selectExpr(
            "digest", "explode(array_distinct(array(page, spare_page))) AS page"
        ).selectExpr("*", "page AS low", "page AS high")
        edges_df = materialize(
            self._compare(diagonal_tiles_df, spanning=True).select("a", "b")
        )

        # Then resolve the keys whose sets still span multiple pages and multiple components.
        labelled_df = with_components(paged_df.drop("spare_page"), edges_df)
        set_keys_df = labelled_df.selectExpr("* EXCEPT (keys)", "explode(keys) AS key")
        key_status_df = aggregate_by(
            set_keys_df,
            ["key"],
            open="min(page) < max(page) AND min(component) < max(component)",
        )
        unresolved_df, metrics = materialize_with_metrics(
            aggregate_by(
                semi_join(set_keys_df, key_status_df.filter("open"), ["key"]),
                ["digest", "component", "hub", "weight"],
                keys="collect_list(key)",
            ),
            weight="coalesce(sum(weight), 0)",
        )
        if not metrics["weight"]:
            return edges_df
        layout = PageLayout(metrics["weight"], self._pages.page_weight)
        paged_df = materialize(layout.place(layout.crowds_apart(unresolved_df)))
        return edges_df.unionByName(
            self._compare(assign_tiles(paged_df), spanning=True).select("a", "b")
        )

    def _compare(self, tile_assignments_df: DataFrame, spanning: bool) -> DataFrame:
        width, threshold = self._width, self._threshold
        return group_by_tile(tile_assignments_df, self._texts).applyInArrow(
            lambda tile: _find_similar_pairs(tile, width, threshold, spanning),
            "a binary, b binary, a_id long, b_id long, similarity double",
        )


def _compute_signatures(
    width: int,
    threshold: Fraction,
    common: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches):
        shingles, offsets = shingle_sets(batch["text"], width)
        sets = np.split(shingles, offsets[1:-1])
        digests = [
            xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
            for shingle_set in sets
        ]
        yield pa.record_batch(
            {
                "document": batch["document"],
                "n_shingles": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "keys": build_list_array(
                    *compute_blocking_keys(shingles, offsets, threshold, common.value)
                ),
            }
        )


def _shared_keys(signatures_df: DataFrame) -> DataFrame:
    # For each ``route`` (a short hash of a digest), return the blocking ``keys`` it shares with
    # other routes and its ``hub``, the minimum route that has any of those keys.
    def explode_keys(df: DataFrame) -> DataFrame:
        routed_df = df.selectExpr("xxhash64(digest) AS route", "keys")
        return routed_df.selectExpr("route", "explode(keys) AS key")

    sampled_df = explode_keys(signatures_df.sample(_CROWD_SAMPLE, seed=0))
    key_counts_df = aggregate_by(sampled_df, ["key"], hub="min(route)", n="count(*)")
    key_counts_df = key_counts_df.filter(f"n >= {_CROWD_COUNT}").orderBy(
        F.desc("n"), "key"
    )
    hot_keys_df = F.broadcast(
        materialize(key_counts_df.limit(_MAX_CROWDED_KEYS).drop("n"))
    )
    cold_keys_df = explode_keys(signatures_df).join(hot_keys_df, "key", "left_anti")
    cold_keys_df = cold_keys_df.selectExpr(
        "*",
        "min(route) OVER (PARTITION BY key) AS hub",
        "max(route) OVER (PARTITION BY key) AS top",
    )
    shared_df = explode_keys(signatures_df).join(hot_keys_df, "key")
    shared_df = shared_df.unionByName(cold_keys_df.filter("hub < top").drop("top"))
    return aggregate_by(
        shared_df.distinct(), ["route"], hub="min(hub)", keys="collect_list(key)"
    )


def _find_similar_pairs(
    tile: pa.Table, width: int, threshold: Fraction, spanning: bool
) -> pa.Table:
    # With ``spanning``, skip pairs of sets that are already connected within this tile.
    shingles, offsets = shingle_sets(combine_chunks(tile["text"]), width)
    page, low, high = (tile[name].to_numpy() for name in ("page", "low", "high"))
    join_sides = (page == low) + 2 * (page == high)
    sizes = np.diff(offsets)
    component = np.arange(len(tile))
    shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    in_probe = np.zeros(len(shingle_ids), np.int32)
    results = [np.zeros((3, 0), np.int64)]
    for a, b in candidate_pairs(shingles, offsets, join_sides, threshold):
        unconnected = np.flatnonzero(component[a] != component[b])
        unconnected = unconnected[np.argsort(a[unconnected], kind="stable")]
        a, b = a[unconnected], b[unconnected]
        starts = np.flatnonzero(changes(a))
        for probe, candidates in zip(a[starts], np.split(b, starts[1:])):
            candidates = candidates[component[candidates] != component[probe]]
            probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingles] = 1
            hits = in_probe[shingle_ids[ranges(offsets[candidates], sizes[candidates])]]
            in_probe[probe_shingles] = 0
            overlap = row_sums(hits, lengths_to_offsets(sizes[candidates]))
            min_overlap = min_required_overlap(
                sizes[probe] + sizes[candidates], threshold
            )
            matches = np.flatnonzero(overlap >= min_overlap)
            if spanning and len(matches):
                merged_components, first_indices = np.unique(
                    component[candidates[matches]], return_index=True
                )
                component[np.isin(component, merged_components)] = component[probe]
                matches = matches[first_indices]
            results.append(
                np.stack(
                    [
                        np.full(len(matches), probe),
                        candidates[matches],
                        overlap[matches],
                    ]
                )
            )
    a, b, overlap = np.hstack(results)
    return pa.table(
        {
            "a": tile["digest"].take(a),
            "b": tile["digest"].take(b),
            "a_id": tile["doc_id"].take(a),
            "b_id": tile["doc_id"].take(b),
            "similarity": overlap / (sizes[a] + sizes[b] - overlap),
        }
    )
