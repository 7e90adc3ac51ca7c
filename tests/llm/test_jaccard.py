from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from adledger.llm.commonness import build_frequent_hash_filter
from adledger.llm.count_tree import candidate_pairs
from adledger.llm.jaccard import JaccardJoin
from adledger.llm.shingles import compute_blocking_keys, shingle_sets
from tests.llm.samples import (
    documents,
    make_near_duplicate,
    min_id_per_component,
    build_edges,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import sort_rows, collect_sorted, values


def reference_shingle_sets(texts, width):
    return [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]


def reference_jaccard_edges(sets, threshold):
    return build_edges(
        len(sets),
        lambda a, b: sets[a]
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]),
    )


def near_duplicate_texts():
    texts = []
    for seed, num_words in enumerate([1, 2, 4, 9, 12, 20, 33, 60, 100, 180, 400]):
        base = generate_text(seed, num_words)
        texts += [
            base,
            base.replace("k", "K").replace(" ", " \n"),
            f"{base} tail",
            f"{base} a b c",
        ]
        texts += [
            make_near_duplicate(base, num_edits, seed) for num_edits in (1, 2, 3, 5)
        ]
    cluster_base = generate_text(99, 120)
    return texts + [make_near_duplicate(cluster_base, 1 + n % 3, n) for n in range(80)]


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (5, 8, 9, 10)]
)
@pytest.mark.parametrize("width", [1, 3, 5])
def test_blocking_keys_and_count_tree_have_no_false_negatives(width, threshold):
    texts = near_duplicate_texts()
    shingles, offsets = shingle_sets(pa.array(texts), width)
    sets = reference_shingle_sets(texts, width)
    assert np.diff(offsets).tolist() == list(map(len, sets))
    random_filter = np.random.default_rng(width).random(64) < 0.4
    keys, key_offsets = compute_blocking_keys(
        shingles, offsets, threshold, random_filter
    )
    keys = [set(doc_keys) for doc_keys in np.split(keys, key_offsets[1:-1])]
    batches = candidate_pairs(shingles, offsets, np.full(len(texts), 3), threshold)
    candidates = [tuple(sorted(pair)) for batch in batches for pair in zip(*batch)]
    edges = reference_jaccard_edges(sets, threshold)
    assert edges and all(keys[a] & keys[b] for a, b in edges)
    assert set(edges) <= set(candidates) and len(set(candidates)) == len(candidates)


def test_count_tree_prunes_unrelated_sets_of_equal_size():
    shingles, offsets = shingle_sets(
        pa.array([generate_text(n, 200) for n in range(300)]), 3
    )
    batches = candidate_pairs(shingles, offsets, np.full(300, 3), Fraction(4, 5))
    assert sum(len(a) for a, _ in batches) == 0


def test_boilerplate_does_not_produce_shared_blocking_keys(spark):
    texts = [f"{generate_text(n, 110)} {generate_text(-1, 60)}" for n in range(2, 200)]
    text_df = documents(spark, enumerate(texts)).select("text")
    frequent_filter = build_frequent_hash_filter(
        text_df, lambda batch: shingle_sets(batch, 5)[0]
    )
    keys, _ = compute_blocking_keys(
        *shingle_sets(pa.array(texts), 5), Fraction(4, 5), frequent_filter.value
    )
    assert len(set(keys)) == len(keys)


def test_join_matches_brute_force_when_cluster_spans_many_pages(spark):
    rows = [
        *enumerate(near_duplicate_texts()),
        *make_edge_case_documents(),
        (None, generate_text(7, 60)),
    ]
    ids, texts = zip(*rows)
    sets = reference_shingle_sets(texts, 3)
    edges = reference_jaccard_edges(sets, Fraction(9, 10))
    join = JaccardJoin(documents(spark, rows), width=3, threshold=0.9, page_weight=4000)
    expected_components = zip(ids, map(len, sets), min_id_per_component(ids, edges))
    assert collect_sorted(join.components()) == sort_rows(expected_components)

    set_ids = min_id_per_component(
        ids, [(a, b) for a, b in edges if sets[a] == sets[b]]
    )
    expected_members = [
        (doc_id, set_id if shingles else None)
        for doc_id, set_id, shingles in zip(ids, set_ids, sets)
    ]
    assert collect_sorted(join.membership()) == sort_rows(expected_members)
    expected_edges = {
        (
            *sorted([set_ids[a], set_ids[b]]),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in edges
        if sets[a] != sets[b]
    }
    assert collect_sorted(join.links()) == sorted(expected_edges)


def test_deduplication_keeps_one_row_per_component(spark):
    # Twelve words produce eight shingles; adding two words gives a Jaccard similarity of exactly 0.8.
    base = generate_text(1, 12)
    other = generate_text(2, 30)
    rows = [
        (5, base),
        (3, f"{base} x y"),
        (4, f"{base} p q r"),
        (None, base),
        (6, other),
    ]
    rows += [
        (6, other),
        (7, ""),
        (7, ""),
        (8, None),
        *((n, "hot copy") for n in range(10, 900)),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = JaccardJoin(docs_df).survivors()
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [3, 4, 6, 7, 7, 8, 10]


def test_handles_empty_input(spark):
    assert collect_sorted(JaccardJoin(documents(spark, [])).components()) == []
