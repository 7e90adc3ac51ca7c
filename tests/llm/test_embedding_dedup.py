import math
from collections import Counter

import numpy as np
import pytest

from adledger.llm import binary_codes
from adledger.llm.binary_codes import l2_normalize
from adledger.llm.embedding_dedup import measure_link_recall, find_near_duplicates
from adledger.session import materialize
from tests.llm.samples import embeddings, min_id_per_component, build_edges
from tests.support import sort_rows, collect_sorted


def make_similar_vectors(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_learned_rotation_reduces_quantization_error_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1000, 16)) * 0.8 ** np.arange(16)
    initial_rotation = np.linalg.qr(rng.normal(size=(16, 16))).Q
    learned_rotation = binary_codes.learn_rotation(points, initial_rotation)
    assert np.allclose(learned_rotation @ learned_rotation.T, np.eye(16))
    assert (
        np.abs(points @ learned_rotation).sum()
        > np.abs(points @ initial_rotation).sum()
    )
    assert np.abs((points @ learned_rotation > 0).mean(axis=0) - 0.5).max() < 0.06


@pytest.mark.parametrize(("dimensions", "shift"), [(2, 0), (64, 0), (64, 2), (300, 0)])
def test_held_out_pairs_at_threshold_share_a_blocking_key(dimensions, shift):
    rng = np.random.default_rng(1)
    train, held_out = l2_normalize(rng.normal(size=(2000, dimensions)) + shift).reshape(
        2, 1000, -1
    )
    encoder = binary_codes.fit(train, rows=50_000, threshold=0.9, recall=0.98)
    pairs = (held_out, make_similar_vectors(held_out, 0.9, rng))
    left_keys, right_keys = (encoder.keys(encoder.bits(vectors)) for vectors in pairs)
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.93


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(1200, 64)))
    above = make_similar_vectors(base[:600], 0.902, rng)
    below = make_similar_vectors(base[600:], 0.898, rng)
    embeddings_df = embeddings(
        spark, enumerate(np.vstack([base, 3 * above, below]).tolist())
    )
    result_df = materialize(
        find_near_duplicates(embeddings_df, sample_rows=500, page_rows=200)
    )
    matched_rows = collect_sorted(
        result_df.filter("n_links > 0"), "vec_id", "n_links", "component_id"
    )
    assert all(
        n % 1200 < 600 and (degree, component_id) == (1, n % 1200)
        for n, degree, component_id in matched_rows
    )
    assert len(matched_rows) >= 0.9 * 1200
    assert (
        measure_link_recall(embeddings_df, result_df, queries="true")
        == len(matched_rows) / 1200
    )


def test_matches_brute_force_on_dense_clusters_chains_and_invalid_vectors(spark):
    rng = np.random.default_rng(3)
    noise_scale = np.linspace(0.01, 0.4, 400)[:, None]
    cluster = rng.normal(size=8) + noise_scale * rng.normal(size=(400, 8))
    chain = np.pad(
        [[math.cos(n / 4), math.sin(n / 4)] for n in range(9)], [(0, 0), (0, 6)]
    )
    vectors = np.vstack(
        [cluster, chain, cluster[[0] * 30], rng.normal(size=(9, 8))]
    ).astype("f4")
    ids = [*range(len(vectors) - 11), None, 409, *range(500, 509)]
    similarities = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
    )
    edges = build_edges(len(ids), lambda a, b: similarities[a, b] >= 0.9)
    degrees = Counter(node for edge in edges for node in edge)
    expected = [
        (vec_id, degrees[node], component_id, vec_id == component_id)
        for node, (vec_id, component_id) in enumerate(
            zip(ids, min_id_per_component(ids, edges))
        )
    ]
    invalid_rows = list(
        enumerate([None, [], [0.0], [0.0], [1.0, None], [math.nan], [math.inf]], 1000)
    )
    expected += [(n, 0, n, True) for n, _ in invalid_rows]
    embeddings_df = embeddings(spark, [*zip(ids, vectors.tolist()), *invalid_rows])
    result_df = find_near_duplicates(embeddings_df, recall=0.9999, page_rows=100)
    assert collect_sorted(result_df) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert collect_sorted(find_near_duplicates(embeddings(spark, []))) == []
