import math

import numpy as np

from adledger.llm.top_k import Columns, quantize_embeddings, top_k
from tests.llm.samples import embeddings
from tests.support import collect_sorted


def test_matches_brute_force_across_blocks(spark):
    vectors = (
        np.random.default_rng(0).normal(size=(150, 12)).astype(np.float32).tolist()
    )
    valid_rows = [
        *enumerate(vectors),
        *((vec_id, vectors[0]) for vec_id in range(200, 240)),
    ]
    valid_rows += [(300, [0.0] * 12), (310, [-0.0001, 2.5]), (320, [])]
    valid_rows += [(7, vectors[7]), (10, vectors[10])]
    invalid_rows = [
        (400, None),
        (410, [1.0, None]),
        (420, [math.nan]),
        (430, [-math.inf]),
    ]
    invalid_rows += [(440, [1e30]), (None, vectors[1])]
    quantized_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    expected = []
    for query_id, query in sorted(dict(quantized_rows).items()):
        neg_scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in quantized_rows
            if vec_id != query_id
        ]
        if query_id % 10 == 0:
            top_matches = enumerate(sorted(neg_scores)[:5], 1)
            expected += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in top_matches
            ]
    quantized_df = quantize_embeddings(embeddings(spark, valid_rows + invalid_rows))
    assert (
        collect_sorted(
            top_k(
                quantized_df.filter("vec_id % 10 = 0"),
                quantized_df,
                k=5,
                block_values=200,
            )
        )
        == expected
    )


def test_bounds_prune_most_candidates_without_changing_top_k():
    decay = 1000 * 0.9 ** np.arange(64)
    vectors = (np.random.default_rng(1).normal(size=(5000, 64)) * decay).astype(
        np.int64
    )
    ids, _, n_fully_scored = Columns.of(np.arange(5000), vectors).best(
        vectors[0], 10, excluded=0
    )
    assert ids.tolist() == (1 + np.argsort(-(vectors[1:] @ vectors[0]))[:10]).tolist()
    assert n_fully_scored < 100


def test_fewer_than_k_candidates(spark):
    quantized_df = quantize_embeddings(embeddings(spark, [(1, [1.0]), (2, [-1.0])]))
    assert collect_sorted(top_k(quantized_df, quantized_df)) == [
        (1, 1, 2, -(1024**2)),
        (2, 1, 1, -(1024**2)),
    ]
    assert (
        collect_sorted(top_k(quantized_df, quantized_df.limit(0)))
        == collect_sorted(top_k(quantized_df.limit(0), quantized_df))
        == []
    )
