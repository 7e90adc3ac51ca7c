import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from adledger.llm.corpus import resolve_tokenizer_path
from adledger.llm.packing import best_fit, lower_bound, pack, sequences
from adledger.llm.token_pieces import tokenize_and_chunk
from tests.llm.samples import documents, make_edge_case_documents
from tests.support import create_df, sort_rows, collect_sorted


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_reference_tokenizer_ids(spark, name):
    rng = random.Random(0)
    fragments = [
        *"   \n\t\xa0'.,!1ΣİJ̌世ÉßŸſ×",
        "'s",
        "It",
        "the",
        "WORD",
        "<|endoftext|>",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(50)))) for n in range(300)
    ]
    rows += [*make_edge_case_documents(), (400, "a " * 15), (401, "a " * 16)]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 16):
            chunk = ids[start : start + 16]
            expected.append((doc_id, start // 16, start, len(chunk), chunk.tobytes()))
    chunks_df = tokenize_and_chunk(
        documents(spark, rows), resolve_tokenizer_path(name), capacity=16
    )
    assert collect_sorted(chunks_df) == sort_rows(expected)


def optimal_bin_count(lengths, capacity):
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted([*loads[:n], load + length, *loads[n + 1 :]]))
            for loads in packings
            for n, load in enumerate([*loads, 0])
            if load + length <= capacity
        }
    return min(map(len, packings))


def test_lower_bound_never_exceeds_optimal_bin_count():
    rng = random.Random(0)
    for _ in range(300):
        capacity = rng.randint(1, 21)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 8))]
        bound = lower_bound(np.array(lengths), capacity)
        assert sum(lengths) / capacity <= bound <= optimal_bin_count(lengths, capacity)


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(30, 34), 100) == 15
    assert lower_bound(np.array([80] * 10 + [25] * 8), 100) == 12


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = best_fit(np.array([7, 5, 4, 1, 3]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 1, 0], [0, 0, 5, 9, 7])


def test_repacking_reduces_sequence_count_and_keeps_offsets_contiguous(spark):
    rng = random.Random(1)
    rows = [(n, rng.randint(15, 60)) for n in range(1500)] + [
        (None, 100),
        (7, 9),
        (7, 9),
    ]
    invalid_rows = [(-3, None), (-2, 0), (-1, 101)]
    chunks_df = create_df(spark, "item long, length long", rows + invalid_rows)
    chunks_df = chunks_df.selectExpr("*", "5 AS offset")
    packing = pack(chunks_df, capacity=100, partition_pieces=50, max_exchanges=2)
    assignments = collect_sorted(
        packing.pieces, "sequence_id", "offset", "item", "length"
    )
    assert assignments[:3] == [(None, None, *row) for row in invalid_rows]
    assert sort_rows(row[2:] for row in assignments[3:]) == sort_rows(rows)
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, _, length in assignments[3:]:
        assert offset == sequence_lengths[sequence_id] <= 100 - length
        sequence_lengths[sequence_id] += length
    initial_stats = collect_sorted(
        packing.certificates.filter("exchange = 0"), "sequences", "lower_bound"
    )
    assert all(num_sequences >= bound for num_sequences, bound in initial_stats)
    assert len(sequence_lengths) < sum(
        num_sequences for num_sequences, _ in initial_stats
    )


def test_sequences_concatenate_chunks_in_order(spark):
    rows = [(1, 1, b"c"), (2, 2, b"ab"), (3, 3, b"xyz")]
    packed_df = pack(
        create_df(spark, "doc_id long, length long, ids binary", rows), capacity=3
    ).pieces
    assert collect_sorted(sequences(packed_df), "ids", "doc_ids") == [
        (b"abc", [2, 1]),
        (b"xyz", [3]),
    ]


def test_handles_empty_input(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
    )
    assert collect_sorted(pack(chunks_df).pieces) == []
