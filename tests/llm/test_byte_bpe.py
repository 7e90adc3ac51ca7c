import random

import pytest
import tiktoken

from adledger.llm import byte_bpe
from adledger.llm.corpus import resolve_tokenizer_path
from tests.llm.samples import documents, make_edge_case_documents
from tests.support import create_df, sort_rows, collect_sorted


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    rng = random.Random(0)
    fragments = [
        *"  \n\t\r\x1c\x85\xa0　'.!1²é́世🙂",
        "'s",
        "'ll",
        "The",
        "the",
        "<|endoftext|>",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(300)
    ]
    rows += [*make_edge_case_documents(), (400, "a" * 5000), (401, " " * 300 + "x")]
    reference_encoder = tiktoken.Encoding(
        "plain",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    expected = [
        (n, reference_encoder.encode_ordinary(text or ""), (text or "").encode())
        for n, text in rows
    ]
    encoded_df = byte_bpe.encode(documents(spark, rows), ranks, block_bytes=8000)
    assert collect_sorted(byte_bpe.decode(encoded_df, ranks)) == sort_rows(expected)
    # Words are shuffled once for encoding and once back; their positions are never shuffled.
    assert (
        encoded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )


def test_decode_returns_null_for_invalid_token_ids(spark, ranks):
    token_id = ranks[b"a"]
    rows = [
        (1, [token_id, token_id]),
        (2, []),
        (3, None),
        (4, [token_id, None]),
        (5, [-1]),
        (6, [10**6]),
    ]
    decoded_df = byte_bpe.decode(create_df(spark, "n int, ids array<int>", rows), ranks)
    assert [row[1] for row in collect_sorted(decoded_df, "n", "decoded")] == [
        b"aa",
        b"",
        *[None] * 4,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, ranks, rows):
    assert collect_sorted(byte_bpe.encode(documents(spark, rows), ranks)) == [
        (n, []) for n, _ in rows
    ]
