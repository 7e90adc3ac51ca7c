"""Test the built-in corpus queries against reference implementations on realistic tables."""

import math
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from adledger.llm import byte_bpe, queries, statements
from adledger.llm.corpus import resolve_tokenizer_path
from tests.llm.test_substring_dedup import reference_passages, reference_substring_dedup
from tests.support import assert_results_equal, run_sql, collect_sorted


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.001"


def fetch_sql_rows(sql, folder):
    return list(zip(*run_sql(sql, folder).to_pydict().values()))


@pytest.fixture(scope="module")
def docs(folder):
    return fetch_sql_rows("SELECT doc_id, text FROM documents ORDER BY doc_id", folder)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.jaccard_join, statements.JACCARD_COMPONENTS_SQL),
        (queries.exact_top_k, statements.TOP_INNER_PRODUCTS_SQL),
    ],
    ids=["jaccard_join", "exact_top_k"],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    folder = data_root / "sf0.01"
    assert_results_equal(query(spark, str(folder)).toArrow(), run_sql(sql, folder))


def test_byte_bpe_digests_match_tiktoken(spark, folder, docs):
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    reference_encoding = tiktoken.Encoding(
        "plain",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    expected = []
    for doc_id, text in docs:
        token_ids = reference_encoding.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_sorted(queries.byte_bpe_round_trip(spark, str(folder))) == expected


def test_substring_dedup_digests_match_reference(spark, folder, docs):
    removals = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(starts),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, starts, _, retained_bytes, _ in reference_substring_dedup(
            docs, 400
        )
    ]
    expected = [
        (*removal, sum(stop - start for start, stop in spans), len(spans))
        for removal, spans in zip(removals, reference_passages(docs, 400, 51))
    ]
    assert collect_sorted(queries.suffix_array_dedup(spark, str(folder))) == expected


def test_packing_checksums_and_efficiency(spark, folder, docs):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("word_bpe_49k.json")))
    expected = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, chunk in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                (doc_id, piece, 2048 * piece, len(chunk), zlib.crc32(chunk))
            )
    plan = collect_sorted(queries.best_fit_packing(spark, str(folder)))
    sequence_lengths = Counter()
    assert [row[:5] for row in plan] == expected
    for *_, length, _, sequence_id, _ in plan:
        sequence_lengths[sequence_id] += length
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 2048) + 1
    )


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_root):
    folder = data_root / "sf0.1"
    labels = dict(fetch_sql_rows("SELECT doc_id, toxic FROM labels", folder))
    scores = collect_sorted(
        queries.toxicity_scores(spark, str(folder)), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _ in scores
    )
    confusion_matrix = Counter(
        (labels[doc_id], predicted)
        for doc_id, held_out, predicted in scores
        if held_out and doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 5 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] >= 20 * confusion_matrix[0, 1]
    )


def test_context_tree_compresses_held_out_documents(spark, folder):
    scores_df = queries.context_tree_scores(spark, str(folder))
    rows = collect_sorted(scores_df, "doc_id", "held_out", "bits_per_byte")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, held_out, _ in rows
    )
    assert (
        np.median([bits_per_byte for _, held_out, bits_per_byte in rows if held_out])
        < 3
    )
