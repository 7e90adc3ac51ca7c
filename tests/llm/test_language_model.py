import math
from collections import Counter, defaultdict

import pytest

from adledger.llm.language_model import score_texts
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import sort_rows, collect_sorted


def iter_bit_contexts(text, depth):
    data = b"\0" * depth + b"".join(word + b" " for word in words_of(text)) + b"\n"
    for byte_index in range(depth, len(data)):
        bits = f"{data[byte_index]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[byte_index - depth : byte_index], int(
                bits[bit_index]
            )


def weighted(events):
    """Compute the reference context tree weighting (CTW) probability of ``(context, bit)`` events."""
    counts = [0, 0]
    kt_estimate = 1.0
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= (counts[bit] + 0.5) / (sum(counts) + 1)
        counts[bit] += 1
        if context:
            children[context[-1]].append((context[:-1], bit))
    return (
        (kt_estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


@pytest.mark.parametrize("depth", [2, 5])
def test_score_matches_log_ratio_of_ctw_probabilities(spark, depth):
    rows = [(n, generate_text(n % 5, 6)) for n in range(7)]
    rows += [(7, "Q"), (8, None), (9, generate_text(50, 4) + " ñ")]
    train_events = defaultdict(list)
    for _, text in rows[:-1]:
        for prefix, context, bit in iter_bit_contexts(text, depth):
            train_events[prefix].append((context, bit))
    expected = [
        sum(
            math.log10(
                weighted([*train_events[prefix], (context, bit)])
                / weighted(train_events[prefix])
            )
            for prefix, context, bit in iter_bit_contexts(text, depth)
        )
        for _, text in rows
    ]
    scores_df = score_texts(
        documents(spark, rows), "doc_id = 9", depth, block_bytes=200
    )
    assert [
        score for _, score in collect_sorted(scores_df, "doc_id", "score")
    ] == pytest.approx(expected)


def test_computes_unigram_baseline_and_scores_held_out_texts(spark):
    in_domain_text = generate_text(70, 50)
    rows = [
        *((n, generate_text(n, 60)) for n in range(20)),
        *make_edge_case_documents(),
    ]
    rows += [(-1, in_domain_text), (-2, in_domain_text[::-1]), (-3, "ONE  text")]
    tokenized_docs = [[*words_of(text), None] for _, text in rows]
    counts = Counter(token for tokens in tokenized_docs[:-3] for token in tokens)
    denominator = counts.total() + len(counts) + 1
    expected = sort_rows(
        (
            doc_id,
            (doc_id or 0) < 0,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 1) / denominator) for token in tokens),
        )
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    )
    actual = collect_sorted(
        score_texts(documents(spark, rows), "doc_id < 0", block_bytes=3000)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx([row[5] for row in expected])
    bits_per_byte = {row[0]: row[-1] for row in actual}
    assert bits_per_byte[-1] < 2 < 6 < bits_per_byte[-2]


def test_handles_empty_training_set(spark):
    scores_df = score_texts(documents(spark, [(1, "a b")]), "true")
    assert collect_sorted(scores_df, "train_tokens", "base_score", "bits_per_byte") == [
        (0, 0.0, 8.0)
    ]


def test_handles_empty_input(spark):
    assert collect_sorted(score_texts(documents(spark, []))) == []
