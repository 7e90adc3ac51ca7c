import os
import random
import re
import tracemalloc
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from adledger.llm.induced_sort import sorted_suffixes
from adledger.llm.spill import PriorityQueue, Workspace
from adledger.llm.substring_dedup import remove_repeated_spans
from tests.llm.samples import (
    documents,
    make_near_duplicate,
    make_edge_case_documents,
    generate_text,
)
from tests.support import sort_rows, collect_sorted


@pytest.mark.parametrize("seed", range(24))
def test_suffix_order_and_lcp_match_brute_force(seed):
    rng = random.Random(seed)
    alphabet_size = rng.choice([2, 3, 5, 40])
    max_lcp = rng.choice([1, 6, 400])
    text = [rng.randrange(1, alphabet_size) for _ in range(rng.choice([1, 5, 60, 400]))]
    text += [*text[: rng.randrange(len(text))], 0]
    workspace = Workspace(
        batch=rng.choice([3, 50, 5000]), memory_bytes=rng.choice([64, 10**6])
    )
    stream = sorted_suffixes(
        np.array(text, np.uint16), alphabet_size, max_lcp, workspace
    )
    positions, neighbours, lcp = (
        np.concatenate(column).tolist() for column in zip(*stream)
    )
    order = sorted(range(len(text)), key=lambda offset: text[offset:], reverse=True)
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert (positions, neighbours) == (order, [-1, *order[:-1]])
    assert lcp == [0, *(min(length, max_lcp) for length in expected_lcp)]


def test_priority_queue_is_stable_with_disk_spills_and_sparse_priorities():
    priorities = np.random.default_rng(0).integers(0, 99, 2000) ** 3
    records = np.column_stack([priorities, np.arange(2000)])
    dequeued = []
    with PriorityQueue(Workspace(batch=50, memory_bytes=1000)) as queue:
        for batch in np.split(records, 20):
            queue.push(batch)
        while (priority := queue.least()) is not None:
            dequeued += queue.take(priority)
    assert np.concatenate(dequeued).tolist() == sorted(records.tolist())


def test_suffix_sort_peak_memory_is_well_below_output_size():
    text = np.append(
        np.random.default_rng(0).integers(1, 5, 400_000, np.uint16), np.uint16(0)
    )
    tracemalloc.start()
    try:
        stream = sorted_suffixes(
            text, 5, 50, Workspace(batch=2048, memory_bytes=50_000)
        )
        output_bytes = sum(column.nbytes for batch in stream for column in batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < output_bytes / 4


def reference_substring_dedup(rows, window):
    encoded_docs = [(text or "").encode() for _, text in rows]
    counts = Counter(
        doc[offset : offset + window]
        for doc in encoded_docs
        for offset in range(len(doc) - window + 1)
    )
    for (doc_id, text), doc in zip(rows, encoded_docs):
        removal_mask = bytearray(len(doc))
        for offset in range(len(doc) - window + 1):
            if counts[doc[offset : offset + window]] > 1:
                removal_mask[offset : offset + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        parts = [
            doc[slice(*match.span())] for match in re.finditer(b"\0+", removal_mask)
        ]
        deduped_text = text and "".join(part.decode(errors="ignore") for part in parts)
        yield doc_id, len(doc), [start for start, _ in spans], [
            stop for _, stop in spans
        ], b"".join(parts), deduped_text


@pytest.mark.parametrize("window", [400, 31])
def test_matches_brute_force_window_counting(spark, window):
    passage = generate_text(1, 90)
    long_text = generate_text(2, 3000)
    ascii_text = generate_text(3, 99).replace("é", "e")
    texts = [
        f"{generate_text(n + 10, 40)} {passage} {generate_text(n + 200, n)}"
        for n in range(60)
    ]
    texts += [
        long_text,
        make_near_duplicate(long_text, 12, 0),
        make_near_duplicate(long_text, 200, 1),
        long_text[8000:9000],
    ]
    texts += [
        f"<{ascii_text[:window]}>",
        f"[{ascii_text[:window]}]",
        f"({ascii_text[1:window]})",
    ]
    texts += ["z" * window, "y" * (window + 1), "ab" * 5000, generate_text(4, 70) * 2]
    texts += [f"é{generate_text(5, 70)}é", f"ɩ{generate_text(5, 70)}è"]
    # The first two texts would match the third only if a window crossed their document boundary.
    texts += [
        generate_text(6, 200)[: window - 1],
        generate_text(6, 200)[window - 1 :][:20],
        generate_text(6, 200),
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    deduped_df = remove_repeated_spans(
        documents(spark, rows), window, 30_000, Workspace(4096, 20_000)
    )
    columns = ("doc_id", "n_bytes", "spans.start", "spans.stop", "kept", "text")
    assert collect_sorted(deduped_df, *columns) == sort_rows(
        reference_substring_dedup(rows, window)
    )


def reference_passages(rows, window, min_words):
    encoded_docs = [(text or "").encode() for _, text in rows]
    occurrences = defaultdict(list)
    for doc_index, doc in enumerate(encoded_docs):
        word_spans = [word.span() for word in re.finditer(rb"\S+", doc)]
        word_ends = [stop for _, stop in word_spans]
        for offset in range(len(doc)):
            last_word = bisect_right(word_ends, offset) + min_words - 1
            end = (
                min(offset + window, word_spans[last_word][0] + 1)
                if last_word < len(word_spans)
                else offset + window
            )
            if end <= len(doc):
                occurrences[doc[offset:end]].append((doc_index, offset))
    masks = [bytearray(len(doc)) for doc in encoded_docs]
    for duplicates in (group for group in occurrences.values() if len(group) > 1):
        for pair in pairwise(
            sorted(
                (encoded_docs[doc_index][offset : offset + window], doc_index, offset)
                for doc_index, offset in duplicates
            )
        ):
            a, b = pair[0][0], pair[1][0]
            length = len(a if a == b else os.path.commonprefix([a, b]))
            for _, doc_index, offset in pair:
                masks[doc_index][offset : offset + length] = b"\1" * length
    return [[match.span() for match in re.finditer(b"\1+", mask)] for mask in masks]


@pytest.mark.parametrize(("window", "words"), [(400, 51), (31, 5)])
def test_short_passages_are_reported_but_not_removed(spark, window, words):
    rng = random.Random(0)

    def generate_short_words(count):
        lengths = (rng.randint(1, 6) for _ in range(count))
        return " ".join("".join(rng.choices("abcé", k=length)) for length in lengths)

    passage = generate_short_words(words)
    below_threshold = generate_short_words(words - 1)
    long_text = generate_short_words(4000)
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        passage,
        f"<{below_threshold}>",
        f"[{below_threshold}]",
    ]
    texts += [
        f"\ufffd{passage}\ufffd",
        *[generate_short_words(words + 3)] * 3,
        "a " * words,
        "b\n" * (words + 1),
    ]
    texts += [
        long_text,
        make_near_duplicate(long_text, 60, 0),
        f"{generate_text(1, 90)}\t{passage} \r\n",
        generate_text(1, 90),
    ]
    for _ in range(60):
        offset = rng.randrange(len(long_text))
        excerpt = long_text[offset : offset + rng.randrange(window * 3 // 2)]
        texts.append(
            generate_short_words(rng.randrange(3) * 40)
            + excerpt
            + generate_short_words(rng.randrange(3) * 40)
        )
    rows = [*enumerate(texts), *make_edge_case_documents()]
    deduped_df = remove_repeated_spans(
        documents(spark, rows),
        window,
        30_000,
        Workspace(4096, 20_000),
        report_words=words,
    )
    passages = reference_passages(rows, window, words)
    expected = [
        (*removal, [start for start, _ in spans], [stop for _, stop in spans])
        for removal, spans in zip(reference_substring_dedup(rows, window), passages)
    ]
    assert expected[0][-3:] == (texts[0], [1], [1 + len(passage.encode())])
    columns = ("doc_id", "n_bytes", "spans.start", "spans.stop", "kept", "text")
    actual_df = deduped_df.selectExpr(
        "*", "passages.start AS starts", "passages.stop AS stops"
    )
    assert collect_sorted(actual_df, *columns, "starts", "stops") == sort_rows(expected)


def test_no_documents(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
