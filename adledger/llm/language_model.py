"""Text scoring with a byte-level context tree model and a word unigram baseline.

Both models are tables that grow with the corpus, so neither is broadcast. Each block of texts
counts its distinct items (n-grams or words) and sends one lookup request to each shard that owns
any of them. The aggregated counts determine each item's value. Shards respond with the values of
the requested items, and the block sums them per text.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from adledger.llm import context_tree
from adledger.llm.arrays import (
    unpack_list_array,
    build_list_array,
    lengths_to_offsets,
    rebatch,
    release_unused_memory,
    row_sums,
    combine_chunks,
)
from adledger.llm.blocks import (
    BLOCK_BYTES,
    iter_numbered_blocks,
    shard_count,
    assign_shards,
    materialize_to_storage,
    materialize_by_block,
)
from adledger.llm.corpus import select_texts

# Splits texts into a flat array of items and the offsets at which each text's items start.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

_SLICE_BYTES = 4 * 1024 * 1024


def score_texts(
    docs: DataFrame,
    held_out: str = "false",
    depth: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every row of ``docs``, training on rows where ``held_out`` (SQL) is not true.

    A text is tokenized into words, with A-Z lowercased, plus an end-of-text token. The context tree
    reads each word followed by a space, then a final newline, with ``depth`` bytes of context.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (unigram log10 probability with add-one smoothing), ``score``
    (context tree log10 probability) and ``bits_per_byte``. A null or empty text has only the
    end-of-text token. Null and duplicate ids pass through, and duplicate rows each count towards
    training. With no training text, each byte costs 8 bits. Empty input returns an empty result.
    """
    if not 0 <= depth <= context_tree.MAX_DEPTH:
        raise ValueError(f"The depth must be from 0 to {context_tree.MAX_DEPTH}")
    n_shards = shard_count(docs, block_bytes)
    split_ngrams = partial(context_tree.grams, depth=depth)
    blocks_df = materialize_by_block(
        select_texts(docs, f"({held_out}) IS TRUE AS held_out").mapInArrow(
            partial(_normalize_texts, block_bytes),
            "doc_id long, held_out boolean, text string, block long",
        )
    )

    def build_requests(splitter: Splitter, item_type: str) -> DataFrame:
        return blocks_df.groupBy("block").applyInArrow(
            lambda block: _build_shard_requests(block, splitter, n_shards),
            f"block long, shard long, items array<{item_type}>, counts array<int>",
        )

    word_responses_df = materialize_to_storage(
        build_requests(_split_tokens, "string")
        .groupBy("shard")
        .applyInArrow(
            _lookup_counts,
            "block long, shard long, counts array<long>, tokens long, words long",
        )
    )
    train_tokens, vocab_size = (
        total or 0
        for total in word_responses_df.groupBy().sum("tokens", "words").first()
    )

    ngram_requests_df = materialize_to_storage(build_requests(split_ngrams, "long"))
    ngram_counts_df = ngram_requests_df.groupBy("shard").applyInArrow(
        _aggregate_shard_counts, "shard long, item long, n long"
    )
    costs_df = context_tree.compute_code_lengths(ngram_counts_df, depth).select(
        "shard", "item", "bits"
    )
    ngram_responses_df = (
        ngram_requests_df.drop("counts")
        .groupBy("shard")
        .cogroup(costs_df.groupBy("shard"))
        .applyInArrow(_lookup_costs, "block long, shard long, bits array<double>")
    )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("shard")
        counts, bits = (
            unpack_list_array(responses[name])[0].to_numpy()
            for name in ("counts", "bits")
        )
        is_known = np.minimum(counts, 1)
        unigram_log_probs = np.log10((counts + 1) / (train_tokens + vocab_size + 1))
        n_tokens, n_known, base_score = _BlockVocabulary(
            block, _split_tokens, n_shards
        ).add_up(is_known, unigram_log_probs)
        n_bytes, bits = _BlockVocabulary(block, split_ngrams, n_shards).add_up(bits)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_tokens": n_tokens,
                "n_known": n_known,
                "train_tokens": np.full(len(block), train_tokens),
                "base_score": base_score,
                "score": -bits * math.log10(2),
                "bits_per_byte": bits / n_bytes,
            }
        )

    responses_df = word_responses_df.drop("tokens", "words").unionByName(
        ngram_responses_df, allowMissingColumns=True
    )
    cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
    return cogrouped.applyInArrow(
        score_block,
        """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double, bits_per_byte double""",
    )


def _normalize_texts(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, block_rows in iter_numbered_blocks(batches, block_bytes):
        for batch in rebatch([block_rows]):
            words, offsets = unpack_list_array(
                pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
            )
            is_non_empty = pc.binary_length(words).to_numpy() > 0
            joined = pc.binary_join(
                build_list_array(
                    words.filter(is_non_empty),
                    lengths_to_offsets(is_non_empty)[offsets],
                ),
                " ",
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "text": pc.ascii_ltrim(
                        pc.binary_join_element_wise(joined, "\n", " "), " "
                    ),
                    "block": np.full(len(batch), block_id),
                }
            )


def _split_tokens(normalized: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return unpack_list_array(pc.split_pattern(normalized, " "))


class _BlockVocabulary:
    """A block's distinct items, as a ``table`` of ``shard``, ``item`` and training count ``n``.

    The sort order depends only on the block's content, so responses can be matched by position.
    """

    def __init__(self, block: pa.Table, splitter: Splitter, n_shards: int):
        self._slices, counts = [], []
        for batch in rebatch(block.to_batches(), limit=_SLICE_BYTES):
            items, offsets = splitter(batch["text"])
            items = items.dictionary_encode()
            held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            train_indices = items.indices.to_numpy()[
                np.repeat(~held_out, np.diff(offsets))
            ]
            counts.append(np.bincount(train_indices, minlength=len(items.dictionary)))
            self._slices.append((items, offsets))
        slice_dictionaries = pa.concat_arrays(
            [items.dictionary for items, _ in self._slices]
        )
        self._merged, totals = _sum_counts_by_item(
            slice_dictionaries, np.concatenate(counts)
        )
        distinct_items = self._merged.dictionary
        table = pa.table(
            {
                "shard": assign_shards(distinct_items, n_shards),
                "item": distinct_items,
                "n": totals,
            }
        )
        self._order = pc.sort_indices(
            table, [("shard", "ascending"), ("item", "ascending")]
        )
        self.table = table.take(self._order)
        release_unused_memory()

    def add_up(self, *values: np.ndarray) -> list[np.ndarray]:
        """Return each text's item count and the per-text sums of each column in ``values``."""
        table_indices = np.argsort(self._order.to_numpy())[
            self._merged.indices.to_numpy()
        ]
        slice_results = []
        for items, offsets in self._slices:
            slice_indices, table_indices = np.split(
                table_indices, [len(items.dictionary)]
            )
            sums = (
                row_sums(column[slice_indices][items.indices.to_numpy()], offsets)
                for column in values
            )
            slice_results.append([np.diff(offsets), *sums])
        return [np.concatenate(column) for column in zip(*slice_results)]


def _sum_counts_by_item(
    items: pa.Array, counts: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    items = items.dictionary_encode()
    totals = np.zeros(len(items.dictionary), np.int64)
    np.add.at(totals, items.indices.to_numpy(), counts.astype(np.int64, copy=False))
    return items, totals


def _build_shard_requests(
    block: pa.Table, splitter: Splitter, n_shards: int
) -> pa.Table:
    vocab = _BlockVocabulary(block, splitter, n_shards).table
    shard_ids, sizes = np.unique(vocab["shard"].to_numpy(), return_counts=True)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(shard_ids)),
            "shard": shard_ids,
            "items": build_list_array(
                combine_chunks(vocab["item"]), lengths_to_offsets(sizes)
            ),
            "counts": build_list_array(
                combine_chunks(vocab["n"]).cast(pa.int32()), lengths_to_offsets(sizes)
            ),
        }
    )


def _aggregate_shard_counts(parcels: pa.Table) -> pa.Table:
    counts, _ = unpack_list_array(parcels["counts"])
    items, totals = _sum_counts_by_item(
        unpack_list_array(parcels["items"])[0], counts.to_numpy()
    )
    shard = pa.repeat(parcels["shard"][0], len(totals))
    return pa.table({"shard": shard, "item": items.dictionary, "n": totals})


def _lookup_counts(parcels: pa.Table) -> pa.Table:
    # Only the first response carries the shard's training token count and vocabulary size.
    counts, offsets = unpack_list_array(parcels["counts"])
    items, totals = _sum_counts_by_item(
        unpack_list_array(parcels["items"])[0], counts.to_numpy()
    )
    is_first = np.arange(len(parcels)) == 0
    return pa.table(
        {
            "block": parcels["block"],
            "shard": parcels["shard"],
            "counts": build_list_array(totals[items.indices.to_numpy()], offsets),
            "tokens": is_first * totals.sum(),
            "words": is_first * np.count_nonzero(totals),
        }
    )


def _lookup_costs(parcels: pa.Table, costs: pa.Table) -> pa.Table:
    items, offsets = unpack_list_array(parcels["items"])
    bits = combine_chunks(costs["bits"]).take(pc.index_in(items, costs["item"]))
    return parcels.select(["block", "shard"]).append_column(
        "bits", build_list_array(bits, offsets)
    )
