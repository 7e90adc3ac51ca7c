"""Byte-level byte-pair encoding (BPE) that encodes each distinct word in the corpus only once.

Each block of texts is split into pre-tokens (words) and their positions. The block's distinct
words are hash-partitioned and shuffled without the positions, packed into one row per shard, so
even the most frequent word is sent only once per block. Each shard deduplicates and encodes its
words. The token ids are then joined back to each block and reassembled in position order.
"""

import base64
import heapq
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    unpack_list_array,
    build_list_array,
    lengths_to_offsets,
    rebatch,
    release_unused_memory,
    row_sums,
    gather_lists,
    combine_chunks,
)
from adledger.llm.blocks import (
    BLOCK_BYTES,
    iter_numbered_blocks,
    shard_count,
    assign_shards,
    materialize_by_block,
)
from adledger.llm.corpus import select_texts
from adledger.llm.words import iter_word_batches, split_words

# Pre-tokenizer: contractions; letters, digits or symbols (optional leading space); whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Delimiter for packed words. This byte never occurs in valid UTF-8.
_NON_UTF8_SEPARATOR = b"\xff"


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank (token id) per line."""
    entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    docs: DataFrame, ranks: dict[bytes, int], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id`` and token ``ids`` for every row of ``docs``.

    No special tokens are used. Null or empty text yields no token ids. Null and duplicate document
    ids are preserved, and empty input yields an empty result. ``ranks`` is broadcast and must
    contain all 256 single-byte tokens.
    """
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte")
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    id_type = np.min_scalar_type(max(ranks.values()))
    exploded = materialize_by_block(
        select_texts(docs).mapInArrow(
            partial(_explode, block_bytes, shard_count(docs, block_bytes)),
            "block long, doc_id long, slots array<int>, shard long, words binary",
        )
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded = (
        exploded.filter("shard IS NOT NULL")
        .select("block", "shard", "words")
        .repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda packed_words: _encode_shard(
                packed_words, broadcast_ranks.value, id_type
            ),
            "block long, shard long, ids binary, counts array<int>",
        )
    )
    positions = exploded.filter("shard IS NULL").select("block", "doc_id", "slots")
    cogrouped = positions.groupBy("block").cogroup(encoded.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda left, right: _reassemble(left, right, id_type),
        "doc_id long, ids array<int>",
    )


def decode(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode each row's token ``ids`` to bytes, adding or replacing the ``decoded`` column.

    Each task looks up ids in a broadcast id-to-bytes table, which is only vocabulary-sized.
    The result is null if ``ids`` is null or contains a null or unknown id.
    """
    id_to_token = {rank: token for token, rank in ranks.items()}
    token_table = pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
    )
    broadcast_table = df.sparkSession.sparkContext.broadcast(token_table)

    @F.arrow_udf("binary")
    def token_bytes(ids: pa.Array) -> pa.Array:
        batches = rebatch([pa.record_batch({"ids": combine_chunks(ids)})], "ids")
        return pa.concat_arrays(
            [_join_bytes(batch["ids"], broadcast_table.value) for batch in batches]
        )

    return df.withColumn("decoded", token_bytes("ids"))


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a pre-token by repeatedly merging the lowest-rank adjacent pair, leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # A segment spans ``start`` to ``ends[start]``; its predecessor is at ``prev_starts[start]``.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pairs = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(pairs)
    while pairs:
        _, start, middle, end = heapq.heappop(pairs)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(pairs, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(pairs, (rank, start, end, ends[end]))
    return [ranks[word[start : ends[start]]] for start in range(size) if ends[start]]


def _explode(
    block_bytes: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield from chain.from_iterable(
        _explode_block(block_id, docs, shards)
        for block_id, docs in iter_numbered_blocks(batches, block_bytes)
    )
    release_unused_memory()


def _explode_block(
    block_id: int, docs: pa.RecordBatch, shards: int
) -> Iterator[pa.RecordBatch]:
    # Emit two row types: a document's slots in position order, and the packed words for one shard.
    # Slots are indices into the block's distinct words, ordered by shard.
    column_types = {
        "doc_id": pa.int64(),
        "slots": pa.list_(pa.int32()),
        "shard": pa.int64(),
        "words": pa.binary(),
    }

    def build_batch(num_rows: int, **columns: pa.Array) -> pa.RecordBatch:
        null_columns = {
            name: pa.nulls(num_rows, dtype) for name, dtype in column_types.items()
        }
        return pa.record_batch(
            {"block": np.full(num_rows, block_id)} | null_columns | columns
        )

    words = split_words(docs["text"], regex.compile(SPLIT_PATTERN).findall)
    shard_ids = assign_shards(words.vocabulary, shards)
    order = np.argsort(shard_ids)
    inverse_order = np.argsort(order).astype(np.int32)
    positions = pa.record_batch({"doc_id": docs["doc_id"], "slots": words.slots})
    for batch in rebatch([positions], "slots"):
        slots, offsets = unpack_list_array(batch["slots"])
        slots = build_list_array(inverse_order[slots.to_numpy()], offsets)
        yield build_batch(len(batch), doc_id=batch["doc_id"], slots=slots)
    unique_shards, counts = np.unique(shard_ids, return_counts=True)
    words_by_shard = build_list_array(
        words.vocabulary.cast(pa.binary()).take(order), lengths_to_offsets(counts)
    )
    yield build_batch(
        len(unique_shards),
        shard=unique_shards,
        words=pc.binary_join(words_by_shard, _NON_UTF8_SEPARATOR),
    )


def _encode_shard(
    packed_words: pa.Table, ranks: dict[bytes, int], id_type: np.dtype
) -> pa.Table:
    words, offsets = unpack_list_array(
        pc.split_pattern(packed_words["words"], _NON_UTF8_SEPARATOR)
    )
    words = words.dictionary_encode()
    encode_word = partial(merge_pairs, ranks=ranks)
    id_list_type = pa.list_(pa.from_numpy_dtype(id_type))
    encoded = [
        pa.array(map(encode_word, batch), id_list_type)
        for batch in iter_word_batches(words.dictionary)
    ]
    ids, id_offsets = unpack_list_array(pa.concat_arrays(encoded).take(words.indices))
    return pa.table(
        {
            "block": packed_words["block"],
            "shard": packed_words["shard"],
            "ids": build_binary_array(
                ids.to_numpy().view(np.uint8), id_offsets[offsets] * id_type.itemsize
            ),
            "counts": build_list_array(np.diff(id_offsets).astype(np.int32), offsets),
        }
    )


def _reassemble(positions: pa.Table, encoded: pa.Table, id_type: np.dtype) -> pa.Table:
    encoded = encoded.sort_by("shard")
    counts = unpack_list_array(encoded["counts"])[0].to_numpy()
    ids_by_slot = build_list_array(
        unpack_binary_array(encoded["ids"])[0].view(id_type).astype(np.int32),
        lengths_to_offsets(counts),
    )
    batches = rebatch(positions.to_batches(), "slots")
    ids = pa.chunked_array(
        [
            gather_lists(*unpack_list_array(batch["slots"]), ids_by_slot)
            for batch in batches
        ]
    )
    release_unused_memory()
    return pa.table({"doc_id": positions["doc_id"], "ids": ids})


def _join_bytes(id_lists: pa.ListArray, token_table: pa.BinaryArray) -> pa.BinaryArray:
    ids, offsets = unpack_list_array(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    tokens = token_table.take(pa.array(ids, mask=(ids < 0) | (ids >= len(token_table))))
    unknown = row_sums(tokens.is_null().to_numpy(zero_copy_only=False), offsets)
    data, byte_offsets = unpack_binary_array(
        tokens.fill_null(b"") if tokens.null_count else tokens
    )
    return pc.if_else(
        pc.or_(id_lists.is_null(), unknown),
        None,
        build_binary_array(data, byte_offsets[offsets]),
    )
