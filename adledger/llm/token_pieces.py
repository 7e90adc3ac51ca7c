"""Tokenize documents and split them into chunks that fit a training sequence."""

import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from adledger.llm.arrays import (
    build_binary_array,
    unpack_list_array,
    ranges,
    rebatch,
    parent_row_indices,
    gather_lists,
)
from adledger.llm.blocks import BLOCK_BYTES
from adledger.llm.corpus import select_texts
from adledger.llm.words import iter_word_batches, split_words

# Latin letters whose normalization does not depend on the following letter.
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-įı-ſ]"

# Words end at a space or newline. Words of only those letters also end before closing punctuation.
_WORD_PATTERN = rf"{_LETTER_PATTERN}++(?=[.,!?]|\Z)|[^ \n]+"

# Used to check that a tokenizer encodes words independently, for varied casing and whitespace.
_PROBE_TEXT = "It's  THE Unheardof word,\nthe\n\nword. Naïve? No!! 3.14 x-ray\tend "


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split only where the ids exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32 values). A null or empty text produces
    one chunk containing ``end_id``. Rows are chunked independently, even with null or duplicate
    ids. ``tokenizer_path`` points to a ``tokenizers`` library file, whose contents are broadcast.
    """
    if capacity < 1:
        raise ValueError("A piece must be able to hold a token")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    return select_texts(docs).mapInArrow(
        partial(_tokenize_batches, definition, capacity, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _tokenize_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    for block in rebatch(batches, limit=BLOCK_BYTES):
        tokenizer = tokenizer or _load_tokenizer(definition.value)
        tokenize = (
            _tokenize_by_word
            if _supports_word_tokenization(tokenizer)
            else _tokenize_by_text
        )
        for doc_ids, token_ids in tokenize(tokenizer, block):
            yield _split_into_chunks(doc_ids, token_ids, capacity, end_id)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _supports_word_tokenization(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    probe = pa.record_batch({"doc_id": [0], "text": [_PROBE_TEXT]})
    return list(_tokenize_by_word(tokenizer, probe)) == list(
        _tokenize_by_text(tokenizer, probe)
    )


def _tokenize_by_text(
    tokenizer: Tokenizer, block: pa.RecordBatch
) -> Iterator[tuple[pa.Array, pa.Array]]:
    for batch in rebatch([block]):
        token_ids = [
            _encode_text(tokenizer, text) for text in batch["text"].to_pylist()
        ]
        yield batch["doc_id"], pa.array(token_ids, pa.list_(pa.uint32()))


def _tokenize_by_word(
    tokenizer: Tokenizer, block: pa.RecordBatch
) -> Iterator[tuple[pa.Array, pa.Array]]:
    model_tokenize = tokenizer.model.tokenize
    is_latin_word = re.compile(f"{_LETTER_PATTERN}+").fullmatch
    # Fast path: words of Latin letters are normalized per character and passed to the model.
    translation_table = {
        code_point: tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]
        for code_point in range(0x180)
        if is_latin_word(chr(code_point))
        and (normalized := tokenizer.normalizer.normalize_str(chr(code_point)))
    }

    def encode_word(word: str) -> list[int]:
        if is_latin_word(word):
            return [
                token.id for token in model_tokenize(word.translate(translation_table))
            ]
        return _encode_text(tokenizer, word)

    words = split_words(block["text"], re.compile(_WORD_PATTERN).findall)
    word_batches = iter_word_batches(words.vocabulary)
    token_lookup = pa.concat_arrays(
        [pa.array(map(encode_word, b), pa.list_(pa.uint32())) for b in word_batches]
    )
    encoded_docs = pa.record_batch({"doc_id": block["doc_id"], "slots": words.slots})
    for batch in rebatch([encoded_docs], "slots"):
        yield batch["doc_id"], gather_lists(
            *unpack_list_array(batch["slots"]), token_lookup
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    values, offsets = unpack_list_array(token_ids)
    terminated_ids = np.insert(values.to_numpy(), offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    chunk_counts = np.diff(offsets) // capacity + 1
    row_indices = parent_row_indices(chunk_counts)
    chunk_indices = ranges(0, chunk_counts)
    bounds = np.append(
        offsets[row_indices] + row_indices + chunk_indices * capacity,
        len(terminated_ids),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": np.diff(bounds),
            "ids": build_binary_array(
                terminated_ids.view(np.uint8), bounds * terminated_ids.itemsize
            ),
        }
    )
