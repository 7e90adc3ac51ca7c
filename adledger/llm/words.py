"""Dictionary-encoded tokenization, so that downstream work runs once per distinct word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from adledger.llm.arrays import (
    SLICE_BYTES,
    build_binary_array,
    unpack_binary_array,
    unpack_list_array,
    build_list_array,
    rebatch,
    release_unused_memory,
    gather_lists,
)

_WORD_BATCH_SIZE = 8192


@dataclass(frozen=True)
class TokenizedTexts:
    """A vocabulary of distinct words, and each text as a list of vocabulary indices (``slots``)."""

    vocabulary: pa.StringArray
    slots: pa.ListArray


def iter_word_batches(words: pa.Array) -> Iterator[list[str]]:
    """Yield the words in batches of Python strings. Always yields at least one batch."""
    for start in range(0, max(len(words), 1), _WORD_BATCH_SIZE):
        yield words.slice(start, _WORD_BATCH_SIZE).to_numpy(
            zero_copy_only=False
        ).tolist()


def split_words(
    texts: pa.Array, tokenizer: Callable[[str], list[str]]
) -> TokenizedTexts:
    """Tokenize ``texts``, which must not contain nulls.

    A token must not span from a printable ASCII character into a space or a line break. Texts are
    pre-split at those boundaries, so ``tokenizer`` runs only once per distinct segment.
    """
    segments = _dictionary_encode_segments(texts)
    release_unused_memory()
    segment_batches = iter_word_batches(segments.vocabulary)
    words, offsets = unpack_list_array(
        pa.concat_arrays(
            [
                pa.array(map(tokenizer, batch), pa.list_(pa.string()))
                for batch in segment_batches
            ]
        )
    )
    words = words.dictionary_encode()
    release_unused_memory()
    ids_by_segment = build_list_array(words.indices, offsets)
    batches = rebatch([pa.record_batch({"slots": segments.slots})], "slots")
    token_ids = pa.concat_arrays(
        [
            gather_lists(*unpack_list_array(batch["slots"]), ids_by_segment)
            for batch in batches
        ]
    )
    return TokenizedTexts(words.dictionary, token_ids)


def _dictionary_encode_segments(texts: pa.Array) -> TokenizedTexts:
    data, offsets = unpack_binary_array(texts)
    boundaries = np.zeros(len(data) + 1, bool)
    for start in range(1, len(data), SLICE_BYTES):
        chunk = data[start : start + SLICE_BYTES]
        prev = data[start - 1 :][: len(chunk)]
        is_separator = (chunk == ord(" ")) | (chunk == ord("\n"))
        boundaries[start : start + len(chunk)] = (
            is_separator & (prev > ord(" ")) & (prev <= ord("~"))
        )
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries).astype(np.int32)
    release_unused_memory()
    encoded = build_binary_array(data, boundaries).dictionary_encode()
    segment_ids = build_list_array(
        encoded.indices, np.searchsorted(boundaries, offsets.astype(np.int32))
    )
    return TokenizedTexts(encoded.dictionary.cast(pa.string()), segment_ids)
