"""Detection of duplicate passages that meet a word count but are shorter than the byte window.

A substring spanning ``n`` words contains a core: the range from the last byte of its first word to
the first byte of its ``n``-th word. Cores shorter than the window are rare, so all are counted by
hash. Duplicate cores are then extended into their boundary words as far as they remain duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from adledger.llm.arrays import unpack_binary_array, rebatch
from adledger.llm.corpus import DOCUMENT_KEY_EXPR
from adledger.operators.relational import aggregate_by, semi_join
from adledger.session import materialize, limit_arrow_batch_size


def find_repeated_short_passages(
    docs: DataFrame, min_words: int, window: int
) -> DataFrame:
    """Find duplicate substrings that span ``min_words`` words, counting partial words.

    Returns ``document``, ``start`` and ``stop``. Words are delimited by ASCII whitespace. Results
    may overlap. Substrings whose core has at least ``window`` bytes are left to the duplicate
    window search.
    """
    if min_words < 2:
        raise ValueError("A passage needs at least two words")
    limit_arrow_batch_size(docs.sparkSession)
    keyed_docs = docs.filter(f"octet_length(text) >= {2 * min_words - 1}").selectExpr(
        f"{DOCUMENT_KEY_EXPR} AS document", "binary(text) AS bytes"
    )
    cores = keyed_docs.mapInArrow(
        partial(_extract_passage_cores, min_words, window),
        keyed_docs.drop("bytes").schema.toDDL()
        + ", start int, stop int, digest binary, before binary, after binary",
    )
    extended = _keep_duplicate_keys(cores, ["digest"]).selectExpr(
        "document",
        "digest",
        """inline(transform(sequence(-length(before), length(after)), reach -> named_struct(
            'reach', reach,
            'added', IF(reach < 0, substring(before, reach), substring(after, 1, reach)),
            'start', start + least(reach, 0),
            'stop', stop + greatest(reach, 0))))""",
    )
    return _keep_duplicate_keys(extended, ["digest", "reach", "added"]).select(
        "document", "start", "stop"
    )


def _keep_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    df = materialize(df)
    return semi_join(
        df, aggregate_by(df, keys, places="count(*)").filter("places > 1"), keys
    )


def _extract_passage_cores(
    min_words: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "bytes", 256 * 1024):
        data, offsets = unpack_binary_array(batch["bytes"])
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        edges = np.diff(in_word, prepend=False, append=False)
        edges[offsets] = True
        first_pos = np.flatnonzero(edges[:-1] & in_word)
        last_pos = np.flatnonzero(edges[1:] & in_word)
        stops = first_pos[min_words - 1 :] + 1
        word_idx = np.flatnonzero(stops - last_pos[: len(stops)] < window)
        row_idx = np.searchsorted(offsets, last_pos[word_idx], side="right") - 1
        within_doc = stops[word_idx] <= offsets[row_idx + 1]
        word_idx = word_idx[within_doc]
        row_idx = row_idx[within_doc]
        starts = last_pos[word_idx]
        stops = stops[word_idx]
        text = data.tobytes()
        left_bounds = np.maximum(first_pos[word_idx], stops - window)
        right_bounds = np.minimum(
            last_pos[word_idx + min_words - 1] + 1, starts + window
        )
        columns = {
            "document": batch["document"].take(row_idx),
            "start": (starts - offsets[row_idx]).astype(np.int32),
            "stop": (stops - offsets[row_idx]).astype(np.int32),
            "digest": pa.array(
                map(xxh3_128_digest, _slices(text, starts, stops)), pa.binary()
            ),
            "before": pa.array(_slices(text, left_bounds, starts), pa.binary()),
            "after": pa.array(_slices(text, stops, right_bounds), pa.binary()),
        }
        yield pa.record_batch(columns)


def _slices(text: bytes, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
    return (text[start:stop] for start, stop in zip(starts.tolist(), stops.tolist()))
