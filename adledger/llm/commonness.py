"""Detect frequent hashes in a corpus so that they can be avoided as partition keys.

Results are exact for any fixed filter, since it only affects which of several valid keys is chosen.
The filter can therefore have a fixed size and be built from a bounded sample.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from adledger.llm.arrays import rebatch

SAMPLE_BYTES = 4 * 1024 * 1024

_FILTER_INDEX_BITS = 21
_MIN_FREQUENCY = 3


def build_frequent_hash_filter(
    df: DataFrame,
    hash_fn: Callable[[pa.Array], np.ndarray],
    sample_bytes: int = SAMPLE_BYTES,
) -> Broadcast:
    """Build and broadcast a filter of the frequent 64-bit hashes produced by ``hash_fn``.

    ``df`` must have a single column, of which about ``sample_bytes`` are sampled.
    """
    [column] = df.columns
    total_bytes = df.selectExpr(f"sum(octet_length({column}))").first()[0]

    def find_frequent_slots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sample = next(rebatch(batches, column, 2 * sample_bytes), None)
        slices = rebatch([] if sample is None else [sample], column)
        hashes = np.concatenate(
            [np.zeros(0, np.uint64), *(hash_fn(batch[column]) for batch in slices)]
        )
        hashes.sort()
        shifted = hashes[_MIN_FREQUENCY - 1 :]
        slots = np.unique(
            shifted[shifted == hashes[: len(shifted)]] >> 64 - _FILTER_INDEX_BITS
        )
        yield pa.record_batch({"slot": slots.astype(np.int32)})

    sampled = df.sample(min(1.0, sample_bytes / (total_bytes or 1)), seed=0)
    hash_filter = np.zeros(1 << _FILTER_INDEX_BITS, bool)
    hash_filter[
        sampled.repartition(1)
        .mapInArrow(find_frequent_slots, "slot int")
        .toArrow()["slot"]
        .to_numpy()
    ] = True
    return df.sparkSession.sparkContext.broadcast(hash_filter)


def is_frequent_hash(hash_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that match ``hash_filter``."""
    return hash_filter.take(
        (hashes >> 65 - len(hash_filter).bit_length()).view(np.int64)
    )
