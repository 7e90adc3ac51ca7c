"""Arrays and priority queues that spill to local disk when they exceed their memory limit.

Spill files are anonymous and are deleted when the task ends, like Spark's own spill files. They
never hold data that another task needs.
"""

import os
import tempfile
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from adledger.llm.arrays import changes

_RADIX_BITS = 8


def scratch_file() -> BinaryIO:
    """Open an anonymous temporary file, in the executor's spill directory if available."""
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0]
    return tempfile.TemporaryFile(dir=spill_dir if os.path.isdir(spill_dir) else None)


@dataclass(frozen=True)
class Workspace:
    """Batch size in records and memory limit for a single array or queue."""

    batch: int = 32_768
    memory_bytes: int = 16 * 1024 * 1024

    def zeros(self, count: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped to a spill file if it exceeds the limit."""
        if count * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(count, dtype)
        with scratch_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=count))

    def slices(self, count: int) -> list[slice]:
        """Return the slices that split an array of ``count`` records into batches."""
        return [
            slice(i, min(i + self.batch, count)) for i in range(0, count, self.batch)
        ]


class PriorityQueue:
    """A stable radix queue of integer records, whose first column is the priority.

    The queue is monotone: a pushed priority must not be lower than the last one taken. Nearby
    priorities get one bucket each, while distant ones share buckets that are redistributed when
    they reach the front, so a push touches few buckets.
    """

    def __init__(self, workspace: Workspace):
        self._space = workspace
        self._buckets: dict[int, deque] = {}
        self._floor = 0
        self._held_bytes = 0
        self._file = None

    def __enter__(self) -> "PriorityQueue":
        return self

    def __exit__(self, *_: object) -> None:
        if self._file:
            self._file.close()

    def push(self, records: np.ndarray, front: bool = False) -> None:
        """Enqueue records after those of equal priority, or before them if ``front`` is set."""
        if not len(records):
            return
        keys = records[:, 0]
        distance = keys ^ self._floor
        for shift in range(_RADIX_BITS, int(distance.max()).bit_length(), _RADIX_BITS):
            keys = np.where(distance >> shift, keys >> shift << shift, keys)
        keys = keys.astype(np.min_scalar_type(keys.max()))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(changes(keys)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(keys)]):
            bucket = self._buckets.setdefault(int(keys[start]), deque())
            chunk = self._put_away(records.take(order[start:stop], axis=0))
            bucket.appendleft(chunk) if front else bucket.append(chunk)

    def least(self) -> int | None:
        """Return the minimum priority, or None if the queue is empty."""
        while self._buckets:
            key = min(self._buckets)
            if key >> _RADIX_BITS == self._floor >> _RADIX_BITS:
                return key
            self._floor = key
            for records in self._drained(self._buckets.pop(key)):
                self.push(records)
        return None

    def take(self, priority: int) -> Iterator[np.ndarray]:
        """Dequeue records with ``priority`` in batches, including any pushed during iteration."""
        if priority in self._buckets:
            yield from self._drained(self._buckets[priority])
            del self._buckets[priority]

    def _drained(self, bucket: deque) -> Iterator[np.ndarray]:
        while bucket:
            chunks, count = [], 0
            while bucket and count < self._space.batch:
                chunks.append(self._fetched(bucket.popleft()))
                count += len(chunks[-1])
            yield np.concatenate(chunks)

    def _put_away(self, records: np.ndarray) -> np.ndarray | tuple:
        if self._held_bytes + records.nbytes <= self._space.memory_bytes:
            self._held_bytes += records.nbytes
            return records
        self._file = self._file or scratch_file()
        offset = self._file.seek(0, os.SEEK_END)
        self._file.write(records)
        return offset, records.shape

    def _fetched(self, chunk: np.ndarray | tuple) -> np.ndarray:
        if isinstance(chunk, np.ndarray):
            self._held_bytes -= chunk.nbytes
            return chunk
        offset, shape = chunk
        records = np.empty(shape, np.int64)
        self._file.seek(offset)
        self._file.readinto(records)
        return records
