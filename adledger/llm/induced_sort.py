"""External-memory suffix sorting for one shard, using priority queues that spill to disk.

Implements induced sorting (SA-IS; Nong, Zhang and Chan, 2009) in its priority-queue form (Bingmann,
Fischer and Osipov, 2013). A suffix is *S-type* (``small``) if it sorts before the next suffix in
the text, and *L-type* otherwise. *LMS* (leftmost S-type) suffixes, stored in ``valleys``, are
S-type suffixes preceded by an L-type one. Given the sorted LMS suffixes, an ascending pass induces
all L-type suffixes and a descending pass all S-type ones: each dequeued suffix enqueues its
predecessor in the text. The LMS suffixes are ordered by recursively sorting a reduced text.

Suffixes are streamed as ``(position, neighbour, common)``, where ``neighbour`` is the previous
suffix in the stream and ``common`` is the length of their longest common prefix (LCP). If the
predecessors of such a pair also become neighbours, their LCP is one longer. Only the remaining
pairs are compared symbol by symbol.

The suffix array is never materialized. The text and its per-position tables need random access,
and are memory-mapped when large.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from adledger.llm.arrays import changes, lengths_to_offsets, ranges
from adledger.llm.spill import PriorityQueue, Workspace


class Suffixes(NamedTuple):
    """A batch from a sorted suffix stream. The stream's first suffix has neighbour -1."""

    position: np.ndarray
    neighbour: np.ndarray
    common: np.ndarray

    def at(self, indices: np.ndarray | slice) -> "Suffixes":
        """Return the suffixes selected by ``indices``."""
        return Suffixes(*(column[indices] for column in self))


def sorted_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, workspace: Workspace
) -> Iterator[Suffixes]:
    """Yield all suffixes in descending order, with LCP lengths capped at ``max_lcp``.

    Symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    if len(text) == 1:
        yield _suffixes_from_positions(np.zeros(1, np.int64))
        return
    level = _RecursionLevel(text, alphabet_size, workspace)
    reduced = sorted_suffixes(*level.valley_names(), max_lcp // 2, workspace)
    yield from level.induce(
        (level.expanded(batch, max_lcp) for batch in _reverse_suffix_stream(reduced)),
        max_lcp,
    )


def _suffixes_from_positions(position: np.ndarray) -> Suffixes:
    return Suffixes(position, np.full_like(position, -1), np.zeros_like(position))


def _reverse_suffix_stream(stream: Iterable[Suffixes]) -> Iterator[Suffixes]:
    # Reverse the neighbour links so each suffix points to the next one. Stream order is unchanged.
    for batch in stream:
        yield Suffixes(batch.neighbour, batch.position, batch.common).at(
            slice(int(batch.neighbour[0] < 0), None)
        )
    yield _suffixes_from_positions(batch.position[-1:])


class _RecursionLevel:
    """The text and lookup tables for one level of the SA-IS recursion."""

    def __init__(self, text: np.ndarray, alphabet_size: int, workspace: Workspace):
        self.text, self.space = text, workspace
        self.small = self._small_suffixes()
        self.bands = self._bands(alphabet_size)
        # LMS positions are at least two apart, so ``position >> 1`` is a unique index.
        lms_positions, self.valley_number = (
            workspace.zeros(len(text) // 2 + 1, np.int64) for _ in range(2)
        )
        n_lms = 0
        for chunk in workspace.slices(len(text)):
            chunk_lms = self._only_valleys(np.arange(chunk.start, chunk.stop))
            lms_positions[n_lms : n_lms + len(chunk_lms)] = chunk_lms
            self.valley_number[chunk_lms >> 1] = np.arange(
                n_lms, n_lms + len(chunk_lms)
            )
            n_lms += len(chunk_lms)
        self.valleys = lms_positions[:n_lms]

    def valley_names(self) -> tuple[np.ndarray, int]:
        """Return the reduced text (the rank of each LMS substring) and its alphabet size."""
        chunks = self.space.slices(len(self.valleys))
        names = self.space.zeros(
            len(self.valleys), np.min_scalar_type(len(self.valleys))
        )
        n_names, prev_position, prev_length = 0, 0, 0
        for batch in self.induce(
            (_suffixes_from_positions(self.valleys[chunk]) for chunk in chunks), 0
        ):
            position = self._only_valleys(batch.position)
            if not len(position):
                continue
            lms_index = self.valley_number[position >> 1]
            length = self.valleys.take(lms_index + 1, mode="clip") - position + 1
            compare_length = np.where(
                length == np.append(prev_length, length[:-1]), length, 0
            )
            lcp = self._extended(
                position, np.append(prev_position, position[:-1]), 0, compare_length
            )
            ranks = n_names + np.cumsum(lcp < length)
            names[lms_index] = ranks
            n_names = int(ranks[-1])
            prev_position = position[-1]
            prev_length = length[-1]
        for chunk in chunks:
            names[chunk] = n_names - names[chunk]
        return names, n_names

    def expanded(self, reduced: Suffixes, max_lcp: int) -> Suffixes:
        """Map suffixes of the reduced text back to this level's LMS suffixes."""
        position = self.valleys[reduced.position]
        neighbour = np.where(reduced.neighbour < 0, -1, self.valleys[reduced.neighbour])
        known_lcp = self.valleys[reduced.position + reduced.common] - position
        return Suffixes(
            position, neighbour, self._extended(position, neighbour, known_lcp, max_lcp)
        )

    def induce(
        self, lms_suffixes: Iterable[Suffixes], max_lcp: int
    ) -> Iterator[Suffixes]:
        """Induce all suffixes from the LMS suffixes. Input and output are in descending order."""
        ascending_stream = _reverse_suffix_stream(
            self._pass(lms_suffixes, False, max_lcp)
        )
        sentinel_position = len(self.text) - 1
        seeds = (
            batch.at(
                np.flatnonzero(
                    ~self.small[batch.position] | (batch.position == sentinel_position)
                )
            )
            for batch in ascending_stream
        )
        return self._pass(seeds, True, max_lcp)

    def _small_suffixes(self) -> np.ndarray:
        is_s_type = self.space.zeros(len(self.text), bool)
        is_s_type[-1] = True
        for chunk in reversed(self.space.slices(len(self.text) - 1)):
            symbols = self.text[chunk]
            next_symbols = self.text[chunk.start + 1 : chunk.stop + 1]
            # A run of equal symbols takes the type of its last position.
            run_ends = np.where(
                symbols == next_symbols, len(symbols), np.arange(len(symbols))
            )
            run_ends = np.minimum.accumulate(run_ends[::-1])[::-1]
            is_s_type[chunk] = np.append(symbols < next_symbols, is_s_type[chunk.stop])[
                run_ends
            ]
        return is_s_type

    def _bands(self, alphabet_size: int) -> np.ndarray:
        # Range-partition the alphabet into bands. Rare symbols share an even-numbered band of
        # about one batch; each frequent symbol gets its own odd-numbered band.
        bands = self.space.zeros(alphabet_size, np.int64)
        for chunk in self.space.slices(len(self.text)):
            np.add.at(bands, self.text[chunk], 1)
        total = 0
        for chunk in self.space.slices(alphabet_size):
            starts = total + lengths_to_offsets(bands[chunk])
            bands[chunk] = starts[:-1] // self.space.batch * 2 + (
                bands[chunk] >= self.space.batch
            )
            total = starts[-1]
        return bands

    def _only_valleys(self, position: np.ndarray) -> np.ndarray:
        return position.compress(self.small[position] & ~self.small[position - 1])

    def _band_of(self, position: np.ndarray, descending: bool) -> np.ndarray:
        bands = self.bands.take(self.text[position])
        return (
            (len(self.text) // self.space.batch + 1) * 2 - bands
            if descending
            else bands
        )

    def _inducing(self, position: np.ndarray, descending: bool) -> np.ndarray:
        return np.flatnonzero((self.small[position - 1] == descending) & (position > 0))

    def _pass(
        self, seeds: Iterable[Suffixes], descending: bool, max_lcp: int
    ) -> Iterator[Suffixes]:
        # Each band has two priorities, so its induced suffixes are dequeued before its seeds.
        with PriorityQueue(self.space) as queue:
            for batch in seeds:
                priority = self._band_of(batch.position, descending) * 2 + 1
                queue.push(
                    np.column_stack([column[::-1] for column in (priority, *batch)]),
                    front=True,
                )
            prev_position = -1
            while (priority := queue.least()) is not None:
                band, is_shared = priority // 2, priority // 2 % 2 == 0
                batches = queue.take(priority)
                if is_shared:
                    batches = [np.concatenate([*batches, *queue.take(band * 2 + 1)])]
                for records in batches:
                    if is_shared:
                        sorted_batch = self._place_band(
                            records, prev_position, descending, max_lcp
                        )
                    else:
                        sorted_batch = self._place_symbol(
                            records, prev_position, max_lcp
                        )
                    sources = sorted_batch.at(
                        self._inducing(sorted_batch.position, descending)
                    )
                    target_bands = self._band_of(sources.position - 1, descending)
                    induced = np.column_stack(
                        [
                            target_bands * 2,
                            sources.position - 1,
                            sources.neighbour - 1,
                            sources.common + 1,
                        ]
                    )
                    queue.push(
                        induced.compress(target_bands != band, axis=0)
                        if is_shared
                        else induced
                    )
                    prev_position = sorted_batch.position[-1]
                    yield sorted_batch

    def _place_symbol(
        self, records: np.ndarray, prev_position: int, max_lcp: int
    ) -> Suffixes:
        # Suffixes that start with the same symbol are dequeued in their final order.
        propagated = Suffixes(*np.ascontiguousarray(records.T[1:]))
        neighbour = np.append(prev_position, propagated.position[:-1])
        lcp, _ = self._confirmed(propagated, neighbour, max_lcp)
        return Suffixes(propagated.position, neighbour, lcp)

    def _place_band(
        self, records: np.ndarray, prev_position: int, descending: bool, max_lcp: int
    ) -> Suffixes:
        # The band fits in memory, so expand all induction chains within it at once, storing each
        # suffix directly after the suffix that induces it.
        priority, *columns = records.T
        heads = Suffixes(*columns)
        chain_lengths = np.ones(len(records), np.int64)
        active_chains = np.arange(len(records))
        tails = heads.position
        while len(active_chains):
            extendable = self._inducing(tails, descending)
            extendable = extendable[
                self._band_of(tails[extendable] - 1, descending) == priority[0] // 2
            ]
            active_chains = active_chains[extendable]
            tails = tails[extendable] - 1
            chain_lengths[active_chains] += 1
        position = -ranges(-heads.position, chain_lengths)
        chain_starts = lengths_to_offsets(chain_lengths)[:-1]

        # Order within a symbol: suffixes induced from earlier bands, from this band, then seeds.
        is_seed = priority % 2
        tiebreaker = np.full(len(position), len(records) - is_seed.sum())
        tiebreaker[chain_starts] = np.arange(len(records)) + is_seed
        symbol = self.text[position].astype(np.int64) * (-1 if descending else 1)
        order = _chain_order((symbol - symbol.min()) * (len(records) + 1) + tiebreaker)

        neighbour = np.empty_like(position)
        neighbour[order] = np.append(prev_position, position[order[:-1]])
        propagated = Suffixes(
            position, np.roll(neighbour, 1) - 1, np.zeros_like(position)
        )
        propagated.neighbour[chain_starts], propagated.common[chain_starts] = (
            heads.neighbour,
            heads.common,
        )
        lcp, inherits_lcp = self._confirmed(propagated, neighbour, max_lcp)
        if max_lcp:
            inherits_lcp[chain_starts] = False
            index = np.arange(len(position))
            source = np.maximum.accumulate(np.where(inherits_lcp, 0, index))
            lcp = np.minimum(lcp[source] + index - source, max_lcp)
        return Suffixes(position, neighbour, lcp).at(order)

    def _confirmed(
        self, propagated: Suffixes, neighbour: np.ndarray, max_lcp: int
    ) -> tuple[np.ndarray, np.ndarray | None]:
        # Return the LCPs with the actual neighbours and a mask of the valid propagated LCPs.
        lcp = np.minimum(propagated.common, max_lcp)
        if not max_lcp:
            return lcp, None
        is_valid = propagated.neighbour == neighbour
        is_valid &= self.text[propagated.position] == self.text[neighbour]
        invalid = np.flatnonzero(~is_valid)
        lcp[invalid] = self._extended(
            propagated.position[invalid], neighbour[invalid], 0, max_lcp
        )
        return lcp, is_valid

    def _extended(
        self,
        a: np.ndarray,
        b: np.ndarray,
        known_lcp: np.ndarray | int,
        max_lcp: np.ndarray | int,
    ) -> np.ndarray:
        max_lcp = np.where(b < 0, 0, max_lcp)
        lcp = np.minimum(known_lcp, max_lcp)
        active, width = np.flatnonzero(lcp < max_lcp), 4
        while len(active):
            offsets = np.arange(width)[:, None] + lcp[active]
            matches = self.text.take(a[active] + offsets, mode="clip")
            matches = matches == self.text.take(b[active] + offsets, mode="clip")
            for step in range(1, width):
                matches[step] &= matches[step - 1]
            lcp[active] += matches.sum(axis=0, dtype=np.uint8)
            active = active.compress(matches[-1] & (lcp[active] < max_lcp[active]))
            width = min(width + 4, 32)
        return np.minimum(lcp, max_lcp)


def _chain_order(keys: np.ndarray) -> np.ndarray:
    # Prefix doubling: sort by key and break ties by the ranks of the preceding items, doubling
    # the lookback each round.
    bits = len(keys).bit_length()
    index = np.arange(len(keys))
    lookback = 1
    while True:
        packed = np.sort(keys << bits | index)
        order = packed & (1 << bits) - 1
        is_new_key = changes(packed >> bits)
        if is_new_key.all():
            return order
        rank = np.empty_like(order)
        rank[order] = np.cumsum(is_new_key)
        keys = rank << bits | np.roll(rank, lookback)
        lookback = lookback * 2
