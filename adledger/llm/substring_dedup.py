"""Exact substring deduplication: remove long repeated byte strings using suffix sorting.

Two windows are equal if and only if their suffixes are adjacent in sorted order, or connected by
adjacent suffixes, with a longest common prefix (LCP) of at least the window length. The corpus is
sharded so that equal windows are always co-located:

1. Each window gets an anchor that equal windows share. Windows with a unique anchor are pruned.
2. All windows of an anchor are assigned to one owner, which is the same for all anchors along a
   repeated passage. Adjacent windows are therefore shuffled together as a single excerpt.
3. Identical excerpts are deduplicated and counted before the shuffle, which limits skew from
   frequent passages.
4. Each shard's suffixes are sorted in bounded memory by external induced sorting.

A window may also be limited to a number of words. Equal full-length windows start with equal
shorter ones, so they are still co-located and a single sort finds both kinds of repeats.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adledger.functions.sql import let
from adledger.llm.anchors import TextWindow, compute_anchor_runs
from adledger.llm.arrays import (
    unpack_binary_array,
    changes,
    build_list_array,
    lengths_to_offsets,
    ranges,
    rebatch,
)
from adledger.llm.corpus import (
    DOCUMENT_KEY_EXPR,
    restore_original_columns,
    join_document_results,
)
from adledger.llm.induced_sort import Suffixes, sorted_suffixes
from adledger.llm.short_passages import find_repeated_short_passages
from adledger.llm.spill import Workspace, scratch_file
from adledger.operators.relational import (
    broadcast_if_small,
    with_columns,
    lookup_join,
    aggregate_by,
    semi_join,
)
from adledger.session import materialize, materialize_with_metrics

SHARD_BYTES = 2 * 1024 * 1024

# Long texts are split into overlapping segments with this stride.
_SEGMENT_BYTES = 8192

# Shard encoding: 0 terminates the text, 1 terminates an excerpt, and byte values start at 2.
_SEPARATOR, _FIRST_BYTE = 1, 2


def remove_repeated_spans(
    docs: DataFrame,
    window_bytes: int = 400,
    shard_bytes: int = SHARD_BYTES,
    workspace: Workspace = Workspace(),
    min_words: int | None = None,
    report_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a repeated substring of ``window_bytes`` bytes.

    With ``min_words``, repeated substrings spanning that many words are also removed, regardless
    of byte length. ``report_words`` removes nothing extra but adds ``passages``: the maximal spans
    covered by repeated substrings that have ``window_bytes`` bytes or span that many words.

    All occurrences are removed, including overlapping ones within a document. Matches never cross
    document boundaries. Returns every row of ``docs`` with these columns added or replaced:
    ``n_bytes`` (UTF-8 input size), ``spans`` (``start`` and ``stop`` of each maximal removed span),
    ``kept`` (remaining bytes) and ``text`` (remaining text, without partially removed characters).

    Null, empty and short texts are unchanged and have no spans. Ids may be null or duplicated.
    A duplicate row counts as another occurrence of its text, so all its copies are emptied.
    """
    if min_words is not None and report_words is not None:
        raise ValueError("Short passages are either removed or reported")
    spans = find_repeated_spans(
        docs, window_bytes, shard_bytes, workspace, report_words
    )
    if min_words is not None:
        spans = _merge_overlapping_spans(
            spans, find_repeated_short_passages(docs, min_words, window_bytes)
        )
    report_columns = (
        {} if report_words is None else {"passages": "coalesce(passages, array())"}
    )
    docs_with_spans = join_document_results(docs, spans)
    remaining_expr = let(
        """zip_with(concat(array(0), spans.stop), concat(spans.start, array(length(bytes))),
            (start, stop) -> string(substring(bytes, start + 1, stop - start)))""",
        bytes="binary(original.text)",
    )
    valid_utf8_expr = r"transform(remaining, part -> btrim(make_valid_utf8(part), '�'))"
    return restore_original_columns(
        with_columns(docs_with_spans, remaining=remaining_expr),
        text=f"IF(size(spans) > 0, array_join({valid_utf8_expr}, ''), original.text)",
        n_bytes="coalesce(octet_length(original.text), 0L)",
        spans="coalesce(spans, array())",
        kept="binary(coalesce(array_join(remaining, ''), original.text, ''))",
        **report_columns,
    )


def find_repeated_spans(
    docs: DataFrame,
    window_bytes: int,
    shard_bytes: int,
    workspace: Workspace,
    window_words: int | None = None,
) -> DataFrame:
    """Return ``document`` and its maximal repeated ``spans`` for each document with a repeat.

    With ``window_words``, ``passages`` also covers shorter repeats that span that many words.
    """
    window = TextWindow(window_bytes, window_words)
    excerpts = materialize(_extract_excerpts(docs.select("doc_id", "text"), window))
    distinct_excerpts, metrics = materialize_with_metrics(
        aggregate_by(
            excerpts, ["owner", "digest", "bytes", "windows"], copies="count(*)"
        ),
        bytes="coalesce(sum(length(bytes)), 1)",
    )
    # Duplicate excerpts are known to be fully repeated. They are sorted only so others can match.
    unresolved_owners = broadcast_if_small(
        distinct_excerpts.filter("copies = 1").select("owner").distinct()
    )
    num_shards = math.ceil(metrics["bytes"] / shard_bytes)
    sharded = with_columns(
        semi_join(distinct_excerpts, unresolved_owners, ["owner"]),
        shard=f"pmod(owner, {num_shards})",
    )

    def find_shard_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _find_repeated_windows(batches, window, workspace)

    window_repeats = sharded.groupBy("shard").applyInArrow(
        find_shard_repeats,
        "digest binary, repeats array<struct<first: int, last: int, full: boolean>>",
    )
    excerpt_repeats = distinct_excerpts.filter("copies > 1").selectExpr(
        "digest",
        f"""array(named_struct('first', 0, 'last', length(bytes) - 1,
            'full', length(bytes) >= {window_bytes})) AS repeats""",
    )
    occurrences = excerpts.select("document", "start", "digest")
    repeated_spans = (
        lookup_join(
            occurrences, window_repeats.unionByName(excerpt_repeats), ["digest"]
        )
        .selectExpr("document", "start", "inline(repeats)")
        .selectExpr(
            "*",
            "named_struct('start', start + first, 'stop', start + last + 1) AS span",
        )
    )
    span_exprs = {"spans": "IF(full, span, NULL)"} | (
        {} if window_words is None else {"passages": "span"}
    )
    return _merged(repeated_spans, "later.start <= earlier.stop", **span_exprs)


def _extract_excerpts(docs: DataFrame, window: TextWindow) -> DataFrame:
    overlap = window.size - 1
    segments_expr = let(
        f"""transform(sequence(0, length(bytes) - {window.shortest}, {_SEGMENT_BYTES}),
            offset -> named_struct(
                'offset', offset, 'bytes', substring(bytes, offset + 1, {_SEGMENT_BYTES + overlap})))""",
        bytes="binary(text)",
    )
    segments = (
        docs.filter(f"octet_length(text) >= {window.shortest}")
        .selectExpr(f"{DOCUMENT_KEY_EXPR} AS document", "text")
        .selectExpr("document", f"inline({segments_expr})")
    )
    runs = materialize(
        compute_anchor_runs(segments, window, _SEGMENT_BYTES)
    ).selectExpr(
        "document",
        "offset",
        "inline(arrays_zip(anchors, starts, stops, twice)) AS (anchor, start, stop, twice)",
    )
    # Hash collisions are harmless: colliding owners just share a shard.
    owner_expr = f"int(pmod(min(xxhash64(document, offset)), {2**31}))"
    owners = aggregate_by(
        runs, ["anchor"], owner=owner_expr, places="sum(IF(twice, 2, 1))"
    )
    candidate_spans = (
        lookup_join(runs, owners.filter("places > 1").drop("places"), ["anchor"])
        .filter("owner IS NOT NULL")
        .selectExpr(
            "document",
            "struct(offset + start AS start, offset + stop AS stop, owner) AS span",
        )
    )
    is_adjacent = "later.start = earlier.stop AND later.owner = earlier.owner"
    merged_spans = _merged(
        candidate_spans,
        f"{is_adjacent} AND later.start % {_SEGMENT_BYTES} > 0",
        spans="span",
    )
    # Parallel integer arrays take 12 bytes per excerpt, versus 40 for an array of structs.
    excerpt_ranges = merged_spans.selectExpr(
        "document",
        "spans.start AS starts",
        "transform(spans, span -> span.stop - span.start) AS counts",
        "spans.owner AS owners",
    )
    excerpts_expr = let(
        f"""transform(starts, (start, n) -> named_struct(
            'start', start,
            'owner', owners[n],
            'windows', counts[n],
            'bytes', substring(bytes, start + 1, counts[n] + {overlap})))""",
        bytes="binary(original.text)",
    )
    return (
        join_document_results(docs, excerpt_ranges)
        .filter("starts IS NOT NULL")
        .selectExpr("document", f"inline({excerpts_expr})")
        .selectExpr(
            "*", "unhex(sha2(concat(binary(windows || ' '), bytes), 256)) AS digest"
        )
    )


def _merged(rows: DataFrame, merge_condition: str, /, **span_exprs: str) -> DataFrame:
    # Sort each document's spans and merge consecutive ones (``earlier``, ``later``) that satisfy
    # ``merge_condition``. Each output column collects the spans produced by its SQL expression.
    fields = rows.schema["span"].dataType.names
    struct_args = ", ".join(
        f"'{f}', {'last' if f == 'stop' else 'first'}.{f}" for f in fields
    )

    def build_merge_expr(spans: str) -> str:
        return let(
            f"""zip_with(
                filter({spans}, (span, n) -> breaks[n]),
                filter({spans}, (span, n) -> breaks[n + 1]),
                (first, last) -> named_struct({struct_args}))""",
            breaks=f"""zip_with(concat(array(NULL), {spans}), {spans},
                (earlier, later) -> ({merge_condition}) IS NOT TRUE)""",
        )

    aggregations = {
        name: f"sort_array(collect_set({sql}))" for name, sql in span_exprs.items()
    }
    sorted_spans = aggregate_by(rows, ["document"], **aggregations)
    return sorted_spans.selectExpr(
        "document", *(f"{build_merge_expr(name)} AS {name}" for name in span_exprs)
    )


def _merge_overlapping_spans(spans: DataFrame, passages: DataFrame) -> DataFrame:
    # Spans may be nested here. Sorting starts and stops independently still finds every gap.
    sorted_bounds = aggregate_by(
        spans.selectExpr("document", "inline(spans)").unionByName(passages),
        ["document"],
        starts="sort_array(collect_list(start))",
        stops="sort_array(collect_list(stop))",
    )
    return sorted_bounds.selectExpr(
        "document",
        """zip_with(
            filter(starts, (start, n) -> (start <= get(stops, n - 1)) IS NOT TRUE),
            filter(stops, (stop, n) -> (get(starts, n + 1) <= stop) IS NOT TRUE),
            (start, stop) -> named_struct('start', start, 'stop', stop)) AS spans""",
    )


def _find_repeated_windows(
    batches: Iterable[pa.RecordBatch], window: TextWindow, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "digest": pa.binary(),
            "bytes": pa.binary(),
            "windows": pa.int64(),
            "copies": pa.int64(),
        }
    )
    with scratch_file() as spill_file:
        length = 1
        with pa.ipc.new_stream(spill_file, schema) as writer:
            for rows in rebatch(batches, "bytes"):
                writer.write_batch(rows.select(schema.names).cast(schema))
                length += len(unpack_binary_array(rows["bytes"])[0]) + len(rows)

        def read_spilled_batches() -> (
            Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, slice]]
        ):
            spill_file.seek(0)
            start = 0
            for rows in pa.ipc.open_stream(spill_file):
                data, offsets = unpack_binary_array(rows["bytes"])
                yield rows, data, offsets, slice(
                    start, start := start + len(data) + len(rows)
                )

        text = workspace.zeros(length, np.uint16)
        required_lcp, match_lengths = (
            workspace.zeros(length, np.min_scalar_type(window.size)) for _ in range(2)
        )
        for rows, data, offsets, batch_slice in read_spilled_batches():
            text[batch_slice] = np.insert(
                data + np.uint16(_FIRST_BYTE), offsets[1:], _SEPARATOR
            )
            # Short windows in an excerpt's tail belong to the next excerpt and must not self-match.
            window_starts = ranges(
                offsets[:-1] + np.arange(len(rows)), rows["windows"].to_numpy()
            )
            required_lcp[batch_slice][window_starts] = np.insert(
                window.lengths(data), offsets[1:], 0
            )[window_starts]
        suffix_batches = sorted_suffixes(
            text, _FIRST_BYTE + 256, window.size, workspace
        )
        for suffixes in _filter_suffixes(suffix_batches, required_lcp):
            matches = suffixes.at(
                np.flatnonzero(suffixes.common >= required_lcp[suffixes.position])
            )
            for positions in (matches.position, matches.neighbour):
                match_lengths[positions] = np.maximum(
                    match_lengths[positions], matches.common
                )
        for rows, _, offsets, batch_slice in read_spilled_batches():
            yield _window_runs(
                rows,
                offsets + np.arange(len(offsets)),
                match_lengths[batch_slice],
                window.size,
            )


def _filter_suffixes(
    suffix_batches: Iterable[Suffixes], mask: np.ndarray
) -> Iterator[Suffixes]:
    # Keep the suffixes selected by ``mask``, in order. The LCP of two is the minimum between them.
    previous, carried_lcp = -1, np.zeros(0, np.int64)
    for batch in suffix_batches:
        indices = np.flatnonzero(mask[batch.position])
        lcp = np.append(carried_lcp, batch.common)
        if len(indices):
            positions = batch.position[indices]
            stops = indices + len(carried_lcp) + 1
            min_lcp = np.minimum.reduceat(lcp[: stops[-1]], np.append(0, stops[:-1]))
            yield Suffixes(positions, np.append(previous, positions[:-1]), min_lcp)
            previous, lcp = positions[-1], lcp[stops[-1] :]
        carried_lcp = lcp.min(keepdims=True) if len(lcp) else lcp


def _window_runs(
    rows: pa.RecordBatch,
    starts: np.ndarray,
    match_lengths: np.ndarray,
    window_bytes: int,
) -> pa.RecordBatch:
    positions = np.flatnonzero(match_lengths)
    row_indices = np.searchsorted(starts, positions, side="right") - 1
    # Clip matches to the excerpt, since excerpts with equal endings match past their separators.
    lengths = np.minimum(
        match_lengths[positions], starts[row_indices + 1] - 1 - positions
    )
    is_full = lengths == window_bytes
    is_run_start = changes(positions - np.arange(len(positions))) | changes(is_full)
    offsets = (positions - starts[row_indices]).astype(np.int32)
    last_offsets = (offsets + lengths - 1).astype(np.int32)[np.roll(is_run_start, -1)]
    repeats = pa.StructArray.from_arrays(
        [offsets[is_run_start], last_offsets, is_full[is_run_start]],
        ["first", "last", "full"],
    )
    run_counts = np.bincount(row_indices[is_run_start], minlength=len(rows))
    columns = {
        "digest": rows["digest"],
        "repeats": build_list_array(repeats, lengths_to_offsets(run_counts)),
    }
    return pa.record_batch(columns).filter(
        (run_counts > 0) & (rows["copies"].to_numpy() == 1)
    )
