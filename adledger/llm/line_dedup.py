"""Corpus-wide deduplication of runs of lines using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash in each window of line
n-grams. Identical runs have identical minima, so every duplicate run is guaranteed to share a
fingerprint with its first occurrence. Only shared fingerprints are extended to adjacent lines.

Duplicates shorter than a window, such as a one-line footer, are found by exact matching on all
line hashes. Length and document frequency thresholds filter out coincidental matches.

Each occurrence is compared with the earliest one, never pairwise. However frequent a line is, this
needs only an aggregation with a map-side combine and a join that splits skewed keys.
"""

from pyspark.sql import DataFrame

from adledger.functions.sql import let
from adledger.llm.corpus import (
    DOCUMENT_KEY_EXPR,
    restore_original_columns,
    join_document_results,
)
from adledger.operators.relational import (
    lookup_join,
    aggregate_by,
    union_all,
    semi_join,
)
from adledger.session import materialize

_TRIMMED_LINES_EXPR = r"transform(split(text, '\n'), line -> btrim(line, ' \t\r'))"


def remove_repeated_lines(
    docs: DataFrame,
    min_run: int = 3,
    gram: int = 2,
    min_bytes: int = 40,
    min_doc_freq: int = 10,
) -> DataFrame:
    """Remove duplicate lines and runs of lines, keeping the first occurrence.

    A duplicate is removed if it has at least ``min_run`` lines or ``min_bytes`` bytes in total.
    A shorter line is removed if it occurs in at least ``min_doc_freq`` distinct texts and has two
    or more letters, which preserves braces, numbers and list markers.

    Occurrences are ordered by ``doc_id`` (nulls last), then by line number, and may be in the same
    document. Lines are trimmed before comparison. Blank lines are ignored when matching, but are
    removed with an enclosing run. ``gram`` is the number of lines per fingerprint and affects only
    performance.

    Returns every row of ``docs`` with ``text`` deduplicated and ``n_lines`` and ``n_removed``
    added or replaced. Null and empty texts are unchanged and have zero lines. Distinct texts with
    the same id are ordered by hash. Rows with the same id and text count as one document.
    """
    if not 1 <= gram <= min_run:
        raise ValueError("A gram needs at least one line, and no more than a run")
    fingerprints = materialize(compute_fingerprints(docs, min_run, gram))
    shared = aggregate_by(fingerprints, ["fingerprint"], places="count(*)").filter(
        "places > 1"
    )
    line_hashes = materialize(_hash_lines(docs))
    runs = union_all(
        [
            _extended(semi_join(fingerprints, shared, ["fingerprint"]), min_run),
            *(
                _find_long_runs(line_hashes, length, min_bytes)
                for length in range(1, min_run)
            ),
            _find_frequent_lines(line_hashes, min_bytes, min_doc_freq),
        ]
    )
    stats = aggregate_by(
        runs, ["run"], earliest="min(struct(document, first))", places="count(*)"
    )
    earliest = stats.filter("places > 1").drop("places")
    duplicates = lookup_join(runs, earliest, ["run"]).filter(
        "struct(document, first) != earliest"
    )
    removals = aggregate_by(
        duplicates,
        ["document"],
        removed="array_distinct(flatten(collect_list(sequence(first, last))))",
    )
    cleaned_text_expr = let(
        r"array_join(transform(kept, n -> lines[n]), '\n')",
        lines=r"split(original.text, '\n')",
        kept="array_except(sequence(0, size(lines) - 1), removed)",
    )
    return restore_original_columns(
        join_document_results(docs, removals),
        text=f"IF(removed IS NULL, original.text, {cleaned_text_expr})",
        n_lines=r"IF(original.text != '', size(split(original.text, '\n')), 0L)",
        n_removed="IF(removed IS NULL, 0L, size(removed))",
    )


def compute_fingerprints(docs: DataFrame, min_run: int, gram: int) -> DataFrame:
    """Return the ``fingerprint`` and ``context`` of each n-gram that has a window's minimum hash.

    The context lists the ``number`` and ``hash`` of every line in a run containing the n-gram.
    """
    window = min_run - gram + 1
    gram_lines = ", ".join(f"lines[at + {i}].hash" for i in range(gram))
    window_grams = ", ".join(f"grams[start + {i}]" for i in range(window))
    context = f"sequence(greatest(at - {window - 1}, 0), least(at + {min_run}, size(lines)) - 1)"
    winnow_expr = let(
        f"""transform(array_distinct(minima), at -> named_struct(
            'fingerprint', grams[at].hash, 'context', transform({context}, n -> lines[n])))""",
        grams=f"""transform(sequence(0, size(lines) - {gram}),
            at -> named_struct('hash', xxhash64({gram_lines}), 'at', at))""",
        minima=f"""transform(sequence(0, size(lines) - {min_run}),
            start -> array_min(array({window_grams})).at)""",
    )
    fingerprints_expr = let(
        f"IF(size(lines) >= {min_run}, {winnow_expr}, NULL)",
        lines=f"""filter(
            transform({_TRIMMED_LINES_EXPR}, (line, n) ->
                named_struct('number', n, 'hash', xxhash64(line))),
            line -> line.hash != xxhash64(''))""",
    )
    keyed_docs = docs.selectExpr(f"{DOCUMENT_KEY_EXPR} AS document", "text")
    return keyed_docs.selectExpr("document", f"inline({fingerprints_expr})")


def _hash_lines(docs: DataFrame) -> DataFrame:
    lines_expr = rf"""filter(
        transform({_TRIMMED_LINES_EXPR}, (line, n) -> named_struct(
            'number', n,
            'hash', xxhash64(line),
            'bytes', octet_length(line),
            'worded', line RLIKE '\\p{{L}}\\P{{L}}*+\\p{{L}}')),
        line -> line.bytes > 0)"""
    return docs.selectExpr(f"{DOCUMENT_KEY_EXPR} AS document", f"{lines_expr} AS lines")


def _find_long_runs(line_hashes: DataFrame, length: int, min_bytes: int) -> DataFrame:
    hashes = ", ".join(f"lines[start + {i}].hash" for i in range(length))
    run_bytes = " + ".join(f"lines[start + {i}].bytes" for i in range(length))
    starts = f"filter(sequence(0, size(lines) - {length}), start -> {run_bytes} >= {min_bytes})"
    return line_hashes.filter(f"size(lines) >= {length}").selectExpr(
        "document",
        f"""inline(transform({starts}, start -> named_struct(
            'run', array({hashes}),
            'first', lines[start].number,
            'last', lines[start + {length - 1}].number)))""",
    )


def _find_frequent_lines(
    line_hashes: DataFrame, min_bytes: int, min_doc_freq: int
) -> DataFrame:
    short_lines = line_hashes.selectExpr(
        "document",
        f"inline(filter(lines, line -> line.worded AND line.bytes < {min_bytes}))",
    )
    counts = aggregate_by(
        short_lines, ["hash"], holders="count(DISTINCT document.version)"
    )
    return semi_join(
        short_lines, counts.filter(f"holders >= {min_doc_freq}"), ["hash"]
    ).selectExpr("document", "array(hash) AS run", "number AS first", "number AS last")


def _extended(matches: DataFrame, min_run: int) -> DataFrame:
    # Extend each n-gram to every run of ``min_run`` lines that contains it. Longer runs are
    # covered by the union of overlapping ones.
    hashes = ", ".join(f"context[start + {i}].hash" for i in range(min_run))
    return matches.selectExpr(
        "document",
        f"""inline(transform(sequence(0, size(context) - {min_run}), start -> named_struct(
            'run', array({hashes}),
            'first', context[start].number,
            'last', context[start + {min_run - 1}].number)))""",
    )
