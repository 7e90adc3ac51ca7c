import random

import pytest

from adledger.llm.line_dedup import compute_fingerprints, remove_repeated_lines
from tests.llm.samples import documents, make_edge_case_documents, generate_text
from tests.support import sort_rows, collect_sorted


def reference_line_dedup(rows, min_run):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed = text.split("\n") if text else [], set()
        non_blank_lines = [
            (n, stripped)
            for n, line in enumerate(lines)
            if (stripped := line.strip(" \t\r"))
        ]
        for start in range(len(non_blank_lines) - min_run + 1):
            line_numbers, run = zip(*non_blank_lines[start : start + min_run])
            if run in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(run)
        cleaned_text = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        results[doc_id, text] = (doc_id, cleaned_text, len(lines), len(removed))
    return sort_rows(results[row] for row in rows)


@pytest.mark.parametrize(("min_run", "gram"), [(3, 2), (5, 2), (1, 1)])
def test_line_dedup_matches_brute_force(spark, min_run, gram):
    rng = random.Random(min_run)
    sample_lines = ["a", "b", "c", " a\r", "d", "", "é"]
    rows = [
        (n, "\n".join(rng.choices(sample_lines, k=rng.randrange(25))))
        for n in range(60)
    ]
    rows += [*make_edge_case_documents(), rows[0], (None, rows[1][1])]
    rows.append((100, "\n".join(f"line {n % 15_000}" for n in range(20_000))))
    cleaned_df = remove_repeated_lines(documents(spark, rows), min_run, gram)
    columns = ("doc_id", "text", "n_lines", "n_removed")
    assert collect_sorted(cleaned_df, *columns) == reference_line_dedup(rows, min_run)


def test_removes_entire_duplicate_run_and_keeps_short_runs(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny"), (3, "a\nb\nz")]
    cleaned_df = remove_repeated_lines(documents(spark, rows))
    assert collect_sorted(cleaned_df, "doc_id", "text", "original") == [
        (1, "a\nb\nc\nd", "extra"),
        (2, "x\ny", "extra"),
        (3, "a\nb\nz", "extra"),
    ]


def test_removes_long_duplicates_of_one_or_two_lines(spark):
    line = generate_text(1, 60)
    pair = f"{'p' * 20}\n\n{'q' * 20}"
    cases = [
        (line, line),
        (line, ""),
        (f"x\n {line}\r\ny", "x\ny"),
        (f"{line}\ny\nz", "z"),
        (pair, pair),
        (f"w\n{pair}", "w"),
        ("p" * 20, "p" * 20),
        (f"{'r' * 39}\n{'s' * 40}", f"{'r' * 39}\n{'s' * 40}"),
        (f"{'s' * 40}\n{'r' * 39}", "r" * 39),
        (
            f"{generate_text(2, 9)}\nv\n{generate_text(2, 9)}",
            f"{generate_text(2, 9)}\nv",
        ),
    ]
    texts, expected = zip(*cases)
    cleaned_df = remove_repeated_lines(documents(spark, list(enumerate(texts))))
    assert collect_sorted(cleaned_df, "doc_id", "text") == list(enumerate(expected))


def test_removes_boilerplate_lines_and_keeps_incidental_duplicates(spark):
    rows_with_footer = [(n, f"{generate_text(n, 9)}\nShare this") for n in range(10)]
    unchanged_rows = [(n, f"{generate_text(n, 9)}\nYes.") for n in range(10, 19)]
    unchanged_rows += [(n, f"{generate_text(n, 9)}\n}}") for n in range(20, 32)]
    unchanged_rows += [(n, "One text") for n in range(40, 52)]
    cleaned_df = remove_repeated_lines(
        documents(spark, rows_with_footer + unchanged_rows)
    )
    expected = [
        rows_with_footer[0],
        *((n, generate_text(n, 9)) for n in range(1, 10)),
        *unchanged_rows,
    ]
    assert collect_sorted(cleaned_df, "doc_id", "text") == expected


def test_winnowing_reduces_fingerprint_count(spark):
    docs_df = documents(spark, [(1, "\n".join(map(str, range(2000))))])
    assert (
        2000 / 9 - 2
        <= compute_fingerprints(docs_df, min_run=10, gram=2).count()
        <= 2000 / 4
    )


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
