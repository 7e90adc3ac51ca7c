from itertools import groupby

import pytest
import regex

from adledger.llm.license_templates import TEMPLATES
from adledger.llm.licenses import scan_licenses
from tests.llm.samples import (
    documents,
    make_near_duplicate,
    make_edge_case_documents,
    generate_text,
)
from tests.support import sort_rows, collect_sorted


def word_bigrams(text):
    words = regex.findall(r"[\p{L}\p{N}]+", text.lower().replace("licenc", "licens"))
    return list(zip(words, words[1:]))


def bigrams(text):
    return set(word_bigrams(text))


def reference_windows(text):
    pairs = word_bigrams(text)
    words = list(regex.finditer(r"[\p{L}\p{N}]+", text))
    candidates = []
    text_bigrams = set(pairs)
    for name, template in TEMPLATES:
        template_bigrams, width = bigrams(template), min(
            len(word_bigrams(template)), len(pairs)
        )
        for start in (
            range(len(pairs) - width + 1) if template_bigrams & text_bigrams else ()
        ):
            window = set(pairs[start : start + width])
            if (
                dice := 2
                * len(window & template_bigrams)
                / (len(window) + len(template_bigrams))
            ) >= 0.8:
                positions = [
                    i
                    for i in range(start, start + width)
                    if pairs[i] in template_bigrams
                ]
                passage = text[
                    words[positions[0]].start() : words[positions[-1] + 1].end()
                ]
                if len(regex.split(r"[.!?]\s", passage)) <= len(
                    regex.split(r"[.!?]\s", template)
                ):
                    candidates.append(
                        (positions[0], positions[-1], (-dice, name, passage))
                    )
    matches, previous_end = [], -1
    for first, last, match in sorted(candidates):
        if first > previous_end:
            matches, previous_end = [*matches, match], last
        elif match < matches[-1]:
            matches[-1], previous_end = match, last
    return sorted(matches)


def reference_matches(text):
    templates = [(name, bigrams(template)) for name, template in TEMPLATES]
    known_bigrams = set().union(*(pairs for _, pairs in templates))

    def is_license_like(line):
        return 2 * sum(pair in known_bigrams for pair in word_bigrams(line)) >= len(
            word_bigrams(line)
        )

    separators = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?]\s|\n", r"[.!?]\s")
    runs = [
        "\n".join(run)
        for license_like, run in groupby(text.split("\n"), is_license_like)
        if license_like
    ]
    best_by_license, matches = {}, []
    for passage in [
        text,
        *runs,
        *(part for sep in separators for part in regex.split(sep, text)),
    ]:
        passage_bigrams = bigrams(passage)
        neg_dice, name = min(
            (-2 * len(passage_bigrams & b) / (len(passage_bigrams) + len(b)), name)
            for name, b in templates
        )
        if -neg_dice >= 0.8:
            matches.append((neg_dice, passage))
            best_by_license[name] = min(
                (neg_dice, passage), best_by_license.get(name, (0, ""))
            )
    ranked = sorted(
        (neg_dice, name)
        for name, (neg_dice, passage) in best_by_license.items()
        if not any(
            other_neg_dice < neg_dice and passage in other_text
            for other_neg_dice, other_text in best_by_license.values()
        )
    )
    for neg_dice, name, passage in reference_windows(text):
        is_subsumed = any(
            other_neg_dice < neg_dice and passage in other_text
            for other_neg_dice, other_text in matches
        )
        if not is_subsumed and all(name != other_name for _, other_name in ranked):
            ranked = sorted([*ranked, (neg_dice, name)])
    return [name for _, name in ranked], [-neg_dice for neg_dice, _ in ranked]


def test_pruned_scan_matches_brute_force(spark):
    texts = []
    for n, (_, template) in enumerate([*TEMPLATES[:-13:7], *TEMPLATES[-13:]]):
        embedded = f"{generate_text(n, 40)}.\n\n{make_near_duplicate(template, n % 3, n)}\n\n{generate_text(n + 1, 9)}"
        texts += [template.upper(), embedded, make_near_duplicate(template, 6, n)]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    result_df = scan_licenses(documents(spark, rows))
    expected = [(doc_id, *reference_matches(text or "")) for doc_id, text in rows]
    assert collect_sorted(
        result_df, "doc_id", "matches.license", "matches.dice"
    ) == sort_rows(expected)


def test_classifies_notices_without_python_udfs_or_shuffles(spark):
    rows = [
        (1, "Some text.\nLicensed under CC BY-NC 4.0."),
        (
            2,
            "Copyright 2020 Someone. All rights reserved. Released under the MIT licence",
        ),
        (
            3,
            "This work is licensed under the GNU General Public License, version 3 only.",
        ),
        (4, "Our rights were reserved under the old license."),
    ]
    result_df = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert collect_sorted(
        result_df, "doc_id", "license", "dice", "matches.license"
    ) == [
        (1, "CC-BY-NC-4.0", 1.0, ["CC-BY-NC-4.0"]),
        (2, "MIT", 1.0, ["MIT", "Proprietary"]),
        (3, "GPL-3.0", 22 / 23, ["GPL-3.0"]),
        (4, None, None, []),
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not regex.search("Exchange|EvalPython|InArrow|InPandas", plan)


def test_detects_multiline_licenses_inside_longer_texts(spark):
    def make_source_file(license_text):
        header = f"Copyright (c) 2020 Someone\n\n{license_text}".replace("\n", "\n * ")
        return f"/* {header}\n */\n" + "\n".join(
            generate_text(n, 8) for n in range(200)
        )

    full_texts = dict(TEMPLATES)
    names = ["BSD-2-Clause", "BSD-3-Clause", "MIT"]
    rows = [(n, make_source_file(full_texts[name])) for n, name in enumerate(names)]
    rows.append(
        (
            3,
            f"{generate_text(1, 20)}. Released under the\nISC License. {generate_text(2, 20)}",
        )
    )
    actual = collect_sorted(
        scan_licenses(documents(spark, rows)), "doc_id", "matches.license", "dice"
    )
    assert actual == [(n, [name], 1.0) for n, name in enumerate([*names, "ISC"])]


def test_detects_notices_inside_longer_sentences(spark):
    gpl = "distributed under the GNU General Public License, version 3"
    mit = "licensed under the MIT License"
    isc = "released under the ISC licence"
    mit_variant = "released under the MIT License"
    cases = [
        (f"This project is {mit}.", ["MIT"], [mit]),
        (f"This code is {mit_variant}.", ["MIT"], [mit_variant]),
        (f"{generate_text(1, 30)} {gpl} {generate_text(2, 30)}", ["GPL-3.0"], [gpl]),
        (
            f"The map of İzmir is {mit} and its viewer is {isc} too",
            ["ISC", "MIT"],
            [isc, mit],
        ),
        ("Members keep all rights. Reserved seats cost more.", [], []),
        ("This project is licensed under the terms that we agreed.", [], []),
    ]
    result_df = scan_licenses(
        documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert (
        collect_sorted(result_df, "doc_id", "matches.license", "matches.passage")
        == expected
    )


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [("MIT", "MIT")])
