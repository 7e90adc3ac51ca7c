"""License detection by Dice similarity between the word bigrams of passages and templates.

The scan is a single projection of built-in functions with no shuffle, and the templates are
inlined as literals in the query plan. A Dice coefficient of ``t`` requires set sizes within a
factor ``t / (2 - t)`` of each other, and an overlap of at least that fraction of either set. The
size filter prunes templates per passage. The overlap filter prunes them per document, so most
documents are never split into passages. It also prunes each template's sliding windows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from adledger.functions.sql import pushdown_barrier, let, literal, literal_list, is_in
from adledger.llm.corpus import select_texts
from adledger.llm.license_templates import TEMPLATES

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_WORD_AND_SEPARATOR_PATTERN = rf"{_WORD_PATTERN}[^\p{{L}}\p{{N}}]*"
_SENTENCE_END_PATTERN = r"[.!?]\s"

# Patterns that split text into paragraphs, lines, and sentences within and across lines.
_PASSAGE_DELIMITERS = (
    r"\n[^\p{L}\p{N}\n]*+\n",
    r"\n",
    rf"{_SENTENCE_END_PATTERN}|\n",
    _SENTENCE_END_PATTERN,
)

# Prevents floating-point error from pruning a template that is exactly on a bound.
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect the licenses in each row of ``docs`` using ``(license, text)`` templates.

    Candidate passages are the full text and each paragraph, line and sentence. They also include
    each run of lines in which at least half of every line's bigrams occur in the templates, such
    as a multi-paragraph license header in source code. Matching ignores case, punctuation and the
    "licence"/"license" spelling. A passage matches its most similar template if the Dice
    coefficient is at least ``threshold``, with ties broken by license name. A license is dropped if
    its best passage is contained in a higher-scoring match.

    Additional licenses, such as a notice embedded in a longer sentence, are found with a sliding
    window of the template's word count. The matched passage runs from the first shared bigram to
    the last, and may span no more sentences than the template. Only the best of overlapping
    matches is kept.

    Returns ``doc_id``, ``matches`` (the best ``license``, ``dice`` and ``passage`` per license, by
    descending score), and the top match's ``license`` and ``dice``. If nothing matches, as with
    null or empty text, ``matches`` is empty and those two columns are null. Null and duplicate ids
    pass through, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    template_rows = _template_bigrams(docs.sparkSession, templates)
    min_ratio = f"{threshold / (2 - threshold) - _EPSILON}D"
    template_structs = ", ".join(
        f"""named_struct('license', {literal(name)}, 'bigrams', array({literal_list(bigrams)}),
            'width', {width}, 'stops', {n_sentence_ends})"""
        for name, bigrams, width, n_sentence_ends in template_rows
    )
    vocabulary = sorted(
        {bigram for template in template_rows for bigram in template.bigrams}
    )
    in_vocab = f"pair -> {is_in('pair', vocabulary)}"
    matches_expr = let(
        f"IF(size(possible) > 0, {_license_matches(threshold, min_ratio, in_vocab)}, array())",
        known=f"array_distinct(filter({_bigrams('text')}, {in_vocab}))",
        possible=f"""filter(array({template_structs}), template ->
            size(known) >= {min_ratio} * size(template.bigrams) AND
            size(array_intersect(template.bigrams, known)) >= {min_ratio} * size(template.bigrams))""",
    )
    scanned = select_texts(docs).selectExpr(
        "doc_id", f"{pushdown_barrier(matches_expr)} AS matches"
    )
    return scanned.selectExpr(
        "doc_id",
        "get(matches, 0).license AS license",
        "get(matches, 0).dice AS dice",
        "matches",
    )


def _bigrams(text_expr: str) -> str:
    return let(
        """IF(size(words) < 2, array(),
            transform(sequence(1, size(words) - 1), n -> concat(words[n - 1], ' ', words[n])))""",
        words=f"""regexp_extract_all(
            replace(lower({text_expr}), 'licenc', 'licens'), {literal(_WORD_PATTERN)}, 0)""",
    )


def _template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[Row]:
    if not templates:
        raise ValueError("There must be at least one template")
    values_sql = ", ".join(f"({literal_list(template)})" for template in templates)
    templates_df = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS templates(license, wording)"
    )
    template_rows = templates_df.selectExpr(
        "license",
        f"array_distinct({_bigrams('wording')}) AS bigrams",
        f"size({_bigrams('wording')}) AS width",
        f"regexp_count(wording, {literal(_SENTENCE_END_PATTERN)}) AS stops",
    ).collect()
    if not all(template.bigrams for template in template_rows):
        raise ValueError("Every template needs at least two words")
    return template_rows


def _candidate_line_runs(in_vocab: str) -> str:
    # ``gaps`` delimits the runs: indices of mostly out-of-vocabulary lines, plus both text ends.
    is_gap = let(
        f"2 * size(filter(pairs, {in_vocab})) < size(pairs)", pairs=_bigrams("line")
    )
    return let(
        r"""transform(sequence(1, size(gaps) - 1),
            n -> array_join(slice(lines, gaps[n - 1] + 2, gaps[n] - gaps[n - 1] - 1), '\n'))""",
        lines=r"split(text, '\n')",
        marked=f"array_compact(transform(lines, (line, number) -> IF({is_gap}, number, NULL)))",
        gaps="concat(array(-1), marked, array(size(lines)))",
    )


def _template_windows(threshold: float, min_ratio: str) -> str:
    # Start indices of windows that have their first shared bigram at ``at`` and enough overlap.
    starts_expr = let(
        "IF(low <= high, sequence(low, high), array())",
        low="greatest(0, get(shared, n - 1) + 1, shared[n + needed - 1] - width + 1)",
        high="least(at, size(pairs) - width)",
    )
    match_expr = let(
        f"""IF(regexp_count(passage, {literal(_SENTENCE_END_PATTERN)}) <= template.stops, named_struct(
            'first', head, 'last', tail,
            'hit', named_struct('negated', -dice, 'license', template.license, 'passage', passage)),
            NULL)""",
        inside="""filter(sequence(start, start + width - 1),
            at -> array_contains(template.bigrams, pairs[at]))""",
        head="array_min(inside)",
        tail="array_max(inside)",
        passage=f"""concat(array_join(slice(pieces, head + 1, tail - head + 1), ''),
            regexp_extract(pieces[tail + 1], {literal(_WORD_PATTERN)}, 0))""",
    )
    scored_expr = let(
        f"IF(dice >= {threshold}D, {match_expr}, NULL)",
        own="array_distinct(slice(pairs, start + 1, width))",
        dice="""2 * size(array_intersect(template.bigrams, own))
            / (size(template.bigrams) + size(own))""",
    )
    return let(
        f"filter(transform(starts, start -> {scored_expr}), found -> found IS NOT NULL)",
        shared="filter(spots, at -> array_contains(template.bigrams, pairs[at]))",
        needed=f"greatest(int(ceil({min_ratio} * size(template.bigrams))), 1)",
        width="least(template.width, size(pairs))",
        starts=f"""flatten(transform(shared,
            (at, n) -> IF(n + needed <= size(shared), {starts_expr}, array())))""",
    )


def _window_matches(threshold: float, min_ratio: str, in_vocab: str) -> str:
    # Scan left to right. A window overlapping the last match replaces it only if it ranks higher.
    return let(
        """sort_array(aggregate(windows, slice(windows, 1, 0), (kept, found) -> CASE
            WHEN size(kept) = 0 OR found.first > kept[0].last THEN concat(array(found), kept)
            WHEN found.hit < kept[0].hit THEN concat(array(found), slice(kept, 2, size(kept)))
            ELSE kept END).hit)""",
        pieces=f"regexp_extract_all(text, {literal(_WORD_AND_SEPARATOR_PATTERN)}, 0)",
        # Lowercasing a dotted I (U+0130) would split its word, misaligning pairs and pieces.
        pairs=_bigrams("replace(text, 'İ', 'I')"),
        spots=f"""filter(
            transform(transform(pairs, {in_vocab}), (familiar, at) -> IF(familiar, at, -1)),
            at -> at >= 0)""",
        windows=f"""sort_array(flatten(
            transform(possible, template -> {_template_windows(threshold, min_ratio)})))""",
    )


def _license_matches(threshold: float, min_ratio: str, in_vocab: str) -> str:
    # Negate scores so an ascending sort puts the best first and breaks ties by license name.
    best_match_expr = let(
        """array_min(transform(sized, template -> named_struct(
            'negated', -2 * size(array_intersect(template.bigrams, own))
                / (size(template.bigrams) + size(own)),
            'license', template.license,
            'passage', passage)))""",
        own=f"array_distinct({_bigrams('passage')})",
        sized=f"""filter(possible, template ->
            size(own) >= {min_ratio} * size(template.bigrams) AND
            size(template.bigrams) >= {min_ratio} * size(own))""",
    )
    splits = ", ".join(
        f"split(text, {literal(pattern)})" for pattern in _PASSAGE_DELIMITERS
    )
    return let(
        """transform(sort_array(concat(separate, further)), best -> named_struct(
            'license', best.license, 'dice', -best.negated, 'passage', best.passage))""",
        passages=f"array_distinct(concat(array(text), {splits}, {_candidate_line_runs(in_vocab)}))",
        hits=f"""sort_array(filter(
            transform(passages, passage -> {best_match_expr}), hit -> -hit.negated >= {threshold}D))""",
        bests="""transform(array_distinct(hits.license),
            name -> filter(hits, hit -> hit.license = name)[0])""",
        separate="""filter(bests, best -> NOT exists(bests,
            other -> other.negated < best.negated AND contains(other.passage, best.passage)))""",
        embedded=f"""filter({_window_matches(threshold, min_ratio, in_vocab)}, hit -> NOT exists(hits,
            other -> other.negated < hit.negated AND contains(other.passage, hit.passage)))""",
        further="""transform(array_except(embedded.license, separate.license),
            name -> filter(embedded, hit -> hit.license = name)[0])""",
    )
