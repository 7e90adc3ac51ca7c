"""Toxicity scoring based on fuzzy lexicon matching and the context of each match.

A match inside quotation marks, or just after a reporting word such as "called", is a mention. Any
other match is abusive, and is weighted higher near a second-person word. A logistic regression
converts these features into a probability. The default model works without training; fitting on
labelled documents extends its lexicon and adjusts its weights.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.arrays import (
    unpack_list_array,
    rebatch,
    parent_row_indices,
    combine_chunks,
)
from adledger.llm.blocks import BLOCK_BYTES, materialize_to_storage
from adledger.llm.corpus import TEXT_EXPR, select_texts
from adledger.llm.lexicon import MAX_TERM_LENGTH, Trie, max_edit_distance
from adledger.llm.words import TokenizedTexts, iter_word_batches, split_words
from adledger.operators.relational import aggregate_by
from adledger.session import materialize, limit_arrow_batch_size

# Common English insults that seed every lexicon.
SEED_TERMS = """
    asshole bastard bitch cretin dimwit disgusting dumbass halfwit idiot imbecile jackass jerk loser
    lowlife moron pathetic scum scumbag stupid worthless""".split()

# Words that introduce a mention, and words that address the reader.
REPORTING_WORDS = """
    called calling calls insult phrase quote quoted said says slur term word words wrote""".split()
SECOND_PERSON_WORDS = "you your youre yours yourself u ur".split()

_QUOTES = '"“”„«»'
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}@$]+(?:\*+[\p{{L}}\p{{M}}]+)*|[{_QUOTES}\n]"
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")

_REPORTING_WINDOW = 3
_ADDRESSING_WINDOW = 4
_DENSITY_WINDOW = 25
_SECOND_PERSON_FACTOR = 1.5

# Log-likelihood ratio against the base rate at which a learned term gets half its full weight.
_EVIDENCE_THRESHOLD = 8

# Feature names in order, with their default coefficients (also the prior mean when fitting).
PRIOR = {"bias": -4.0, "abuse": 5.0, "densest": 4.0, "mentions": 0.5, "length": 0.0}


class TermWeights(NamedTuple):
    """A term's weights for exact and misspelt matches."""

    exact: float = 1.0
    misspelt: float = 2 / 3


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an allowlist of words excluded from fuzzy matching, and logistic coefficients."""

    terms: Mapping[str, TermWeights] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, TermWeights())
    )
    innocent: frozenset[str] = frozenset(
        "batch birch botch butch closer ditch hitch laser loner looser loses lover lower maroon "
        "mormon pitch poser witch apathetic aesthetic wordless disguising discussing".split()
    )
    coefficients: tuple[float, ...] = tuple(PRIOR.values())

    def trie(self) -> Trie:
        """Build a trie of the terms in order. A zero misspelling weight disables fuzzy matching."""
        return Trie(
            {
                t: max_edit_distance(t) if w.misspelt else 0
                for t, w in self.terms.items()
            }
        )


def score(docs: DataFrame, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``n_abusive``/``n_mentioned`` match counts per row.

    The score depends only on the text. Null or empty text scores like a short text with no matches.
    Null and duplicate ids pass through, and empty input produces empty output.
    """
    return _extract_features(select_texts(docs), model).select(
        "doc_id", "score", "n_abusive", "n_mentioned"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`score` is below ``threshold``, unchanged.

    Rows are scored in the task that reads them, so there is no shuffle, however many are toxic.
    """

    @F.arrow_udf("double")
    def score_udf(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (
            pa.record_batch({"text": combine_chunks(column)}) for column in columns
        )
        for scored_batch in _featurize_batches(model, batches):
            yield scored_batch["score"]

    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(score_udf(F.expr(TEXT_EXPR)) < threshold)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 5_000,
    max_allowlist_size: int = 100_000,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labels are sampled by hash; the other limits cap the model size.
    Other label values are ignored, and conflicting labels resolve to 1. Returns the default model
    unless both classes are present.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    doc_labels = aggregate_by(valid_labels, ["doc_id"], toxic="max(int(toxic)) = 1")
    doc_labels = materialize(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    # The examples are read three times; materialize them so the corpus is scanned only once.
    examples = materialize_to_storage(
        select_texts(docs).join(F.broadcast(doc_labels), "doc_id").hint("rebalance")
    )
    n_examples, n_toxic = examples.selectExpr("count(*)", "count_if(toxic)").first()
    if not 0 < n_toxic < n_examples:
        return ToxicityModel()

    # Duplicates of one toxic text must not inflate the counts of all its words, so a word's toxic
    # count is its number of distinct preceding words, using one occurrence per document.
    occurrences = examples.mapInArrow(
        _count_word_occurrences, "word string, follows string, clean long"
    )
    word_counts = materialize(
        aggregate_by(
            occurrences, ["word"], toxic="count(DISTINCT follows)", clean="sum(clean)"
        )
    )
    model = _fit_misspelling_weights(
        _learn_lexicon(word_counts, n_toxic / n_examples, max_terms),
        word_counts,
        n_toxic / n_examples,
        max_allowlist_size,
    )
    features_df = _extract_features(examples, model).select("toxic", *PRIOR)
    table = (
        features_df.orderBy(F.xxhash64(*features_df.columns))
        .limit(max_examples)
        .toArrow()
    )
    features = np.column_stack([table[name].to_numpy() for name in PRIOR])
    return replace(
        model,
        coefficients=_fit_logistic_regression(features, table["toxic"].to_numpy()),
    )


def _tokenize(column: pa.Array) -> TokenizedTexts:
    find_tokens = regex.compile(_TOKEN_PATTERN).findall

    def tokenize_text(text: str) -> list[str]:
        text = text.casefold()
        if (stripped := text.strip(" .,")).isalpha():
            return [stripped]
        tokens = find_tokens(text)
        return [
            w if w.isalpha() or w.isdigit() else w.translate(_LEETSPEAK_TABLE)
            for w in tokens
        ]

    return split_words(column, tokenize_text)


def _count_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in rebatch(batches, limit=BLOCK_BYTES):
        tokenized = _tokenize(block["text"])
        vocab_size = len(tokenized.vocabulary)
        clean_counts = np.zeros(vocab_size, np.int64)
        for batch in rebatch(
            [block.select(["toxic"]).append_column("slots", tokenized.slots)], "slots"
        ):
            token_ids, offsets = unpack_list_array(batch["slots"])
            token_ids, row_idx = token_ids.to_numpy(), parent_row_indices(
                np.diff(offsets)
            )
            _, first_idx = np.unique(
                row_idx * vocab_size + token_ids, return_index=True
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_idx[first_idx]]
            clean_counts += np.bincount(
                token_ids[first_idx[~is_toxic]], minlength=vocab_size
            )
            first_idx = first_idx[is_toxic]
            prev_idx = np.maximum(first_idx - 1, offsets[row_idx[first_idx]])
            words, prev_words = (
                tokenized.vocabulary.take(token_ids[idx])
                for idx in (first_idx, prev_idx)
            )
            yield pa.record_batch(
                {
                    "word": words,
                    "follows": prev_words,
                    "clean": np.zeros_like(first_idx),
                }
            )
        nulls = pa.nulls(vocab_size, pa.string())
        yield pa.record_batch(
            {"word": tokenized.vocabulary, "follows": nulls, "clean": clean_counts}
        )


def _excess_toxic_rate(n_toxic: float, n_total: float, base_rate: float) -> float:
    return max(0.0, (n_toxic / n_total - base_rate) / (1 - base_rate))


def _learn_lexicon(
    word_counts: DataFrame, base_rate: float, max_terms: int
) -> dict[str, float]:
    log_likelihood_ratio = f"""toxic * ln(toxic / (toxic + clean) / {base_rate}D) +
        IF(clean = 0, 0, clean * ln(clean / (toxic + clean) / {1 - base_rate}D))"""
    candidates = word_counts.filter(
        f"toxic > 1 AND toxic / (toxic + clean + 1) > {(1 + base_rate) / 2}D "
        f"AND length(word) BETWEEN 2 AND {MAX_TERM_LENGTH}"
    )
    candidates = candidates.selectExpr("*", f"{log_likelihood_ratio} AS evidence")
    weights = {
        row.word: _excess_toxic_rate(row.toxic, row.toxic + row.clean, base_rate)
        / (1 + math.exp(_EVIDENCE_THRESHOLD - row.evidence))
        for row in candidates.orderBy(F.desc("evidence"), "word")
        .limit(max_terms)
        .collect()
    }
    # Smooth seed terms with a pseudocount of three toxic documents.
    weights |= dict.fromkeys(SEED_TERMS, 1.0)
    for row in word_counts.filter(F.col("word").isin(SEED_TERMS)).collect():
        weights[row.word] = _excess_toxic_rate(
            row.toxic + 3, row.toxic + row.clean + 3, base_rate
        )
    return dict(sorted(weights.items(), key=lambda entry: (-entry[1], entry[0])))


def _fit_misspelling_weights(
    lexicon: dict[str, float],
    word_counts: DataFrame,
    base_rate: float,
    max_allowlist_size: int,
) -> ToxicityModel:
    model = ToxicityModel(
        {term: TermWeights(w, w if w >= 0.5 else 0.0) for term, w in lexicon.items()}
    )

    def find_fuzzy_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = model.trie()
        for batch in batches:
            term_ids, distances = _find_nearest_terms(trie, batch["word"])
            yield batch.append_column("term", pa.array(term_ids)).filter(
                (term_ids >= 0) & (distances > 0)
            )

    fuzzy_matches = materialize(
        word_counts.mapInArrow(
            find_fuzzy_matches, f"{word_counts.schema.toDDL()}, term long"
        )
    )
    is_benign = "clean > 1 AND clean > toxic"
    allowlist_rows = (
        fuzzy_matches.filter(is_benign)
        .orderBy(F.desc("clean"), "word")
        .limit(max_allowlist_size)
        .collect()
    )
    term_counts = aggregate_by(
        fuzzy_matches.filter(f"NOT ({is_benign})"),
        ["term"],
        t="sum(toxic)",
        c="sum(clean)",
    )
    counts_by_term = {
        term_id: (n_toxic, n_clean)
        for term_id, n_toxic, n_clean in term_counts.collect()
    }
    terms = {}
    for term_id, (term, weights) in enumerate(model.terms.items()):
        n_toxic, n_clean = counts_by_term.get(term_id, (0, 0))
        # Average over the term's fuzzy matches, plus one pseudo-observation at the default weight.
        excess_rate = (
            _excess_toxic_rate(n_toxic, n_toxic + n_clean, base_rate)
            if n_toxic
            else 0.0
        )
        reliability = (excess_rate * (n_toxic + n_clean) + TermWeights().misspelt) / (
            n_toxic + n_clean + 1
        )
        terms[term] = TermWeights(weights.exact, weights.misspelt * reliability)
    return ToxicityModel(terms, model.innocent | {row.word for row in allowlist_rows})


def _find_nearest_terms(trie: Trie, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return tuple(map(np.concatenate, zip(*map(trie.nearest, iter_word_batches(words)))))


def _extract_features(df: DataFrame, model: ToxicityModel) -> DataFrame:
    features_ddl = ", ".join(f"{name} double" for name in PRIOR)
    added_ddl = f"{features_ddl}, n_abusive long, n_mentioned long, score double"
    passthrough_ddl = df.drop("text").schema.toDDL()
    return df.mapInArrow(
        partial(_featurize_batches, model), f"{passthrough_ddl}, {added_ddl}"
    )


def _featurize_batches(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie = model.trie()
    allowlist = pa.array(model.innocent, pa.string())
    # The last row gives zero weight to words that match no term.
    term_weights = np.array([*model.terms.values(), (0.0, 0.0)])
    for block in rebatch(batches, limit=BLOCK_BYTES):
        tokenized = _tokenize(block["text"])
        term_ids, distances = _find_nearest_terms(trie, tokenized.vocabulary)
        is_allowlisted, *context_masks = (
            pc.is_in(tokenized.vocabulary, pa.array(word_list)).to_numpy(
                zero_copy_only=False
            )
            for word_list in (
                allowlist,
                list(_QUOTES),
                ["\n"],
                REPORTING_WORDS,
                SECOND_PERSON_WORDS,
            )
        )
        weights = np.where(
            distances == 0,
            term_weights[term_ids, 0],
            term_weights[term_ids, 1] * ~is_allowlisted,
        )
        encoded = block.drop_columns("text").append_column("slots", tokenized.slots)
        for batch in rebatch([encoded], "slots"):
            token_ids, offsets = unpack_list_array(batch["slots"])
            token_ids, result = token_ids.to_numpy(), batch.drop_columns("slots")
            context_positions = (
                np.flatnonzero(mask[token_ids]) for mask in context_masks
            )
            features = _compute_context_features(
                weights[token_ids], offsets, *context_positions
            )
            log_odds = sum(
                weight * features[name]
                for name, weight in zip(PRIOR, model.coefficients)
            )
            for name, values in (features | {"score": _sigmoid(log_odds)}).items():
                result = result.append_column(name, pa.array(values))
            yield result


def _compute_context_features(
    weights: np.ndarray,
    offsets: np.ndarray,
    quotes: np.ndarray,
    line_breaks: np.ndarray,
    reporting: np.ndarray,
    second_person: np.ndarray,
) -> dict[str, np.ndarray]:
    # ``weights`` has one value per token in the batch. The last four arguments are token positions.
    hits = np.flatnonzero(weights)
    n_rows = len(offsets) - 1
    row_idx = np.searchsorted(offsets, hits, side="right") - 1
    line_offsets = np.union1d(offsets, line_breaks)
    line_idx = np.searchsorted(line_offsets, hits, side="right")
    line_start = line_offsets[line_idx - 1]
    line_end = line_offsets[line_idx]

    def count_in_range(
        positions: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        bounds = np.searchsorted(
            positions, [np.maximum(low, line_start), np.minimum(high, line_end)]
        )
        return bounds[1] - bounds[0]

    is_quoted = (count_in_range(quotes, line_start, hits) % 2 == 1) & (
        count_in_range(quotes, hits, line_end) > 0
    )
    is_targeted = (
        count_in_range(
            second_person, hits - _ADDRESSING_WINDOW, hits + _ADDRESSING_WINDOW + 1
        )
        > 0
    )
    is_mention = (
        is_quoted
        | (count_in_range(reporting, hits - _REPORTING_WINDOW, hits) > 0) & ~is_targeted
    )
    abuse_weights = np.where(
        is_mention, 0, weights[hits] * np.where(is_targeted, _SECOND_PERSON_FACTOR, 1)
    )

    density = abuse_weights.copy()
    max_density = np.zeros(n_rows)
    for lag in range(1, _DENSITY_WINDOW):
        in_window = (hits[lag:] - hits[:-lag] < _DENSITY_WINDOW) & (
            row_idx[lag:] == row_idx[:-lag]
        )
        density[:-lag] += abuse_weights[lag:] * in_window
    np.maximum.at(max_density, row_idx, density)
    return {
        "bias": np.ones(n_rows),
        "abuse": np.log1p(np.bincount(row_idx, abuse_weights, n_rows)),
        "densest": np.log1p(max_density),
        "mentions": np.log1p(np.bincount(row_idx, weights[hits] * is_mention, n_rows)),
        "length": np.log1p(np.diff(offsets) / 1000),
        "n_abusive": np.bincount(row_idx[~is_mention], minlength=n_rows),
        "n_mentioned": np.bincount(row_idx[is_mention], minlength=n_rows),
    }


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    # Damped Newton's method, with a unit-variance Gaussian prior around the default coefficients.
    prior = np.array(list(PRIOR.values()))
    coefficients = prior.copy()
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + coefficients - prior
        hessian = (features.T * (probs * (1 - probs))) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).sum())
    return tuple(coefficients.tolist())
