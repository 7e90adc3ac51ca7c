"""Small synthetic test corpora and reference implementations of shared computations."""

import random
import re
from collections.abc import Callable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

# Column names that the operators use internally for intermediate results.
_CONFLICTING_COLUMNS = (
    "document original block row key digest spans lines score ids vector length".split()
)

_SYLLABLES = "ka lo mi nu re sa ti vo wé zu ban dor".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words. Texts with different seeds share no long substrings."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def make_near_duplicate(text: str, num_edits: int, seed: int) -> str:
    """Return a near-duplicate of ``text`` with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.randrange(10**9), 1)
    return " ".join(words)


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, a duplicate row and a reused ID."""
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n "),
        (first_id + 3, generate_text(9003, 20_000)),
        (first_id + 4, generate_text(9004, 90)),
        (first_id + 4, generate_text(9004, 90)),
        (first_id + 5, "One text"),
        (first_id + 5, "ÅNOTHER text\x0b世界 🙂\x00"),
        (None, generate_text(9006, 70)),
        (None, None),
    ]


def _with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in _CONFLICTING_COLUMNS), "1 AS `a.b`"
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition document DataFrame with extra columns that must not affect results."""
    return _with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(2)
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition embedding DataFrame with extra columns that must not affect results."""
    df = create_df(spark, "vec_id long, embedding array<float>", rows)
    return _with_conflicting_columns(df.repartition(2))


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def build_edges(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int]]:
    return [pair for pair in combinations(range(num_nodes), 2) if has_edge(*pair)]


def min_id_per_component(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum non-null ID in each row's connected component."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
