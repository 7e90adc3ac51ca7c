from pathlib import Path
from string import ascii_letters

import pytest

import corpus_pipeline
from adledger.llm.corpus import SCHEMAS
from adledger.operators import relational
from tests.llm.samples import (
    make_near_duplicate,
    make_edge_case_documents,
    generate_text,
)
from tests.support import create_df, collect_sorted, values


def store(spark, data_dir, rows):
    docs = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    create_df(spark, SCHEMAS["documents"], docs).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, SCHEMAS["labels"], []).write.parquet(f"{data_dir}/labels.parquet")


@pytest.fixture(params=["broadcast", "shuffled"])
def joins(request, monkeypatch, configure):
    """Cover broadcast and shuffle joins, since a large corpus has too many matches to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(relational, "BROADCAST_BYTES", -1)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path, joins):
    footer = "\nhome\nabout\ncontact"
    passage = generate_text(6, 80)
    rows = [
        (1, generate_text(1, 50) + footer),
        # Synthetic toxic example.
        (2, f"{generate_text(2, 20)} you stupid idiot"),
        (3, generate_text(3, 50) + footer),
        (4, generate_text(4, 200)),
        (5, make_near_duplicate(generate_text(4, 200), 2, 0)),
        (6, f"{generate_text(7, 40)}-{passage}!"),
        (7, f"{generate_text(8, 40)}+{passage}?"),
        (8, generate_text(1, 50) + footer),
        *make_edge_case_documents(),
    ]
    store(spark, tmp_path, rows)
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    texts_by_stage = {}
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        conflicting_columns_df = docs_df.selectExpr(
            "*", "1 AS n_removed", "2 AS spans", "3 AS toxic"
        )
        stage(spark, conflicting_columns_df, str(tmp_path)).write.parquet(
            f"{tmp_path}/{name}"
        )
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == expected_dtypes
        texts_by_stage[name] = dict(
            collect_sorted(docs_df.filter("doc_id < 100"), "doc_id", "text")
        )

    assert list(texts_by_stage["toxicity"]) == [1, 3, 4, 5, 6, 7, 8]
    assert list(texts_by_stage["line_dedup"]) == [1, 3, 4, 5, 6, 7]
    assert list(texts_by_stage["jaccard_join"]) == [1, 3, 4, 6, 7]
    assert texts_by_stage["suffix_array_dedup"] == {
        1: generate_text(1, 50) + footer,
        3: generate_text(3, 50),
        4: generate_text(4, 200),
        6: f"{generate_text(7, 40)}-!",
        7: f"{generate_text(8, 40)}+?",
    }
    edge_case_rows = collect_sorted(
        docs_df.filter("(doc_id < 100) IS NOT TRUE"), "doc_id", "text"
    )
    assert len(edge_case_rows) == len(set(edge_case_rows)) and set(
        edge_case_rows
    ) == set(make_edge_case_documents())
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    packing_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert values(packing_df.filter("piece = 0"), "doc_id") == values(docs_df, "doc_id")


def test_single_repeated_lines_are_dropped(spark, tmp_path, joins):
    rows = [(n, f"{generate_text(n, 9)}\nShare this") for n in range(10)]
    store(spark, tmp_path, [*rows, (10, generate_text(0, 9))])
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, str(tmp_path))
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        rows[0],
        *((n, generate_text(n, 9)) for n in range(1, 10)),
    ]


def test_repeated_passages_over_fifty_words_are_dropped_regardless_of_word_length(
    spark, tmp_path
):
    short_words = " ".join(f"a{n:02}" for n in range(51))
    fifty_words = " ".join(f"b{n:02}" for n in range(50))
    letters = " ".join(ascii_letters[:51])
    nested = f"{generate_text(1, 40)} {letters[::-1]} {generate_text(2, 40)}"
    cases = [
        *((f"one-{passage}!", "one-!") for passage in (short_words, nested)),
        *((f"two+{passage}?", "two+?") for passage in (short_words, nested)),
        (f"<{letters}> and [{letters}]", "<> and []"),
        (f"<{fifty_words}>", f"<{fifty_words}>"),
        (f"[{fifty_words}]", f"[{fifty_words}]"),
    ]
    texts, expected = zip(*cases)
    store(spark, tmp_path, list(enumerate(texts)))
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    deduped_df = corpus_pipeline.drop_repeated_passages(spark, docs_df, str(tmp_path))
    assert collect_sorted(deduped_df, "doc_id", "text") == list(enumerate(expected))


def test_pipeline_handles_empty_corpus(spark, tmp_path: Path):
    store(spark, tmp_path, [])
    assert collect_sorted(corpus_pipeline.run(spark, str(tmp_path))) == []
