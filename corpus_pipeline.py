"""Pipeline that turns raw documents into a packing plan for training sequences.

It removes toxic documents, then duplicate lines, near-duplicate documents and duplicate passages,
and packs the rest. Each stage is a function of ``(spark, docs, data_dir)``. Its output is written
to the shared scratch directory and read back by the next stage.
"""

from pyspark.sql import DataFrame, SparkSession

from adledger.llm import toxicity
from adledger.llm.corpus import select_document_columns, read_table
from adledger.llm.jaccard import JaccardJoin
from adledger.llm.line_dedup import remove_repeated_lines
from adledger.llm.queries import packing_plan
from adledger.llm.substring_dedup import remove_repeated_spans
from adledger.operators.relational import with_columns
from adledger.session import new_scratch_path

# A repeated span counts as a passage once it reaches either the byte or the word threshold.
PASSAGE_BYTES = 250
PASSAGE_WORDS = 51


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``data_dir``.

    Null or empty text is scored like any short text with no matches. Duplicates get the same label.
    """
    model = toxicity.fit(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    return toxicity.drop_toxic(select_document_columns(docs), model)


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate consecutive, long and frequent lines, and drop documents left empty as a result.

    Null and empty texts are kept. Rows with the same ID and text count once and are all kept.
    """
    return _finalize_edited_documents(
        remove_repeated_lines(select_document_columns(docs)), "n_removed > 0"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per cluster, using a Jaccard similarity threshold of 0.8 on five-word shingles.

    The row with the smallest ID is kept, with nulls last. Texts with no words are always kept.
    """
    return JaccardJoin(select_document_columns(docs)).survivors()


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage, and drop documents left empty as a result.

    Null, empty and short texts are kept. Text in duplicate rows counts as repeated and is removed.
    """
    cleaned_df = remove_repeated_spans(
        select_document_columns(docs), PASSAGE_BYTES, min_words=PASSAGE_WORDS
    )
    return _finalize_edited_documents(cleaned_df, "size(spans) > 0")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. Null or empty text becomes a single end token."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_path = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_path}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_path}/{name}")
    return docs


def _finalize_edited_documents(docs: DataFrame, changed_condition: str) -> DataFrame:
    filtered_df = docs.filter(rf"NOT ({changed_condition}) OR text RLIKE '\\S'")
    return select_document_columns(
        with_columns(
            filtered_df, n_chars=f"IF({changed_condition}, length(text), n_chars)"
        )
    )
