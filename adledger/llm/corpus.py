"""Read the corpus tables and join per-document results back to their source rows.

Documents are keyed by ``doc_id`` and ``version``, a hash of the text. Ids may therefore be null or
duplicated, and rows with the same id and text always get the same result.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from adledger.operators.relational import broadcast_if_small, lookup_join
from adledger.session import limit_arrow_batch_size

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
}

TEXT_EXPR = "make_valid_utf8(coalesce(text, ''))"

# This key sorts documents by id, nulls last, with version as the tiebreaker.
DOCUMENT_KEY_EXPR = """named_struct(
    'anonymous', doc_id IS NULL, 'id', bigint(doc_id), 'version', xxhash64(text))"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the file or directory ``<name>.parquet`` in ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def select_document_columns(docs: DataFrame) -> DataFrame:
    """Select only the columns in the ``documents`` schema."""
    return docs.select("doc_id", "text", "lang", "source", "n_chars")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra SQL expressions, treating null text as empty."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text", *extra_exprs
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap each row of ``docs`` in an ``original`` struct and join ``results`` on ``document``.

    ``results`` must have at most one row per document. Texts are shuffled only if ``results`` is
    too large to broadcast.
    """
    wrapped = docs.selectExpr(
        "struct(*) AS original", f"{DOCUMENT_KEY_EXPR} AS document"
    )
    return lookup_join(wrapped, broadcast_if_small(results), ["document"])


def restore_original_columns(rows: DataFrame, /, **overrides: str) -> DataFrame:
    """Flatten the ``original`` struct, replacing or adding columns from SQL ``overrides``."""
    columns = []
    for name in rows.schema["original"].dataType.names:
        quoted = "`" + name.replace("`", "``") + "`"
        columns.append(
            f"{overrides.pop(name.lower(), f'original.{quoted}')} AS {quoted}"
        )
    return rows.selectExpr(
        *columns, *(f"{sql} AS {name}" for name, sql in overrides.items())
    )
