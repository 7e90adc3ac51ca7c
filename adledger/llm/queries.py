"""Predefined queries over the ``documents``, ``embeddings`` and ``labels`` tables."""

from pyspark.sql import DataFrame, SparkSession

from adledger.llm import byte_bpe, toxicity
from adledger.llm.corpus import read_table, resolve_tokenizer_path
from adledger.llm.embedding_dedup import find_near_duplicates
from adledger.llm.jaccard import JaccardJoin
from adledger.llm.language_model import score_texts
from adledger.llm.licenses import scan_licenses
from adledger.llm.line_dedup import remove_repeated_lines
from adledger.llm.packing import pack
from adledger.llm.substring_dedup import remove_repeated_spans
from adledger.llm.token_pieces import tokenize_and_chunk
from adledger.llm.top_k import quantize_embeddings, top_k


def _fold_id(n_folds: int) -> str:
    return f"crc32(string(doc_id)) % {n_folds}"


def _total_span_bytes(spans_col: str) -> str:
    return (
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.stop - span.start)"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 0.9 Jaccard similarity on 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(docs, width=3, threshold=0.9).components()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, long lines and frequent lines, keeping the first occurrence."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the matching passages."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability using models trained on 6/7 of the documents."""
    return score_texts(
        read_table(spark, data_dir, "documents"), held_out=f"{_fold_id(7)} = 2"
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each ``vec_id`` divisible by 100."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a model trained on 4/5 of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = f"({_fold_id(5)} = 0) IS TRUE"
    model = toxicity.fit(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT ({held_out})")
    )
    return toxicity.score(docs, model).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "n_abusive",
        "n_mentioned",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    ranks = byte_bpe.read_ranks(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and return per-document statistics.

    Duplicates of over 50 words but under 400 bytes are reported, not removed. ``n_passage_bytes``
    and ``n_passages`` count the bytes and maximal spans covered by either kind of duplicate.
    """
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_spans(docs, report_words=51).selectExpr(
        "doc_id",
        "n_bytes",
        f"{_total_span_bytes('spans')} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        f"{_total_span_bytes('passages')} AS n_passage_bytes",
        "bigint(size(passages)) AS n_passages",
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at 0.9 cosine similarity, connected component and keep flag."""
    return find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each piece's placement and checksum."""
    pieces = tokenize_and_chunk(
        docs, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    return pack(pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")).pieces


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the :func:`packing_plan` for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)
