"""Group documents into blocks so that lookups shuffle each block's vocabulary but not its text.

Joining every word of a corpus to a corpus-sized table would shuffle one row per word, heavily
skewed towards the tasks that hold the most frequent words. Instead, each block shuffles its
distinct words once, in one batch per shard of that table, and the results are joined back to the
block. Blocks are stored in a bucketed table, so grouping and cogrouping them needs no shuffle.
"""

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from adledger.llm.arrays import unpack_binary_array, hash_strings, mix64, rebatch
from adledger.session import new_scratch_path

# A worker needs about eight times this much memory. Larger blocks deduplicate more words.
BLOCK_BYTES = 16 * 1024 * 1024


def iter_numbered_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition into blocks of about ``block_bytes`` of text, each with a job-unique id."""
    first_block_id = TaskContext.get().partitionId() << 32
    return enumerate(rebatch(batches, limit=block_bytes), first_block_id)


def shard_count(docs: DataFrame, block_bytes: int) -> int:
    """Choose a shard count so that each shard receives about half of one block's shuffle output."""
    return (
        2 * (docs.selectExpr("sum(octet_length(text))").first()[0] or 0) // block_bytes
        + 1
    )


def assign_shards(keys: pa.Array, num_shards: int) -> np.ndarray:
    """Hash-partition string or integer keys, returning the shard id of each."""
    if pa.types.is_integer(keys.type):
        hashes = mix64(keys.to_numpy().astype(np.uint64))
    else:
        data, offsets = unpack_binary_array(keys)
        hashes = hash_strings(data, offsets[:-1], np.diff(offsets))
    return (hashes % num_shards).view(np.int64)


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch storage.

    For large numbers of narrow rows, this takes far less space than a checkpoint.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_by_block(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared scratch storage, bucketed by the ``block`` column."""
    spark = df.sparkSession
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(key)) for key in conf_keys)
    table_name = f"blocks_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(num_buckets, "block")
    writer.saveAsTable(
        table_name,
        "parquet",
        path=new_scratch_path(spark, "blocks"),
        compression="zstd",
    )
    try:
        return spark.table(table_name)
    finally:
        # Safe to drop: the plan retains the bucket spec, and external table files are not deleted.
        spark.sql(f"DROP TABLE {table_name}")
