"""Vector column helpers, and a blocked cross join of queries and rows with bounded block sizes."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps

from adledger.llm.arrays import unpack_list_array, ranges, parent_row_indices

# True if ``embedding`` is non-null and all its values are finite. Spark orders NaN above infinity.
IS_FINITE_EXPR = (
    "coalesce(forall(embedding, x -> abs(double(x)) < double('inf')), false)"
)

# Aggregates for the row count and the maximum ``vector`` length.
SHAPE_AGGREGATES = {
    "rows": "count(vector)",
    "dimensions": "greatest(max(array_size(vector)), 1)",
}

# Total number of vector components per block.
BLOCK_VALUES = 512 * 1024


def to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert a vector column to a matrix with one row per vector, zero-padding shorter ones."""
    values, offsets = unpack_list_array(column)
    values = values.to_numpy()
    lengths = np.diff(offsets)
    if (lengths == dimensions).all():
        return values.reshape(-1, dimensions)
    padded = np.zeros((len(lengths), dimensions), values.dtype)
    padded[parent_row_indices(lengths), ranges(0, lengths)] = values
    return padded


def block_count(n_rows: int, dimensions: int, block_values: int) -> int:
    """Return the number of blocks needed to hold ``n_rows`` vectors."""
    return max(1, math.ceil(n_rows * dimensions / block_values))


def cogroup_block_pairs(
    queries: DataFrame, n_query_blocks: int, rows: DataFrame, n_row_blocks: int
) -> PandasCogroupedOps:
    """Cogroup queries and rows into one group per (query block, row block) pair.

    Both sides are assigned to blocks by a hash of all their columns, including the id, so
    duplicate vectors do not cause skew.
    """

    def assign_blocks(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_col: str,
        n_other_blocks: int,
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"int(pmod(xxhash64(*), {n_blocks})) AS {block_col}",
            f"explode(sequence(0, {n_other_blocks - 1})) AS {other_col}",
        )

    key = ("query_block", "row_block")
    # Groups are compute-heavy for their size, so they must not be coalesced into a few partitions.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = assign_blocks(
        queries, "query_block", n_query_blocks, "row_block", n_row_blocks
    )
    right = assign_blocks(
        rows, "row_block", n_row_blocks, "query_block", n_query_blocks
    )
    left, right = (
        df.repartition(n_partitions, *key).groupBy(*key) for df in (left, right)
    )
    return left.cogroup(right)
