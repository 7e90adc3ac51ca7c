"""Skew-resistant join and aggregation helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.session import materialize_with_metrics

BROADCAST_BYTES = 16 * 1024 * 1024


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def aggregate_by(
    rows: DataFrame, key: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``key`` and apply the given SQL aggregates. An empty key returns exactly one row."""
    return rows.groupBy(*key).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order_by: str, limit: int, rank_column: str
) -> DataFrame:
    """Return the top ``limit`` rows per key by the SQL ``order_by``, numbered in ``rank_column``.

    Spark also applies the ``row_number`` limit before the shuffle (``WindowGroupLimit``), so each
    task shuffles at most ``limit`` rows for a hot key.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    )
    return rows.selectExpr("*", f"{row_number_expr} AS {rank_column}").filter(
        f"{rank_column} <= {limit}"
    )


def newest(rows: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Return the latest row per key, ordering by the ``version`` columns descending, nulls last."""
    order_by = ", ".join(f"{column} DESC" for column in version)
    return top_n_per_key(rows, key, order_by, 1, "_recency").drop("_recency")


def _join(rows: DataFrame, other: DataFrame, key: Sequence[str], how: str) -> DataFrame:
    # Adaptive query execution (AQE) splits a skewed partition only if both join sides end in their
    # own shuffle. With plain equality, a side just grouped by the join key skips that shuffle and
    # the hot key stays in one task. Null-safe equality partitions differently, so AQE can split it.
    aliases = {column: f"_other_{column}" for column in key}
    condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in aliases.items()
    )
    joined = rows.join(other.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def lookup_join(rows: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left join a lookup table that has at most one row per key. Null keys never match."""
    return _join(rows, table.dropna(subset=list(key)), key, "left")


def null_salted_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Run :func:`lookup_join` on a frequently null key, salting nulls with a hash of ``spread_by``.

    Without salting, all null keys go to one partition, which AQE splits only once it reaches
    hundreds of megabytes.
    """
    rows = with_columns(rows, _spread=f"IF({key} IS NULL, xxhash64({spread_by}), 0)")
    # Always 0 for non-null keys. The optimizer would remove a literal 0 from the join key.
    table = with_columns(table, _spread=f"bigint({key} IS NULL)")
    return lookup_join(rows, table, [key, "_spread"]).drop("_spread")


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``, using null-safe equality."""
    return _join(rows, other.selectExpr(*key), key, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, using null-safe equality."""
    return _join(rows, other.selectExpr(*key), key, "left_anti")


def byte_size_expr(columns: Sequence[str]) -> str:
    """Return a SQL aggregate that estimates the total in-memory size of ``columns`` in bytes."""
    return f"coalesce(sum(octet_length(string(struct({', '.join(columns)}))) + 32), 0)"


def broadcast_if_fits(table: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the size from :func:`byte_size_expr` is within the threshold."""
    return F.broadcast(table) if size_bytes <= BROADCAST_BYTES else table


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its size is within the threshold.

    Measuring the size before the join is planned lets Spark avoid shuffling the other side.
    """
    table, metrics = materialize_with_metrics(
        table, bytes=byte_size_expr(table.columns)
    )
    return broadcast_if_fits(table, metrics["bytes"])


def repartition_for_write(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rebalance rows by ``key`` for writing: a small key goes to one task, a large key to many.

    A high initial partition count keeps large keys separate, and AQE coalesces small partitions.
    """
    num_partitions = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 256
    )
    return rows.hint("rebalance", num_partitions, *key)


def add_up(key: Sequence[str], *sources: DataFrame) -> DataFrame:
    """Union the sources and sum all non-key columns by ``key``, defaulting missing totals to 0.

    Returns one row per key found in any source. Unlike a full outer join, this needs only a single
    shuffle of partial sums and cannot fan out rows.
    """
    combined = union_all(sources)
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in combined.columns
        if name not in key
    }
    return aggregate_by(combined, key, **sum_exprs)
