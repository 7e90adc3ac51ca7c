"""Exact quantiles for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from adledger.operators.relational import (
    broadcast_if_small,
    with_columns,
    lookup_join,
    aggregate_by,
)


def exact_quantiles(
    df: DataFrame,
    key: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    bucket_width: int,
) -> DataFrame:
    """Compute the named quantiles of an integer column per non-null key, with linear interpolation.

    Spark's ``percentile`` collects all values of a group in one task. This instead uses a histogram
    to find the buckets containing the target ranks and sorts only those. For each key, a task
    processes at most one row per bucket or ``bucket_width`` distinct values.
    """
    partition_by = ", ".join(key)
    bucketed_values = df.filter(f"{value_column} IS NOT NULL").selectExpr(
        *key, f"{value_column} AS value", f"{value_column} div {bucket_width} AS bucket"
    )
    histogram = with_columns(
        aggregate_by(bucketed_values, [*key, "bucket"], size="count(*)"),
        below=f"sum(size) OVER (PARTITION BY {partition_by} ORDER BY bucket) - size",
        last_rank=f"sum(size) OVER (PARTITION BY {partition_by}) - 1",
    )
    positions = {
        name: f"({quantile} * last_rank)" for name, quantile in quantiles.items()
    }
    target_ranks = [
        f"{round_fn}({position})"
        for position in positions.values()
        for round_fn in ("floor", "ceil")
    ]
    target_buckets = histogram.filter(
        " OR ".join(map(_bucket_contains_rank, target_ranks))
    ).drop("size")

    candidates = lookup_join(
        bucketed_values, broadcast_if_small(target_buckets), [*key, "bucket"]
    ).filter("below >= 0")
    ranked_values = with_columns(
        aggregate_by(
            candidates, [*key, "bucket", "below", "last_rank", "value"], size="count(*)"
        ),
        below=f"below + sum(size) OVER (PARTITION BY {partition_by}, bucket ORDER BY value) - size",
    )
    return aggregate_by(
        ranked_values,
        key,
        **{name: _interpolate_at(position) for name, position in positions.items()},
    )


def _bucket_contains_rank(rank: str) -> str:
    return f"({rank} >= below AND {rank} < below + size)"


def _interpolate_at(position: str) -> str:
    lower = f"max(IF({_bucket_contains_rank(f'floor({position})')}, value, NULL))"
    upper = f"max(IF({_bucket_contains_rank(f'ceil({position})')}, value, NULL))"
    return f"{lower} + double(max({position} % 1)) * ({upper} - {lower})"
