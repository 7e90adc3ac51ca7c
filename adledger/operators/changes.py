"""Table snapshot diffs, for auditing the changes made by a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adledger.operators.relational import with_columns, aggregate_by, union_all


def diff_by_key(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key in either snapshot, with its latest values and ``change`` type.

    Keys must be unique and non-null. ``change`` is ``inserted``, ``deleted``, ``updated`` or
    ``unchanged``.
    """
    value_struct = (
        f"struct({', '.join(column for column in after.columns if column not in key)})"
    )
    old = before.selectExpr(*key, f"{value_struct} AS _old")
    new = after.selectExpr(*key, f"{value_struct} AS _new")
    return old.join(new, list(key), "full").selectExpr(
        *key,
        "inline(array(coalesce(_new, _old)))",
        """CASE WHEN _old IS NULL THEN 'inserted'
                WHEN _new IS NULL THEN 'deleted'
                WHEN _old <=> _new THEN 'unchanged'
                ELSE 'updated' END AS change""",
    )


def diff_consecutive_snapshots(snapshots: Sequence[DataFrame]) -> DataFrame:
    """Count the rows added and removed by each snapshot after the first, indexed by ``state_no``.

    Rows are compared on all columns with null-safe equality, and duplicates are counted. All
    snapshots share one shuffle.
    """
    tagged = union_all(
        with_columns(snapshot, _state=str(i)) for i, snapshot in enumerate(snapshots)
    )
    count_exprs = {f"_in_{i}": f"count_if(_state = {i})" for i in range(len(snapshots))}

    def count_extra_rows(left: int, right: int) -> str:
        return f"coalesce(sum(greatest(_in_{left} - _in_{right}, 0)), 0)"

    diff_exprs = [
        f"{i}, {count_extra_rows(i, i - 1)}, {count_extra_rows(i - 1, i)}"
        for i in range(1, len(snapshots))
    ]
    return aggregate_by(tagged, snapshots[0].columns, **count_exprs).selectExpr(
        f"stack({len(diff_exprs)}, {', '.join(diff_exprs)}) AS (state_no, rows_added, rows_removed)"
    )
