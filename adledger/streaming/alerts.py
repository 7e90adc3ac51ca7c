"""Freshness monitoring: detect jobs in the run log that go too long without a successful run.

Each job's successful runs are sessionized into streaks, split at gaps above the freshness
threshold. Such a gap between streaks, or after the last one, is an alert. A late-arriving success
can only extend, merge or add streaks, so individual runs do not need to be kept as state.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adledger.functions.sql import literal
from adledger.functions.times import add_hours, time_bucket
from adledger.operators.relational import with_columns, aggregate_by, semi_join
from adledger.session import materialize
from adledger.settings import FRESHNESS_HOURS
from adledger.sources.warehouse import Warehouse
from adledger.streaming.runner import start

_STREAK_BOUNDS = {
    "first_success_at": "min(first_success_at)",
    "last_success_at": "max(last_success_at)",
}
_STREAK_WINDOW = "PARTITION BY dag_id ORDER BY first_success_at, last_success_at"


def _preaggregate_streaks(runs: DataFrame, hours: int) -> DataFrame:
    """Reduce successes to one row per job and ``hours`` bucket, as they always share a streak."""
    successes_df = runs.filter(
        "status = 'success' AND finished_at IS NOT NULL"
    ).selectExpr(
        "dag_id",
        f"{time_bucket('finished_at', hours * 3600)} AS period",
        *(f"finished_at AS {column}" for column in _STREAK_BOUNDS),
    )
    return aggregate_by(successes_df, ["dag_id", "period"], **_STREAK_BOUNDS).drop(
        "period"
    )


def _merge_streaks(streaks_df: DataFrame, hours: int) -> DataFrame:
    preceding_window = (
        f"OVER ({_STREAK_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    gap_condition = f"first_success_at > {add_hours(f'max(last_success_at) {preceding_window}', hours)}"
    numbered_df = with_columns(
        with_columns(streaks_df, gap=gap_condition),
        streak=f"count_if(gap) OVER ({_STREAK_WINDOW})",
    )
    return with_columns(
        aggregate_by(numbered_df, ["dag_id", "streak"], **_STREAK_BOUNDS),
        stale_since=add_hours("last_success_at", hours),
        recovered_at=f"lead(first_success_at) OVER ({_STREAK_WINDOW})",
    ).drop("streak")


def watch_runs(
    runs: DataFrame,
    warehouse: Warehouse,
    hours: int = FRESHNESS_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert every job's streaks, and the stale period after each, into ``success_streaks``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table = warehouse.table("success_streaks")
        streaks_df = _preaggregate_streaks(batch_df, hours)
        if table.exists():
            streaks_df = materialize(streaks_df)
            existing_df = semi_join(table.read(), streaks_df, ["dag_id"])
            streaks_df = existing_df.selectExpr(*streaks_df.columns).unionByName(
                streaks_df
            )
        table.upsert(_merge_streaks(streaks_df, hours), ["dag_id"])

    return start(runs, process_batch, warehouse.progress("runs"), every)


def stale_periods(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return all stale periods that have ended or are still ongoing at ``as_of``."""
    streaks_df = warehouse.table("success_streaks").read().drop("first_success_at")
    return streaks_df.filter(
        f"recovered_at IS NOT NULL OR stale_since < {literal(as_of)}"
    )
