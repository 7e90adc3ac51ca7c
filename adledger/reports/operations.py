"""Pipeline health reports: job runs, API quota usage and archive coverage."""

from datetime import datetime

from pyspark.sql import DataFrame

from adledger.functions.times import (
    add_hours,
    is_stale,
    time_bucket,
    utc_date,
    utc_midnight,
    whole_seconds_between,
)
from adledger.operators.relational import with_columns, aggregate_by
from adledger.settings import FRESHNESS_HOURS, LOOKBACK_DAYS

# Data is due by this hour (UTC) on its run date.
DEADLINE_HOUR = 3

# Insights API rate limit: calls allowed per account in any rolling hour.
HOURLY_QUOTA = 200

_SUCCESS_AT = "IF(status = 'success', finished_at, NULL)"


def with_duration(runs: DataFrame) -> DataFrame:
    """Add ``duration_secs``, which is null for unfinished runs."""
    return with_columns(
        runs, duration_secs=whole_seconds_between("started_at", "finished_at")
    )


def last_updated(
    runs: DataFrame, as_of: datetime, max_age_hours: int = FRESHNESS_HOURS
) -> DataFrame:
    """Return each job's last run and last success, and whether its data is stale at ``as_of``."""
    jobs = aggregate_by(
        runs,
        ["dag_id"],
        last="max(struct(finished_at, run_id, status, error_message))",
        last_success_at=f"max({_SUCCESS_AT})",
    )
    return jobs.selectExpr(
        "dag_id",
        "last.run_id AS last_run_id",
        "last.status AS last_status",
        "last.finished_at AS last_finished_at",
        "last.error_message AS last_error",
        "last_success_at",
        f"{is_stale('last_success_at', as_of, max_age_hours)} AS is_stale",
    )


def daily_health(runs: DataFrame, deadline_hour: int = DEADLINE_HOUR) -> DataFrame:
    """Summarize run outcomes, rows loaded and on-time jobs by platform and run date."""
    count_exprs = {
        "runs": "count(*)",
        "successes": "count_if(status = 'success')",
        "failures": "count_if(status = 'failed')",
        "rows_loaded": "sum(IF(status = 'success', coalesce(rows_loaded, 0), 0))",
    }
    group_cols = ["platform", "run_date"]
    jobs = aggregate_by(
        runs, [*group_cols, "dag_id"], **count_exprs, delivered_at=f"min({_SUCCESS_AT})"
    )
    deadline = add_hours(utc_midnight("run_date"), deadline_hour)
    return aggregate_by(
        jobs,
        group_cols,
        **{name: f"sum({name})" for name in count_exprs},
        jobs="count(*)",
        jobs_succeeded="count_if(successes > 0)",
        jobs_on_time=f"count_if(delivered_at <= {deadline})",
    )


def quota_usage(calls: DataFrame, quota: int = HOURLY_QUOTA) -> DataFrame:
    """Report API calls by outcome and peak rolling-hour usage, per account and day.

    ``calls`` holds classified responses. Each emits a +1 event and a -1 event an hour later, so
    usage is a running sum. The sum is computed within each minute and then across minutes, which
    avoids skew by spreading even the busiest account over many tasks.
    """
    count_exprs = {
        name: f"sum({name})" for name in ("calls", "throttled", "other_errors")
    }
    events = calls.selectExpr(
        "account_id",
        f"""stack(2,
            fetched_at, 1, 1, int(reply = 'retry'), int(reply = 'fatal' AND http_status != 200),
            {add_hours("fetched_at", 1)}, -1, 0, 0, 0
        ) AS (at, step, calls, throttled, other_errors)""",
    )
    timestamp_totals = with_columns(
        aggregate_by(events, ["account_id", "at"], step="sum(step)", **count_exprs),
        minute=time_bucket("at", 60),
        date=utc_date("at"),
    )
    minute_totals = aggregate_by(
        with_columns(
            timestamp_totals,
            rise="sum(step) OVER (PARTITION BY account_id, minute ORDER BY at)",
        ),
        ["account_id", "minute", "date"],
        step="sum(step)",
        rise="max(IF(calls > 0, rise, NULL))",
        **count_exprs,
    )
    peak_usage_expr = (
        "sum(step) OVER (PARTITION BY account_id ORDER BY minute) - step + rise"
    )
    return aggregate_by(
        with_columns(minute_totals, load=peak_usage_expr).filter("calls > 0"),
        ["account_id", "date"],
        **count_exprs,
        peak_hour_calls="max(load)",
        over_quota=f"max(load) > {quota}",
    )


def coverage_gaps(
    batch_results: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the date ranges to backfill for each account: those not covered by an accepted batch.

    A batch covers the ``lookback_days`` before its run date. Only dates from the account's first
    run date to the day before its last are considered.
    """
    account_window = "PARTITION BY platform, account_id"
    run_days = aggregate_by(
        with_columns(batch_results, day=utc_date("extracted_at")),
        ["platform", "account_id", "day"],
        accepted="any(accepted)",
    )
    # Gap boundaries are run dates with an accepted batch, plus the account's first and last.
    bounds = with_columns(
        run_days,
        is_bound=f"day IN (min(day) OVER ({account_window}), max(day) OVER ({account_window}))",
    ).filter("accepted OR is_bound")
    gaps = bounds.selectExpr(
        "platform",
        "account_id",
        f"lag(day) OVER ({account_window} ORDER BY day) AS gap_start",
        f"date_sub(day, IF(accepted, {lookback_days}, 0) + 1) AS gap_end",
    )
    return with_columns(
        gaps.filter("gap_start <= gap_end"), days="datediff(gap_end, gap_start) + 1"
    )
