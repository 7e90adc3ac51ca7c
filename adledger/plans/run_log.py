"""The append-only log of job runs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from adledger.functions.identifiers import archive_key
from adledger.functions.sql import literal, is_in
from adledger.functions.times import utc_date, whole_seconds_between
from adledger.operators.relational import with_columns
from adledger.sources.warehouse import Warehouse

STATUSES = ("running", "success", "failed", "skipped")

_RUN_KEY = ("dag_id", "platform", "account_id", "started_at", "status")
_DEFAULTS = {
    "account_id": "string(NULL)",
    "rows_extracted": "0",
    "rows_loaded": "0",
    "archive_key": "string(NULL)",
    "error_message": "string(NULL)",
    "finished_at": "greatest(current_timestamp(), started_at)",
}

log = logging.getLogger(__name__)


def record_runs(warehouse: Warehouse, runs: DataFrame) -> None:
    """Append the runs that are not logged yet. An unknown status fails the write.

    ``runs`` requires ``dag_id``, ``platform``, ``started_at`` and ``status``. Row counts default to
    0 and ``finished_at`` to the current time. A run that failed and then succeeded keeps both rows.
    """
    missing_columns = {
        column: value
        for column, value in _DEFAULTS.items()
        if column not in runs.columns
    }
    status_error_expr = (
        "raise_error(concat('Unknown run status: ', coalesce(status, 'null')))"
    )
    rows = with_columns(runs, **missing_columns).selectExpr(
        f"xxhash64({', '.join(_RUN_KEY)}) AS run_id",
        "dag_id",
        "platform",
        "account_id",
        f"{utc_date('started_at')} AS run_date",
        "started_at",
        "finished_at",
        f"{whole_seconds_between('started_at', 'finished_at')} AS duration_secs",
        f"IF({is_in('status', STATUSES)}, status, {status_error_expr}) AS status",
        "bigint(rows_extracted)",
        "bigint(rows_loaded)",
        "archive_key",
        "error_message",
    )
    warehouse.table("pipeline_runs").append_missing(rows, _RUN_KEY)


def build_batch_runs(
    batch_results: DataFrame, job: str, failure_reason: str | None = None
) -> DataFrame:
    """Build one run log row per validated batch.

    ``failure_reason``, if given, explains why the accepted batches were not loaded either.
    """
    rejection_expr = """format_string(
        'rejected: %d invalid records, %d with more clicks than impressions, '
        '%d keys under several names', rows_invalid, rows_over_clicked, conflicting_keys)"""
    error_expr = f"IF(accepted, {literal(failure_reason) if failure_reason else 'NULL'}, {rejection_expr})"
    return with_columns(batch_results, error_message=error_expr).selectExpr(
        f"concat(platform, {literal(f'_{job}')}) AS dag_id",
        "platform",
        "account_id",
        "extracted_at AS started_at",
        "IF(error_message IS NULL, 'success', 'failed') AS status",
        "rows_extracted",
        "IF(error_message IS NULL, rows_extracted, 0) AS rows_loaded",
        f"{archive_key('platform', 'extracted_at')} AS archive_key",
        "error_message",
    )


@dataclass
class Run:
    """A single job run, whose row counts are updated as the job progresses."""

    dag_id: str
    platform: str
    started_at: datetime
    rows_extracted: int = 0
    rows_loaded: int = 0

    def record(self, warehouse: Warehouse, error: BaseException | None = None) -> None:
        """Log the run as a success or, given an error, as a failure."""
        values = {**vars(self), "status": "failed" if error else "success"}
        if error:
            log.error("%s failed", self.dag_id, exc_info=error)
            values["error_message"] = f"{type(error).__name__}: {error}"
        select_list = ", ".join(
            f"{literal(value)} AS {column}" for column, value in values.items()
        )
        record_runs(warehouse, warehouse.spark.sql(f"SELECT {select_list}"))


@contextmanager
def logged_run(
    warehouse: Warehouse, dag_id: str, platform: str, as_of: datetime
) -> Iterator[Run]:
    """Log the enclosed block as one run, recording and re-raising any exception."""
    run = Run(dag_id, platform, as_of)
    try:
        yield run
    except Exception as error:
        run.record(warehouse, error)
        raise
    run.record(warehouse)
