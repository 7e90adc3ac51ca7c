"""End-to-end jobs that extract from a paginated source, archive the data and load the spend fact.

A failed, invalid or rejected pull is not loaded and does not block other pulls. Each pull gets one
row in the run log, and the returned report counts those not loaded in ``unloaded``. Every step is
idempotent, so an interrupted job can be rerun.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from adledger.functions.times import utc_date
from adledger.operators.batches import BATCH_KEY, get_accepted_totals
from adledger.operators.platforms import FACEBOOK
from adledger.operators.records import validate
from adledger.operators.relational import (
    broadcast_if_small,
    with_columns,
    lookup_join,
    semi_join,
)
from adledger.plans.extraction import archive_ads, build_pull_runs
from adledger.plans.quality import QualityReport
from adledger.plans.refresh import refresh
from adledger.plans.run_log import build_batch_runs, record_runs
from adledger.plans.spend_fact import SpendFact, restate_offices
from adledger.session import materialize
from adledger.settings import LOOKBACK_DAYS
from adledger.sources.archive import RawArchive
from adledger.sources.paging import PULL_KEY, Source, build_daily_pulls
from adledger.sources.warehouse import Warehouse, validate_offices


@dataclass(frozen=True)
class _Extracted:
    """An extraction's pull report and the archived records of its successful pulls."""

    report: DataFrame
    records: DataFrame
    failed: int

    @classmethod
    def of(cls, responses: DataFrame, archive: RawArchive) -> "_Extracted":
        report = archive_ads(responses, archive)
        run_date = utc_date("run_at")
        first_day, last_day, failed_count = report.selectExpr(
            f"min({run_date})", f"max({run_date})", "count_if(status != 'success')"
        ).first()
        successful_keys = with_columns(
            report.filter("status = 'success'"), extracted_at="run_at"
        ).selectExpr(*BATCH_KEY)
        archived = archive.read(first_day, last_day, [FACEBOOK.name])
        return cls(
            report,
            semi_join(archived, broadcast_if_small(successful_keys), BATCH_KEY),
            failed_count,
        )

    def runs(self, batch_runs: DataFrame, job: str) -> DataFrame:
        """Build one run log row per pull, with its extraction error or else its load error."""
        load_errors = batch_runs.selectExpr(
            "account_id", "started_at AS run_at", "error_message AS refusal"
        )
        joined = lookup_join(self.report, load_errors, PULL_KEY)
        return build_pull_runs(
            with_columns(joined, error_message="coalesce(error_message, refusal)"), job
        )


def run_daily_pipeline(
    source: Source,
    runs: DataFrame,
    archive: RawArchive,
    warehouse: Warehouse,
    as_of: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    offices: Sequence[str] | None = None,
) -> QualityReport:
    """Pull the lookback window per ``account_id`` and ``run_at`` in ``runs``, and refresh the fact.

    If ``offices`` differ from the warehouse's, they replace them and stored history is restated.
    """
    if offices and validate_offices(offices) != warehouse.offices():
        if SpendFact(warehouse).table.exists():
            restate_offices(warehouse, offices, as_of)
        else:
            warehouse.set_offices(offices)
    extraction = _Extracted.of(source(build_daily_pulls(runs, lookback_days)), archive)
    report = refresh(
        extraction.records,
        warehouse,
        as_of,
        [FACEBOOK],
        lookback_days=lookback_days,
        logged_as=lambda batch_runs: extraction.runs(batch_runs, "daily"),
    )
    return replace(report, unloaded=report.unloaded + extraction.failed)


def backfill(
    source: Source,
    pulls: DataFrame,
    archive: RawArchive,
    warehouse: Warehouse,
    as_of: datetime,
) -> QualityReport:
    """Fetch each pull's date range, with no lookback limit, and replace the matching fact rows.

    All of a pull's records are validated, but only those within its date range are loaded.
    """
    pulls = materialize(pulls)
    fact = SpendFact(warehouse)
    extraction = _Extracted.of(source(pulls), archive)
    batch_totals, quality_gate = get_accepted_totals(validate(extraction.records))
    totals_with_range = lookup_join(
        with_columns(batch_totals, run_at="extracted_at"), pulls, PULL_KEY
    )

    def log_runs(failure_reason: str | None = None) -> None:
        batch_runs = build_batch_runs(quality_gate.verdicts, "backfill", failure_reason)
        record_runs(warehouse, extraction.runs(batch_runs, "backfill"))

    try:
        fact.correct(totals_with_range.filter("date BETWEEN start_date AND end_date"))
    except Exception as error:
        log_runs(f"{type(error).__name__}: {error}")
        raise
    log_runs()
    report = fact.check(as_of).store(warehouse)
    return replace(report, unloaded=extraction.failed + quality_gate.rejected_count)
