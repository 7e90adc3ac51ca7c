"""Jobs that load archived batches into the spend fact: daily refresh, staging load and replay."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from adledger.functions.sql import literal, is_in
from adledger.functions.times import in_date_range
from adledger.operators.batches import (
    BATCH_KEY,
    TYPED_COLUMNS,
    BatchQualityGate,
    get_accepted_totals,
    drop_late_by_run_day,
    get_latest_valid_batches,
)
from adledger.operators.checks import Check, run_checks, staging_checks
from adledger.operators.platforms import ALL_PLATFORMS, STAGING_COLUMNS, Platform
from adledger.operators.records import filter_by_platform, validate_all
from adledger.operators.relational import union_all
from adledger.operators.spend import stage_ads
from adledger.plans.quality import QualityReport, merge_reports, evaluate_checks
from adledger.plans.run_log import Run, build_batch_runs, record_runs
from adledger.plans.spend_fact import SpendFact
from adledger.session import map_concurrently, observe_metrics, run_concurrently
from adledger.settings import PLATFORMS
from adledger.sources.tables import PlatformPartitions, split_by_platform
from adledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RefreshFailed(RuntimeError):
    """Raised when the platforms in ``reasons`` failed to load. All other platforms were loaded."""

    def __init__(self, reasons: dict[str, str]):
        self.reasons = reasons
        super().__init__(
            "; ".join(f"{name}: {reason}" for name, reason in reasons.items())
        )


@dataclass(frozen=True, eq=False)
class _ValidationResult:
    """Typed records, accepted batch totals and the batch quality gate for a set of platforms."""

    typed: PlatformPartitions
    statements: DataFrame
    gate: BatchQualityGate


@dataclass(frozen=True)
class _StagedLoad:
    """One platform's load after its staging table has been written and checked."""

    platform: Platform
    judged: _ValidationResult
    tests: QualityReport

    @property
    def runs(self) -> DataFrame:
        batch_results = filter_by_platform(self.judged.gate.verdicts, self.platform)
        return build_batch_runs(batch_results, "daily", self.held_back)

    @property
    def held_back(self) -> str | None:
        return (
            None
            if self.tests.passed
            else f"tests failed: {', '.join(self.tests.failures)}"
        )


def _overwrite_staging(
    warehouse: Warehouse, platform: Platform, rows: DataFrame, as_of: datetime
) -> int:
    rows = rows.selectExpr(
        *BATCH_KEY, *STAGING_COLUMNS, f"{literal(as_of)} AS loaded_at"
    )
    rows, get_metrics = observe_metrics(rows, rows="count(*)")
    warehouse.staging(platform.name).overwrite(rows)
    row_count = get_metrics()["rows"]
    log.info("Loaded %d rows into the %s staging table", row_count, platform.name)
    return row_count


def load_staging(
    records: DataFrame, warehouse: Warehouse, platform: Platform, as_of: datetime
) -> int:
    """Overwrite a staging table with each account's latest valid batch and return the row count."""
    return _overwrite_staging(
        warehouse, platform, get_latest_valid_batches(records, platform), as_of
    )


def refresh(
    records: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    platforms: Sequence[Platform] = ALL_PLATFORMS,
    first_day: date | None = None,
    last_day: date | None = None,
    lookback_days: int | None = None,
    extra_checks: Sequence[Check] = (),
    logged_as: Callable[[DataFrame], DataFrame] = lambda runs: runs,
) -> QualityReport:
    """Run the daily job: load archived ``records`` for a range of run dates into the spend fact.

    Records are scanned and aggregated once, then each platform is staged and checked independently.
    A rejected batch is logged and counted as ``unloaded``. A platform that raises or fails a
    staging check is skipped, and :class:`RefreshFailed` is raised once the others are loaded. The
    whole fact is checked afterwards, but failures do not roll back the load.

    Multiple days are processed in one pass, with the same result as loading them sequentially.
    ``lookback_days`` overrides each platform's setting, and ``logged_as`` can transform the run log
    rows before they are written.
    """
    if lookback_days is not None:
        platforms = [
            replace(platform, lookback_days=lookback_days) for platform in platforms
        ]
    records = records.filter(in_date_range("extracted_at", first_day, last_day))
    shared_validation = None
    if len(platforms) > 1:
        try:
            shared_validation = _validate_batches(records, platforms)
        except Exception:
            log.exception("Reading each platform by itself, to find the one at fault")

    def validate_and_stage(platform: Platform) -> _StagedLoad:
        validation = shared_validation or _validate_batches(records, [platform])
        return _stage_platform(validation, warehouse, as_of, extra_checks, platform)

    loads, failure_reasons = [], {}
    for platform, future in zip(
        platforms, map_concurrently(warehouse.spark, validate_and_stage, platforms)
    ):
        if error := future.exception():
            _log_failure(warehouse, platform, as_of, error)
            failure_reasons[platform.name] = str(error)
        else:
            loads.append(future.result())
    if not loads:
        raise RefreshFailed(failure_reasons)

    reports = [load.tests for load in loads]
    if passed_loads := [load for load in loads if not load.held_back]:
        reports.append(_merge_into_fact(passed_loads, warehouse, as_of))
    runs = logged_as(union_all(load.runs for load in loads))
    report, _ = run_concurrently(
        warehouse.spark,
        partial(merge_reports(reports).store, warehouse),
        partial(record_runs, warehouse, runs),
    )
    failure_reasons |= {
        load.platform.name: load.held_back for load in loads if load.held_back
    }
    if failure_reasons:
        raise RefreshFailed(failure_reasons)
    validations = {load.judged for load in loads}
    return replace(
        report,
        unloaded=sum(validation.gate.rejected_count for validation in validations),
    )


def _validate_batches(
    records: DataFrame, platforms: Sequence[Platform]
) -> _ValidationResult:
    partitions = split_by_platform(
        validate_all(records, platforms).selectExpr(*TYPED_COLUMNS)
    )
    return _ValidationResult(partitions, *get_accepted_totals(partitions.rows))


def _stage_platform(
    validation: _ValidationResult,
    warehouse: Warehouse,
    as_of: datetime,
    extra_checks: Sequence[Check],
    platform: Platform,
) -> _StagedLoad:
    accepted_rows = validation.gate.admit(validation.typed.of(platform.name))
    _overwrite_staging(warehouse, platform, accepted_rows, as_of)
    rows = warehouse.staging(platform.name).read()
    checks = [*staging_checks([platform.name]), *extra_checks]
    report = evaluate_checks(
        run_checks(stage_ads(rows), f"stg_{platform.name}_ads", checks, as_of)
    )
    return _StagedLoad(platform, validation, report)


def _merge_into_fact(
    loads: Sequence[_StagedLoad], warehouse: Warehouse, as_of: datetime
) -> QualityReport:
    fact = SpendFact(warehouse)
    lookback_days = {load.platform.name: load.platform.lookback_days for load in loads}
    batch_totals = union_all(
        validation.statements for validation in {load.judged for load in loads}
    )
    batch_totals = batch_totals.filter(is_in("platform", lookback_days))
    try:
        fact.merge_batches(
            drop_late_by_run_day(batch_totals, fact.marks(), lookback_days)
        )
    except Exception as error:
        for load in loads:
            _log_failure(warehouse, load.platform, as_of, error)
        raise
    return fact.check(as_of, sorted({*PLATFORMS, *lookback_days}))


def _log_failure(
    warehouse: Warehouse, platform: Platform, as_of: datetime, error: BaseException
) -> None:
    Run(f"{platform.name}_daily", platform.name, as_of).record(warehouse, error)


def replay(
    records: DataFrame,
    warehouse: Warehouse,
    platforms: Sequence[Platform] = ALL_PLATFORMS,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Rebuild the spend fact from archived ``records`` using current rules and no lookback limit.

    Without a run date range, the platforms' rows are replaced entirely. With one, batches in that
    range are merged in and never overwrite newer ones. Returns the validation results for the
    rejected batches.
    """
    records = records.filter(in_date_range("extracted_at", first_day, last_day))
    batch_totals, quality_gate = get_accepted_totals(validate_all(records, platforms))
    if quality_gate.rejected_count:
        log.warning("The replay rejected %d batches", quality_gate.rejected_count)
    fact = SpendFact(warehouse)
    if first_day or last_day:
        fact.merge_batches(batch_totals)
    elif fact.table.exists() and batch_totals.isEmpty():
        raise ValueError(
            "No batch was accepted, so rebuilding would only erase the spend fact"
        )
    else:
        fact.rebuild(batch_totals, [platform.name for platform in platforms])
    return quality_gate.rejected
