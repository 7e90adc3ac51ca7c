"""Run data quality checks within jobs and store their results."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from adledger.operators.checks import (
    SOURCE_CHECKS,
    fact_checks,
    run_checks,
    staging_checks,
)
from adledger.operators.relational import union_all
from adledger.session import materialize_with_metrics
from adledger.settings import OFFICES
from adledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityReport:
    """The results of all data quality checks, with a message for each failure."""

    verdicts: DataFrame
    failures: list[str]
    # Number of pulls or batches that the job could not load.
    unloaded: int = 0

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failures

    def store(self, warehouse: Warehouse) -> "QualityReport":
        """Append the check results to the data quality log."""
        warehouse.table("data_quality_log").append(self.verdicts)
        return self


def merge_reports(reports: Sequence[QualityReport]) -> QualityReport:
    """Combine the check results and failures of several reports into one."""
    check_results = union_all(report.verdicts for report in reports)
    return QualityReport(
        check_results, [failure for report in reports for failure in report.failures]
    )


def evaluate_checks(*check_results: DataFrame) -> QualityReport:
    """Materialize :func:`run_checks` results and log a warning for each failure."""
    message_expr = "format_string('%s.%s (%d)', table_name, test_name, row_count)"
    materialized, metrics = materialize_with_metrics(
        union_all(check_results),
        failures=f"collect_set(IF(status = 'fail', {message_expr}, NULL))",
    )
    report = QualityReport(materialized, sorted(metrics["failures"]))
    for failure in report.failures:
        log.warning("Data test failed: %s", failure)
    return report


def check_ad_models(
    raw_ads: DataFrame,
    staged_ads: DataFrame,
    fact: DataFrame | None,
    as_of: datetime,
    offices: Sequence[str] = OFFICES,
) -> QualityReport:
    """Run the standard checks on the source, the staging model and, if it is built, the fact."""
    suites = [
        (raw_ads, "raw_ads", SOURCE_CHECKS),
        (staged_ads, "stg_ads", staging_checks()),
        (fact, "fct_ad_spend", fact_checks(offices=offices)),
    ]
    return evaluate_checks(
        *(run_checks(*suite, as_of) for suite in suites if suite[0] is not None)
    )
