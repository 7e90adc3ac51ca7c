"""Queries over recorded insights API and CRM responses."""

import logging

from pyspark.sql import DataFrame, SparkSession

from adledger.functions.json_values import fields_as_strings
from adledger.plans.extraction import extract_ads, extract_crm
from adledger.plans.run_log import record_runs
from adledger.queries.inputs import Inputs
from adledger.reports.operations import quota_usage
from adledger.session import materialize_with_metrics, new_scratch_path
from adledger.settings import LOOKBACK_DAYS
from adledger.sources.archive import RawArchive
from adledger.sources.paging import (
    PULL_KEY,
    classify_responses,
    flatten_pages,
    follow_cursors,
)
from adledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def paged_source(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the records of every complete pull, with their page and position.

    Failed pulls are written to the run log of ``warehouse`` (a new warehouse by default), and a
    warning reports its location.
    """
    warehouse = warehouse or Warehouse.empty(spark)
    pulls = follow_cursors(Inputs(spark, data_dir).responses())
    failed_runs = pulls.outcomes.filter("failure IS NOT NULL").selectExpr(
        "'facebook_extract' AS dag_id",
        "'facebook' AS platform",
        "account_id",
        "run_at AS started_at",
        "'failed' AS status",
        "failure AS error_message",
    )
    failed_runs, metrics = materialize_with_metrics(failed_runs, pulls="count(*)")
    if metrics["pulls"]:
        record_runs(warehouse, failed_runs)
        log.warning(
            "%d pulls failed; see the run log in %s", metrics["pulls"], warehouse.root
        )
    fields = fields_as_strings("element", ["ad_id", "date_start"])
    return pulls.records.selectExpr(
        "* EXCEPT (element)", *fields, "to_json(element) AS record"
    )


def failed_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pulls that need a retry, with the failed page and failure reason."""
    return follow_cursors(Inputs(spark, data_dir).responses()).outcomes.filter(
        "failure IS NOT NULL"
    )


def page_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all stored pages to one row per record, without following pagination cursors."""
    return flatten_pages(Inputs(spark, data_dir).responses()).selectExpr(
        "response_id",
        "position",
        "account_id",
        *fields_as_strings("element", ["campaign_id", "ad_id", "date_start", "spend"]),
        "to_json(element) AS record",
    )


def extract_and_archive(
    spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Run the extraction job, and report each pull's status, counts and archive key."""
    responses = Inputs(spark, data_dir).responses()
    archive = RawArchive(spark, new_scratch_path(spark, "archive"))
    report = extract_ads(responses, archive, Warehouse.empty(spark), lookback_days)
    result_columns = ("status", "rows_extracted", "rows_validated", "archive_key")
    return report.selectExpr(
        *PULL_KEY, "platform", "start_date", "end_date", *result_columns
    )


def crm_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive complete CRM pulls, log outages, and report each pull with its counts."""
    responses = Inputs(spark, data_dir).table("crm_responses")
    archive = RawArchive(spark, new_scratch_path(spark, "crm-archive"))
    return extract_crm(responses, archive, Warehouse.empty(spark))


def api_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total calls, throttled calls and peak hourly quota usage by account and day."""
    return quota_usage(classify_responses(Inputs(spark, data_dir).responses()))
