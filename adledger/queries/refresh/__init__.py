"""Queries that load archived batches into the warehouse and track restatements."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from adledger.functions.sql import literal
from adledger.operators.platforms import ALL_PLATFORMS, FACEBOOK
from adledger.operators.relational import with_columns
from adledger.plans import refresh as jobs
from adledger.plans.from_source import backfill, run_daily_pipeline
from adledger.plans.run_log import build_batch_runs, record_runs
from adledger.plans.spend_fact import SpendFact
from adledger.queries.inputs import AS_OF, Inputs
from adledger.reports import restatements
from adledger.session import new_scratch_path
from adledger.sources.archive import RawArchive
from adledger.sources.paging import PULL_KEY, create_replay_source
from adledger.sources.warehouse import Warehouse


def end_to_end_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Archive, stage and load all recorded pulls, and return the spend fact."""
    responses = Inputs(spark, data_dir).responses()
    warehouse = Warehouse.empty(spark)
    archive = RawArchive(spark, new_scratch_path(spark, "archive"))
    run_daily_pipeline(
        create_replay_source(responses),
        responses.selectExpr(*PULL_KEY),
        archive,
        warehouse,
        as_of,
    )
    return SpendFact(warehouse).read()


def spend_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2026, 1, 1),
    end_date: date = date(2026, 3, 23),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the spend fact from staged ads, backfill a date range, and return the updated fact."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.empty(spark)
    SpendFact(warehouse).merge_load(inputs.staged_ads(), as_of)
    pull_keys = inputs.responses().selectExpr(*PULL_KEY).distinct()
    pulls = with_columns(
        pull_keys, start_date=literal(start_date), end_date=literal(end_date)
    )
    archive = RawArchive(spark, new_scratch_path(spark, "archive"))
    backfill(create_replay_source(inputs.responses()), pulls, archive, warehouse, as_of)
    return SpendFact(warehouse).read()


def daily_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the daily job on all archived Facebook data, and return the stored spend fact."""
    warehouse = Warehouse.empty(spark)
    jobs.refresh(Inputs(spark, data_dir).records(), warehouse, as_of, [FACEBOOK])
    return SpendFact(warehouse).read()


def multi_platform_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the daily job for all ad platforms, and return the combined spend fact."""
    warehouse = Warehouse.empty(spark)
    jobs.refresh(Inputs(spark, data_dir).records(), warehouse, as_of, ALL_PLATFORMS)
    return SpendFact(warehouse).read()


def load_staging(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load each Facebook account's latest valid batch, and return the stored staging table."""
    warehouse = Warehouse.empty(spark)
    jobs.load_staging(Inputs(spark, data_dir).records(), warehouse, FACEBOOK, as_of)
    return warehouse.staging(FACEBOOK.name).read().drop("platform", "extracted_at")


def raw_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the Facebook spend fact from the full archive, and return the stored table."""
    warehouse = Warehouse.empty(spark)
    jobs.replay(Inputs(spark, data_dir).records(), warehouse, [FACEBOOK])
    return SpendFact(warehouse).read()


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each Facebook batch load as a success or failure, and return the stored run log."""
    warehouse = Warehouse.empty(spark)
    record_runs(
        warehouse,
        build_batch_runs(Inputs(spark, data_dir).facebook_verdicts(), "daily"),
    )
    run_columns = ("account_id", "started_at", "platform", "run_date", "status")
    result_columns = (
        "rows_extracted",
        "rows_loaded",
        "archive_key",
        "error_message",
        "finished_at",
    )
    return (
        warehouse.table("pipeline_runs")
        .read()
        .selectExpr(*run_columns, *result_columns)
    )


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each Facebook ad set's daily metrics, to audit report changes."""
    batch_totals = Inputs(spark, data_dir).facebook_statements()
    return restatements.restatement_history(batch_totals).drop("platform")


def attribution_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of a day's final Facebook leads and spend reported after 0 to 7 days."""
    return restatements.maturity(Inputs(spark, data_dir).facebook_statements())


def late_leads_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final leads and cost per lead for recent days with late-arriving conversions."""
    return restatements.nowcast(Inputs(spark, data_dir).facebook_statements()).drop(
        "platform"
    )
