"""Queries for data quality checks and pipeline monitoring."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from adledger.functions.sql import literal
from adledger.operators.checks import get_failing_rows, staging_checks
from adledger.operators.relational import with_columns, union_all
from adledger.operators.spend import METRICS, resolve_offices
from adledger.plans.quality import check_ad_models
from adledger.queries.inputs import AS_OF, Inputs
from adledger.reports import data_quality, operations
from adledger.settings import CRM, PLATFORMS
from adledger.sources.warehouse import Warehouse


def quality_log(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the standard checks on the source, staging and fact tables, and return the stored log."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.empty(spark)
    models = (inputs.table("raw_ads"), inputs.staged_ads(), inputs.spend_fact(as_of))
    check_ad_models(*models, as_of).store(warehouse)
    return warehouse.table("data_quality_log").read()


def check_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw ad row and failed check, before cleaning masks the failure."""
    failures = get_failing_rows(
        Inputs(spark, data_dir).table("raw_ads"), staging_checks()
    )
    id_columns = ("platform", "campaign_id", "ad_set_id", "ad_id")
    return failures.selectExpr("test_name", *id_columns, "date", *METRICS)


def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the spend fact."""
    return data_quality.find_duplicate_keys(Inputs(spark, data_dir).spend_fact())


def check_recency(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each feed's freshness status and the age of its latest row."""
    inputs = Inputs(spark, data_dir)
    exports = with_columns(inputs.table("crm_leads"), platform=literal(CRM))
    feeds = {
        "raw_ads": (inputs.table("raw_ads"), "loaded_at", PLATFORMS),
        "platform_leads": (inputs.table("platform_leads"), "submitted_at", PLATFORMS),
        "crm_leads": (exports, "exported_at", [CRM]),
    }
    return union_all(
        data_quality.feed_freshness(*feed, as_of).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name, feed in feeds.items()
    )


def check_reasonable_values(
    spark: SparkSession, data_dir: str, cpl_limit: Decimal = Decimal("100.00")
) -> DataFrame:
    """Return fact rows with no spend or an implausibly high cost per lead."""
    return data_quality.find_implausible_rows(
        Inputs(spark, data_dir).spend_fact(), cpl_limit
    )


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and fact spend by platform and month, breaking down differences by cause."""
    inputs = Inputs(spark, data_dir)
    return data_quality.reconcile_spend(inputs.table("raw_ads"), inputs.spend_fact())


def unknown_office_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of the spend fact with an unknown office, per platform."""
    return data_quality.unknown_office_share(Inputs(spark, data_dir).spend_fact())


def check_repeated_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overcount caused by duplicate ad-day rows, by platform and month."""
    return data_quality.summarize_duplicate_ads(
        Inputs(spark, data_dir).table("raw_ads")
    )


def unmapped_ad_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad sets with unallocated spend that need an entry in the office mapping."""
    inputs = Inputs(spark, data_dir)
    office_spend = resolve_offices(inputs.spend(), inputs.table("ad_set_offices"))
    return data_quality.unmapped_ad_sets(office_spend)


def last_updated(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each job's last run and last success times, and whether its data is stale."""
    return operations.last_updated(Inputs(spark, data_dir).table("run_history"), as_of)


def run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's duration in whole seconds."""
    runs = operations.with_duration(Inputs(spark, data_dir).table("run_history"))
    return runs.selectExpr("run_id", "dag_id", "status", "duration_secs")


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load status, volume and timeliness by platform and day."""
    return operations.daily_health(Inputs(spark, data_dir).table("run_history"))
