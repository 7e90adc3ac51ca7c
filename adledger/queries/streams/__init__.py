"""Queries that stream the input tables until all data is processed, then return the result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adledger.operators.platforms import FACEBOOK
from adledger.operators.records import filter_by_platform
from adledger.plans.spend_fact import SpendFact
from adledger.queries.inputs import AS_OF, Inputs
from adledger.session import new_scratch_path
from adledger.sources.archive import RawArchive
from adledger.sources.warehouse import Warehouse
from adledger.streaming import ads, alerts, leads


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the Facebook batches, stream the archive into the spend fact table, and return it."""
    archive = RawArchive(spark, new_scratch_path(spark, "archive"))
    warehouse = Warehouse.empty(spark)
    archive.append(
        filter_by_platform(Inputs(spark, data_dir).table("archive_records"), FACEBOOK)
    )
    ads.refresh_from_archive(archive, warehouse, [FACEBOOK]).awaitTermination()
    return SpendFact(warehouse).read()


def stream_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming Facebook records, quarantine invalid ones, and count errors per day."""
    records = Inputs(spark, data_dir).record_stream()
    warehouse = Warehouse.empty(spark)
    ads.watch_records(records, warehouse, [FACEBOOK]).awaitTermination()
    return ads.daily_outcomes(warehouse).drop("platform")


def stream_form_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming forms per day and campaign, handling late and duplicate deliveries."""
    forms = Inputs(spark, data_dir).stream("platform_leads")
    warehouse = Warehouse.empty(spark)
    leads.count_forms(forms, warehouse).awaitTermination()
    return warehouse.table("form_leads_daily").read()


def stream_crm_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each lead's latest cleaned state from a stream of CRM exports."""
    exports = Inputs(spark, data_dir).stream("crm_leads")
    warehouse = Warehouse.empty(spark)
    leads.track_leads(exports, warehouse).awaitTermination()
    return leads.tracked_leads(warehouse).read()


def stream_lead_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the form stream to the CRM export stream and measure each form's sync latency."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.empty(spark)
    forms = inputs.stream("platform_leads")
    exports = inputs.stream("crm_leads")
    leads.match_forms(forms, exports, warehouse).awaitTermination()
    return warehouse.table("form_matches").read()


def stream_stale_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream the run log and return every period in which a job had no recent successful run."""
    runs = Inputs(spark, data_dir).stream("run_history")
    warehouse = Warehouse.empty(spark)
    alerts.watch_runs(runs, warehouse).awaitTermination()
    return alerts.stale_periods(warehouse, as_of)
