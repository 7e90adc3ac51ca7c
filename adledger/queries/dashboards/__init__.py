"""Queries for the marketing and sales dashboards."""

from pyspark.sql import DataFrame, SparkSession

from adledger.operators.counselors import with_counselor_office
from adledger.operators.crm_facts import build_contract_fact, with_contract_totals
from adledger.operators.leads import with_sync_status
from adledger.operators.persons import (
    IDENTITY_COLUMNS,
    assign_persons,
    deduplicate_leads,
)
from adledger.operators.spend import resolve_offices
from adledger.queries.inputs import Inputs
from adledger.reports import acquisition, sales, spend
from adledger.session import materialize


def cpl_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, reported leads, cost per lead and click-through rate per campaign."""
    return spend.cpl_by_campaign(Inputs(spark, data_dir).spend())


def rpt_office_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend metrics by office and month."""
    return spend.office_monthly(Inputs(spark, data_dir).spend())


def platform_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ad platforms by rate metrics and share of spend."""
    return spend.compare_platforms(Inputs(spark, data_dir).spend())


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend metrics by month, office and platform, with subtotals and a grand total."""
    return spend.executive_summary(Inputs(spark, data_dir).spend())


def top_campaigns_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five campaigns by spend for each office and month."""
    return spend.top_campaigns(Inputs(spark, data_dir).spend())


def spend_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's month-to-date spend with its budget prorated by day."""
    inputs = Inputs(spark, data_dir)
    return spend.pacing(inputs.spend(), inputs.table("campaign_budgets"))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's change in spend and leads from the previous calendar month."""
    return spend.month_over_month(Inputs(spark, data_dir).spend())


def spend_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily campaign spend, flagging spikes relative to the preceding week."""
    return spend.detect_spikes(Inputs(spark, data_dir).spend())


def crm_cpl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business-defined cost per lead (spend / distinct persons) by campaign and month."""
    inputs = Inputs(spark, data_dir)
    return acquisition.cpl_monthly(inputs.spend(), inputs.credited(inputs.survivors()))


def rpt_cpl_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare platform-reported and CRM cost per lead by day and platform."""
    inputs = Inputs(spark, data_dir)
    return acquisition.cpl_daily(inputs.spend(), inputs.credited(inputs.survivors()))


def lead_count_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each campaign's platform-to-CRM lead gap into unsynced forms and duplicates."""
    inputs = Inputs(spark, data_dir)
    forms = with_sync_status(inputs.table("platform_leads"), inputs.leads())
    leads = inputs.credited(assign_persons(inputs.leads()))
    return acquisition.lead_count_gap(inputs.spend(), forms, leads)


def campaign_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's spend with its attributed leads and signed contracts."""
    inputs = Inputs(spark, data_dir)
    persons = with_contract_totals(*inputs.survivors_and_contracts())
    return acquisition.campaign_return(inputs.spend(), inputs.credited(persons))


def office_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, distinct leads and signed contracts by office and month."""
    inputs = Inputs(spark, data_dir)
    survivors, contracts = inputs.survivors_and_contracts()
    persons = materialize(inputs.lead_fact(survivors))
    office_spend = resolve_offices(inputs.spend(), inputs.table("ad_set_offices"))
    return acquisition.office_scorecard(
        office_spend, persons, build_contract_fact(contracts, persons)
    )


def unattributed_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of persons with no campaign attribution, by office and month."""
    inputs = Inputs(spark, data_dir)
    return sales.unattributed_share(inputs.lead_fact(inputs.survivors()))


def lead_sync_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of form submissions synced to the CRM, by platform and day."""
    inputs = Inputs(spark, data_dir)
    return sales.sync_rate(
        with_sync_status(inputs.table("platform_leads"), inputs.leads())
    )


def speed_to_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of time to first contact per office, over deduplicated leads."""
    inputs = Inputs(spark, data_dir)
    leads = inputs.leads().selectExpr(
        *IDENTITY_COLUMNS, "first_contact_at", "counselor_id"
    )
    survivors = materialize(deduplicate_leads(leads).drop("phone", "email"))
    return sales.speed_to_lead(with_counselor_office(survivors, inputs.postings()))


def counselor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion metrics by counselor, attributed to their office as of lead creation."""
    inputs = Inputs(spark, data_dir)
    survivors, contracts = inputs.survivors_and_contracts()
    persons = with_counselor_office(survivors, inputs.postings())
    return sales.counselor_performance(with_contract_totals(persons, contracts))


def crm_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacted and signed persons in each monthly cohort, by office and source."""
    inputs = Inputs(spark, data_dir)
    survivors, contracts = inputs.survivors_and_contracts()
    return sales.funnel(with_contract_totals(inputs.lead_fact(survivors), contracts))
