"""Queries that build the CRM models: leads, persons, counselors and contracts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from adledger.operators.changes import diff_by_key
from adledger.operators.counselors import counselor_dimension, with_counselor_office
from adledger.operators.crm_facts import build_contract_fact
from adledger.operators.leads import reconcile
from adledger.operators.persons import (
    IDENTITY_COLUMNS,
    assign_persons,
    find_placeholder_contacts,
    nullify_contacts,
)
from adledger.plans.crm_load import load_leads, load_transfers
from adledger.queries.inputs import AS_OF, Inputs
from adledger.session import materialize
from adledger.settings import MAX_LEADS_PER_CONTACT
from adledger.sources.warehouse import Warehouse


def _write_and_read(table_name: str, df: DataFrame) -> DataFrame:
    table = Warehouse.empty(df.sparkSession).table(table_name)
    table.sync(df)
    return table.read()


def stg_crm_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest export of each lead, with contact details normalized for matching."""
    return Inputs(spark, data_dir).leads()


def lead_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lead to a person by matching on phone number or email."""
    resolved = assign_persons(
        Inputs(spark, data_dir).leads().selectExpr(*IDENTITY_COLUMNS)
    )
    return resolved.selectExpr("lead_id", "person_id", "is_survivor", "lead_count")


def lead_dedup_without_placeholders(
    spark: SparkSession, data_dir: str, max_leads: int = MAX_LEADS_PER_CONTACT
) -> DataFrame:
    """Resolve leads to persons, ignoring phones and emails on more than ``max_leads`` leads."""
    leads = materialize(Inputs(spark, data_dir).leads().selectExpr(*IDENTITY_COLUMNS))
    resolved = assign_persons(
        nullify_contacts(leads, find_placeholder_contacts(leads, max_leads))
    )
    return resolved.selectExpr("lead_id", "person_id", "is_survivor", "lead_count")


def lead_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each lead to a campaign by form or landing page, defaulting to organic."""
    inputs = Inputs(spark, data_dir)
    attributed = inputs.credited(inputs.leads())
    return attributed.selectExpr("lead_id", "source_type", "platform", "campaign_id")


def leads_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile platform forms with CRM leads, keeping unmatched rows from both sides."""
    inputs = Inputs(spark, data_dir)
    return reconcile(inputs.table("platform_leads"), inputs.leads())


def dim_counselor_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 counselor dimension, with one version per office assignment."""
    return counselor_dimension(Inputs(spark, data_dir).table("counselor_history"))


def dim_counselor_apply(
    spark: SparkSession,
    data_dir: str,
    last_load: datetime = datetime(2026, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Load the dimension as of ``last_load``, merge later records, and label the changes."""
    history = Inputs(spark, data_dir).table("counselor_history")
    warehouse = Warehouse.empty(spark)
    dimension = warehouse.table("dim_counselor_scd2")
    load_transfers(history, warehouse, until=last_load)
    before = materialize(dimension.read())
    load_transfers(history, warehouse, since=last_load)
    changes = diff_by_key(before, dimension.read(), ["counselor_id", "valid_from"])
    labels = {"inserted": "new", "updated": "changed"}
    return changes.filter("change != 'deleted'").replace(labels, subset="change")


def counselor_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead with its counselor's current office and office as of lead creation."""
    inputs = Inputs(spark, data_dir)
    leads = inputs.leads().selectExpr("lead_id", "counselor_id", "created_at")
    return with_counselor_office(leads, inputs.postings())


def fct_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per person, with source, campaign, counselor and office."""
    inputs = Inputs(spark, data_dir)
    return _write_and_read("fct_leads", inputs.lead_fact(inputs.survivors()))


def fct_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return signed contracts, enriched with each person's campaign and office."""
    inputs = Inputs(spark, data_dir)
    survivors, contracts = inputs.survivors_and_contracts()
    return _write_and_read(
        "fct_contracts", build_contract_fact(contracts, inputs.lead_fact(survivors))
    )


def crm_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    last_load: datetime = datetime(2026, 3, 1, tzinfo=UTC),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the lead fact as of ``last_load``, merge later exports, and return the diff."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.empty(spark)
    tables = [
        *map(inputs.table, ("crm_leads", "platform_leads", "raw_ads")),
        inputs.postings(),
    ]
    fact = warehouse.table("fct_leads")
    load_leads(*tables, warehouse, last_load, until=last_load)
    before = materialize(fact.read())
    load_leads(*tables, warehouse, as_of, since=last_load)
    return diff_by_key(before, fact.read(), ["lead_id"])
