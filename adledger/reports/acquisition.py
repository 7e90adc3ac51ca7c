"""Acquisition reports that compare platform spend with CRM leads and contracts.

Platforms are the source of truth for spend, and the CRM for leads. ``persons`` is the lead fact
table, or any deduplicated leads with attribution. The sources are aggregated to a common grain and
never joined at row level, so leads and contracts cannot inflate spend through join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adledger.functions.ratios import cost_per, cast_money, ratio
from adledger.functions.times import utc_date, utc_month
from adledger.operators.campaigns import CAMPAIGN_KEY
from adledger.operators.relational import add_up, with_columns
from adledger.reports.spend import with_month


def _filter_attributed(df: DataFrame) -> DataFrame:
    return df.filter("campaign_id IS NOT NULL")


def _compute_platform_and_crm_cpl(
    spend: DataFrame, persons: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    totals = add_up(
        group_cols,
        spend.selectExpr(*group_cols, "spend", "leads AS reported_leads"),
        _filter_attributed(persons).selectExpr(*group_cols, "1 AS crm_leads"),
    )
    return with_columns(
        with_columns(totals, spend=cast_money("spend")),
        platform_cpl=cost_per("spend", "reported_leads"),
        crm_cpl=cost_per("spend", "crm_leads"),
    )


def cpl_daily(spend: DataFrame, persons: DataFrame) -> DataFrame:
    """Compute cost per platform-reported lead and per unique CRM lead, by day and platform."""
    return _compute_platform_and_crm_cpl(
        spend, with_columns(persons, date=utc_date("created_at")), ["date", "platform"]
    )


def cpl_monthly(spend: DataFrame, persons: DataFrame) -> DataFrame:
    """Compute cost per platform-reported lead and per unique CRM lead, by month and campaign."""
    persons = with_columns(persons, month=utc_month("created_at"))
    return _compute_platform_and_crm_cpl(
        with_month(spend), persons, ["month", *CAMPAIGN_KEY]
    )


def lead_count_gap(spend: DataFrame, forms: DataFrame, leads: DataFrame) -> DataFrame:
    """Reconcile reported and CRM lead counts per campaign, showing unsynced forms and duplicates.

    ``forms`` must have ``is_synced``. ``leads`` holds all leads after attribution, including
    duplicates, and must have ``is_survivor``.
    """
    totals = add_up(
        CAMPAIGN_KEY,
        _filter_attributed(spend).selectExpr(*CAMPAIGN_KEY, "leads AS reported_leads"),
        _filter_attributed(forms).selectExpr(
            *CAMPAIGN_KEY, "1 AS form_leads", "int(NOT is_synced) AS unsynced_forms"
        ),
        _filter_attributed(leads).selectExpr(
            *CAMPAIGN_KEY,
            "1 AS crm_entries",
            "int(NOT is_survivor) AS duplicates",
            "int(is_survivor) AS crm_leads",
        ),
    )
    return with_columns(totals, gap="reported_leads - crm_leads")


def campaign_return(spend: DataFrame, persons: DataFrame) -> DataFrame:
    """Compute cost per contract and ROAS by campaign. ``persons`` must include contract totals."""
    totals = add_up(
        CAMPAIGN_KEY,
        _filter_attributed(spend).selectExpr(*CAMPAIGN_KEY, "spend"),
        _filter_attributed(persons).selectExpr(
            *CAMPAIGN_KEY, "1 AS crm_leads", "contracts", "contract_value"
        ),
    )
    return with_columns(
        with_columns(
            totals,
            spend=cast_money("spend"),
            contract_value=cast_money("contract_value"),
        ),
        cost_per_contract=cost_per("spend", "contracts"),
        return_on_spend=ratio("contract_value", "spend"),
    )


def office_scorecard(
    spend: DataFrame, persons: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Summarize spend, unique leads, signed contracts and cost per paid lead by office and month."""
    group_cols = ["office", "month"]
    totals = add_up(
        group_cols,
        with_month(spend).selectExpr(*group_cols, "spend"),
        with_columns(persons, month=utc_month("created_at")).selectExpr(
            *group_cols, "1 AS crm_leads", "int(source_type != 'organic') AS paid_leads"
        ),
        with_columns(contracts, month=utc_month("signed_at")).selectExpr(
            *group_cols, "1 AS contracts", "contract_value"
        ),
    )
    totals = with_columns(
        totals, spend=cast_money("spend"), contract_value=cast_money("contract_value")
    )
    return with_columns(totals, crm_cpl=cost_per("spend", "paid_leads"))
