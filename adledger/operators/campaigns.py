"""Campaign and office dimensions, built from either the spend fact table or staged ad rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adledger.functions.campaign_names import parse_name_parts
from adledger.functions.sql import literal
from adledger.operators.relational import with_columns, aggregate_by
from adledger.operators.spend import with_office
from adledger.settings import OFFICES, UNKNOWN_OFFICE

CAMPAIGN_KEY = ("platform", "campaign_id")

# Aggregate for the most recently used name. Expects one row per campaign and name.
LATEST_NAME_EXPR = "max(IF(campaign_name IS NULL, NULL, struct(last_date, campaign_name))).campaign_name"


def _distinct_campaign_names(spend: DataFrame) -> DataFrame:
    return spend.selectExpr(*CAMPAIGN_KEY, "campaign_name").distinct()


def parse_campaign_names(
    spend: DataFrame, offices: Sequence[str] = OFFICES
) -> DataFrame:
    """Parse every current and historical campaign name according to the naming convention."""
    return with_columns(
        _distinct_campaign_names(spend), **parse_name_parts("campaign_name", offices)
    )


def campaign_dimension(spend: DataFrame, offices: Sequence[str] = OFFICES) -> DataFrame:
    """Return one row per campaign with its latest name, parsed name parts and active date range."""
    name_history = aggregate_by(
        spend.filter("campaign_id IS NOT NULL"),
        [*CAMPAIGN_KEY, "campaign_name"],
        first_date="min(date)",
        last_date="max(date)",
    )
    campaigns = aggregate_by(
        name_history,
        CAMPAIGN_KEY,
        campaign_name=LATEST_NAME_EXPR,
        first_date="min(first_date)",
        last_date="max(last_date)",
        name_count="count(campaign_name)",
    )
    name_parts = parse_name_parts("campaign_name", offices)
    del name_parts["platform_code"]
    return with_columns(campaigns, **name_parts).selectExpr(
        *CAMPAIGN_KEY,
        "campaign_name",
        *name_parts,
        "first_date",
        "last_date",
        "name_count",
    )


def office_dimension(spend: DataFrame, offices: Sequence[str] = OFFICES) -> DataFrame:
    """Count the campaigns ever named for each configured office and for the unknown office."""
    campaign_offices = with_office(
        _distinct_campaign_names(spend.filter("campaign_id IS NOT NULL")), offices
    )
    all_offices = (*offices, UNKNOWN_OFFICE)
    stack_args = ", ".join(
        f"{literal(office)}, {office in offices}, count_if(office = {literal(office)})"
        for office in all_offices
    )
    return (
        campaign_offices.selectExpr("office", *CAMPAIGN_KEY)
        .distinct()
        .selectExpr(
            f"stack({len(all_offices)}, {stack_args}) AS (office, is_configured, campaign_count)"
        )
    )
