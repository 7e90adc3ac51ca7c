"""Lead and contract fact tables."""

from pyspark.sql import DataFrame

from adledger.functions.ratios import sum_money
from adledger.operators.counselors import with_counselor_office
from adledger.operators.leads import attribute, campaigns_by_name, with_campaign_tag
from adledger.operators.relational import (
    broadcast_if_small,
    lookup_join,
    aggregate_by,
    union_all,
    semi_join,
)
from adledger.session import materialize
from adledger.settings import UNKNOWN_OFFICE

# A person's attribution, which their contracts inherit.
ATTRIBUTION_COLUMNS = (
    "source_type",
    "platform",
    "campaign_id",
    "counselor_id",
    "office",
)
LEAD_FACT_COLUMNS = (
    "lead_id",
    "created_at",
    "first_contact_at",
    "lead_count",
    *ATTRIBUTION_COLUMNS,
)


def lead_fact(
    survivors: DataFrame,
    platform_leads: DataFrame,
    ads: DataFrame,
    office_assignments: DataFrame,
) -> DataFrame:
    """Build the lead fact: one row per person, with the attribution of the surviving lead."""
    attributed_leads = attribute(survivors, platform_leads, ads)
    required_columns = [column for column in LEAD_FACT_COLUMNS if column != "office"]
    leads_with_office = with_counselor_office(
        materialize(attributed_leads.selectExpr(*required_columns)), office_assignments
    )
    return leads_with_office.selectExpr(*LEAD_FACT_COLUMNS)


def build_attribution_basis(ads: DataFrame, office_assignments: DataFrame) -> DataFrame:
    """Build the attribution reference data: one row per campaign name and per office assignment.

    These are the only attribution inputs besides leads and forms.
    """
    assignments = office_assignments.selectExpr("counselor_id", "valid_from", "office")
    return union_all(
        [campaigns_by_name(ads).selectExpr("campaign_name", "campaign.*"), assignments]
    )


def find_stale_attributions(
    survivors: DataFrame,
    fact: DataFrame,
    platform_leads: DataFrame,
    old_basis: DataFrame,
    new_basis: DataFrame,
) -> DataFrame:
    """Return the ``lead_id`` of each person in ``fact`` whose attribution may be stale.

    Attribution may be stale if the person's form arrived late, or if the output of
    :func:`build_attribution_basis` changed for their campaign tag or counselor. Counselor changes
    apply only if effective at or before lead creation. Forms are immutable.
    """
    basis_counts = aggregate_by(
        union_all([old_basis, new_basis]), new_basis.columns, versions="count(*)"
    )
    changes = materialize(basis_counts.filter("versions = 1"))
    changed_tags = broadcast_if_small(
        changes.selectExpr("campaign_name AS _tag").dropna()
    )
    changed_counselors = broadcast_if_small(
        aggregate_by(changes, ["counselor_id"], since="min(valid_from)")
    )
    pending_form_leads = semi_join(
        survivors.filter("fb_lead_id IS NOT NULL"),
        fact.filter("source_type != 'form'"),
        ["lead_id"],
    )
    pending_form_leads = broadcast_if_small(
        pending_form_leads.selectExpr("lead_id", "fb_lead_id")
    )
    stale_candidates = [
        platform_leads.filter("campaign_id IS NOT NULL").join(
            pending_form_leads, "fb_lead_id"
        ),
        semi_join(with_campaign_tag(survivors), changed_tags, ["_tag"]),
        fact.join(changed_counselors, "counselor_id").filter("created_at >= since"),
    ]
    return union_all(df.selectExpr("lead_id") for df in stale_candidates).distinct()


def get_signed_contracts(contracts: DataFrame, assigned_leads: DataFrame) -> DataFrame:
    """Return deduplicated signed contracts, with the lead's ``person_id`` if the lead is known."""
    columns = ("contract_id", "lead_id", "signed_at", "contract_value")
    signed_contracts = (
        contracts.filter("signed_at IS NOT NULL").selectExpr(*columns).distinct()
    )
    return lookup_join(
        signed_contracts, assigned_leads.selectExpr("lead_id", "person_id"), ["lead_id"]
    )


def build_contract_fact(signed_contracts: DataFrame, persons: DataFrame) -> DataFrame:
    """Add each person's lead fact attribution to the output of :func:`get_signed_contracts`."""
    attribution = persons.selectExpr("lead_id AS person_id", *ATTRIBUTION_COLUMNS)
    contract_columns = (
        "contract_id",
        "lead_id",
        "person_id",
        "signed_at",
        "contract_value",
    )
    attributed_contracts = lookup_join(
        signed_contracts, attribution, ["person_id"]
    ).selectExpr(*contract_columns, *ATTRIBUTION_COLUMNS)
    return attributed_contracts.fillna(UNKNOWN_OFFICE, ["office"])


def with_contract_totals(persons: DataFrame, signed_contracts: DataFrame) -> DataFrame:
    """Add each person's ``contracts`` count and total ``contract_value``, defaulting to 0."""
    totals = aggregate_by(
        signed_contracts.selectExpr("person_id AS lead_id", "contract_value"),
        ["lead_id"],
        contracts="count(*)",
        contract_value=sum_money("contract_value"),
    )
    return lookup_join(persons, totals, ["lead_id"]).fillna(
        0, ["contracts", "contract_value"]
    )
