"""Identity resolution for CRM leads.

Two leads belong to the same person if they are linked by phone or email, directly or transitively.
The person's earliest lead is the surviving record, and its ``lead_id`` is the ``person_id``.
"""

from pyspark.sql import DataFrame

from adledger.operators.components import EDGES_PER_TASK, connected_components, relabel
from adledger.operators.relational import (
    broadcast_if_small,
    with_columns,
    lookup_join,
    aggregate_by,
    semi_join,
)
from adledger.session import materialize

IDENTITY_COLUMNS = ("lead_id", "created_at", "phone", "email")


def _with_person_label(leads: DataFrame, edges_per_task: int) -> DataFrame:
    # Avoid a self-join on leads by mapping each email to its minimum phone number. The graph then
    # has an edge only where an email links two different phones.
    email_stats = aggregate_by(
        leads, ["email"], _anchor="min(phone)", holders="count(*)"
    )
    email_to_phone = email_stats.filter("holders > 1").drop("holders")
    label_expr = (
        "coalesce(phone, _anchor, concat('email ', email), concat('lead ', lead_id))"
    )
    labelled_leads = materialize(
        with_columns(lookup_join(leads, email_to_phone, ["email"]), _person=label_expr)
    )
    edges = labelled_leads.selectExpr("phone AS a", "_anchor AS b")
    return relabel(
        labelled_leads.drop("_anchor"),
        "_person",
        connected_components(edges, edges_per_task),
    )


def assign_persons(leads: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Add ``person_id``, ``is_survivor`` and the person's ``lead_count`` to each staged lead.

    ``leads`` is read twice and all its columns are checkpointed, so pass only the required columns.
    """
    labelled_leads = _with_person_label(leads, edges_per_task)
    persons = aggregate_by(
        labelled_leads,
        ["_person"],
        person_id="min(struct(created_at, lead_id)).lead_id",
        lead_count="count(*)",
    )
    return lookup_join(labelled_leads, persons, ["_person"]).selectExpr(
        *leads.columns, "person_id", "lead_id = person_id AS is_survivor", "lead_count"
    )


def deduplicate_leads(
    leads: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the earliest staged lead for each person, with ``lead_count``.

    Uses one fewer join than :func:`assign_persons`.
    """
    other_columns = [
        column for column in leads.columns if column not in ("created_at", "lead_id")
    ]
    persons = aggregate_by(
        _with_person_label(leads, edges_per_task),
        ["_person"],
        survivor=f"min(struct(created_at, lead_id, {', '.join(other_columns)}))",
        lead_count="count(*)",
    )
    return persons.selectExpr(
        *(f"survivor.{column}" for column in leads.columns), "lead_count"
    )


def find_placeholder_contacts(leads: DataFrame, max_leads: int) -> DataFrame:
    """Return each ``contact`` shared by over ``max_leads`` leads, with its ``contact_type``."""
    contacts = leads.unpivot([], ["phone", "email"], "contact_type", "contact").dropna()
    return aggregate_by(contacts, contacts.columns, holders="count(*)").filter(
        f"holders > {max_leads}"
    )


def nullify_contacts(leads: DataFrame, ignored_contacts: DataFrame) -> DataFrame:
    """Set the phones and emails in ``ignored_contacts`` to null to exclude them from matching."""
    ignored_contacts = broadcast_if_small(ignored_contacts)
    for contact_type in ("phone", "email"):
        ignored_values = ignored_contacts.filter(f"contact_type = '{contact_type}'")
        flagged_leads = lookup_join(
            leads,
            ignored_values.selectExpr(f"contact AS {contact_type}", "true AS _listed"),
            [contact_type],
        )
        leads = with_columns(
            flagged_leads, **{contact_type: f"IF(_listed, NULL, {contact_type})"}
        ).drop("_listed")
    return leads


def get_affected_leads(
    changed_leads: DataFrame, assigned_leads: DataFrame
) -> DataFrame:
    """Return all assigned leads of the persons that new or updated leads could merge or split.

    A person is affected if they have a changed lead or share its new phone or email. No other
    person is linked to them, so resolving only these leads is equivalent to a full recompute.
    """
    match_keys_expr = "explode(array('lead ' || lead_id, 'phone ' || phone, 'email ' || email)) AS link"
    changed_keys = broadcast_if_small(
        changed_leads.selectExpr(match_keys_expr).dropna().distinct()
    )
    matches = semi_join(
        assigned_leads.selectExpr("person_id", match_keys_expr), changed_keys, ["link"]
    )
    affected_persons = broadcast_if_small(matches.selectExpr("person_id").distinct())
    return semi_join(assigned_leads, affected_persons, ["person_id"])
