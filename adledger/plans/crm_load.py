"""Incrementally load CRM exports into the lead fact and transfers into the counselor dimension.

Both depend on the full history, so the initial load of each ignores ``since``.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from adledger.functions.times import in_period
from adledger.operators.counselors import counselor_dimension
from adledger.operators.crm_facts import (
    build_attribution_basis,
    find_stale_attributions,
    lead_fact,
)
from adledger.operators.leads import EXPORT_ORDER, get_latest_leads
from adledger.operators.persons import assign_persons, get_affected_leads
from adledger.operators.relational import (
    broadcast_if_small,
    with_columns,
    newest,
    semi_join,
    anti_join,
)
from adledger.plans.run_log import logged_run
from adledger.session import materialize, materialize_with_metrics, run_concurrently
from adledger.settings import CRM
from adledger.sources.warehouse import Warehouse


def load_leads(
    exports: DataFrame,
    platform_leads: DataFrame,
    ads: DataFrame,
    stays: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    since: datetime | None = None,
    until: datetime | None = None,
) -> None:
    """Archive the exports from ``since`` up to ``until``, and merge them into the lead fact.

    A new lead can merge two persons and an edit can split one, so fact rows are inserted, updated
    and deleted. Identity resolution reruns only for the affected persons. Attribution is recomputed
    for them and for those affected by a late-arriving form, a campaign name change or a backdated
    transfer. Only changed months are written.
    """
    persons = warehouse.latest("crm_lead_persons", ["lead_id"], ["revision"])
    fact = warehouse.table("fct_leads")
    basis_table = warehouse.table("crm_credit_basis")
    is_initial_load = not (persons.exists() and fact.exists() and basis_table.exists())
    exports = exports.filter(
        in_period("exported_at", None if is_initial_load else since, until)
    )
    with logged_run(warehouse, "crm_daily", CRM, as_of) as run:
        existing_leads = persons.read() if persons.exists() else None
        run.rows_extracted, reassigned, basis, _ = run_concurrently(
            warehouse.spark,
            exports.count,
            lambda: materialize(
                _reassign_persons(get_latest_leads(exports), existing_leads)
            ),
            lambda: materialize(build_attribution_basis(ads, stays)),
            lambda: warehouse.table("crm_exports").append_missing(
                exports, ["export_id"]
            ),
        )
        affected, affected_keys = reassigned, None
        if not is_initial_load:
            survivors = existing_leads.filter("is_survivor")
            stale_leads = find_stale_attributions(
                survivors, fact.read(), platform_leads, basis_table.read(), basis
            )
            stale_leads = broadcast_if_small(
                anti_join(stale_leads, reassigned, ["lead_id"])
            )
            affected = materialize(
                reassigned.unionByName(
                    semi_join(existing_leads, stale_leads, ["lead_id"])
                )
            )
            fb_lead_ids = broadcast_if_small(
                affected.selectExpr("fb_lead_id").distinct()
            )
            platform_leads = semi_join(platform_leads, fb_lead_ids, ["fb_lead_id"])
            affected_keys = affected.selectExpr("lead_id")
        # Write the fact before the state it derives from, so a retry detects the same changes.
        fact.sync(
            lead_fact(affected.filter("is_survivor"), platform_leads, basis, stays),
            affected_keys,
        )
        persons.add(reassigned)
        basis_table.overwrite(basis)
        run.rows_loaded = run.rows_extracted


def _reassign_persons(leads: DataFrame, existing_leads: DataFrame | None) -> DataFrame:
    """Assign persons to new and updated leads and to all existing leads that they affect."""
    revision = 0
    if existing_leads is not None:
        changed = materialize(leads)
        affected = get_affected_leads(changed, existing_leads).selectExpr(
            *changed.columns, "revision"
        )
        combined = changed.unionByName(affected, allowMissingColumns=True)
        combined, metrics = materialize_with_metrics(
            combined, revision="coalesce(max(revision), 0)"
        )
        leads = newest(combined, ["lead_id"], EXPORT_ORDER)
        revision = metrics["revision"] + 1
    return with_columns(assign_persons(leads.drop("revision")), revision=f"{revision}L")


def load_transfers(
    changes: DataFrame,
    warehouse: Warehouse,
    since: datetime | None = None,
    until: datetime | None = None,
) -> None:
    """Merge the changes recorded from ``since`` up to ``until`` into the counselor dimension.

    A backdated row can turn a record that only repeated the office into a real transfer, so the
    full change history is retained and the affected counselors' SCD2 versions are rebuilt from it.
    """
    history = warehouse.table("counselor_changes")
    dimension = warehouse.table("dim_counselor_scd2")
    if history.exists():
        changes = changes.filter(in_period("recorded_at", since, until))
        history.append_missing(changes, ["change_id"])
    else:
        changes = changes.filter(in_period("recorded_at", None, until))
        history.overwrite(changes)

    change_log, key = history.read(), ["counselor_id"]
    if dimension.exists():
        change_log = semi_join(change_log, changes.selectExpr(*key).distinct(), key)
    dimension.upsert(counselor_dimension(change_log), key)
