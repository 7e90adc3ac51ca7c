"""Streaming queries for ad platform form submissions and CRM exports."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adledger.functions.contacts import trim_to_null
from adledger.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    utc_date,
    utc_midnight,
)
from adledger.operators.leads import EXPORT_ORDER, get_latest_leads, deduplicate_forms
from adledger.operators.relational import (
    broadcast_if_small,
    with_columns,
    lookup_join,
    aggregate_by,
    union_all,
    semi_join,
)
from adledger.session import materialize
from adledger.sources.latest import MergeOnReadTable
from adledger.sources.tables import Table
from adledger.sources.warehouse import Warehouse
from adledger.streaming.runner import start

# A CRM lead matches a form only if created within this many days before or after submission.
MATCH_DAYS = 7

# Columns of a CRM export that link a lead to its source form.
_FORM_REFERENCE_COLUMNS = ("fb_lead_id", "lead_id", "created_at")


def tracked_leads(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table holding the latest cleaned export for each lead."""
    return warehouse.latest("crm_current_leads", ["lead_id"], EXPORT_ORDER)


def track_leads(
    exports: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert exports into :func:`tracked_leads`. Stale, late-arriving exports have no effect."""

    def process_batch(batch: DataFrame, _: int) -> None:
        tracked_leads(warehouse).add(get_latest_leads(batch))

    return start(exports, process_batch, warehouse.progress("leads"), every)


def count_forms(
    forms: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain distinct form counts per day and campaign in ``form_leads_daily``."""
    group_keys = ["date", "platform", "campaign_id"]

    def process_batch(batch: DataFrame, _: int) -> None:
        counted_forms = warehouse.table("counted_forms")
        batch_forms = materialize(
            with_columns(deduplicate_forms(batch), date=utc_date("submitted_at"))
        )
        counted_forms.append_missing(batch_forms, ["fb_lead_id"])
        # Recompute the affected groups so duplicates and replays cannot inflate the counts.
        affected_groups = broadcast_if_small(
            batch_forms.selectExpr(*group_keys).distinct()
        )
        counts = aggregate_by(
            semi_join(
                counted_forms.read(counted_forms.partitions_of(batch_forms)),
                affected_groups,
                group_keys,
            ),
            group_keys,
            form_leads="count(*)",
            first_submitted_at="min(submitted_at)",
            last_submitted_at="max(submitted_at)",
        )
        warehouse.table("form_leads_daily").upsert(counts, group_keys)

    return start(forms, process_batch, warehouse.progress("forms"), every)


def match_forms(
    forms: DataFrame, exports: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Match forms to CRM leads and append them to ``form_matches`` with their sync latency.

    Either side may arrive first. New records on each side are joined to the other side's stored
    monthly partitions that overlap the match window.
    """
    form_refs = exports.selectExpr(
        f"{trim_to_null('fb_lead_id')} AS fb_lead_id", "lead_id", "created_at"
    )
    combined = union_all(
        [forms.drop("ad_set_id"), form_refs.filter("fb_lead_id IS NOT NULL")]
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        seen_forms = warehouse.table("seen_forms")
        seen_refs = warehouse.table("seen_form_claims")
        batch = materialize(batch.distinct())
        new_forms = batch.filter("lead_id IS NULL").drop("lead_id", "created_at")
        new_refs = batch.filter("lead_id IS NOT NULL").selectExpr(
            *_FORM_REFERENCE_COLUMNS
        )

        seen_forms.append_missing(new_forms, ["fb_lead_id"])
        matches = [
            _match_leads_to_forms(
                new_refs, _read_match_partitions(seen_forms, new_refs, "created_at")
            )
        ]
        if seen_refs.exists():
            matches.append(
                _match_leads_to_forms(
                    _read_match_partitions(seen_refs, new_forms, "submitted_at"),
                    new_forms,
                )
            )
        warehouse.table("form_matches").append_missing(
            union_all(matches).distinct(), _FORM_REFERENCE_COLUMNS
        )
        seen_refs.append_missing(new_refs, _FORM_REFERENCE_COLUMNS)

    return start(combined, process_batch, warehouse.progress("form_matches"), every)


def _read_match_partitions(
    table: Table, rows: DataFrame, timestamp_col: str
) -> DataFrame:
    """Read the partitions of ``table`` within ``MATCH_DAYS`` of any date in ``rows``."""
    [partition_field] = table.partition_by
    days = rows.selectExpr(f"{utc_date(timestamp_col)} AS day").distinct()
    day_offsets = days.selectExpr(
        "day", f"explode(sequence(-{MATCH_DAYS}, {MATCH_DAYS})) AS distance"
    )
    timestamps = day_offsets.selectExpr(
        f"{utc_midnight('date_add(day, distance)')} AS {partition_field.column}"
    )
    return table.read(table.partitions_of(timestamps))


def _match_leads_to_forms(form_refs: DataFrame, forms: DataFrame) -> DataFrame:
    joined = lookup_join(form_refs, forms, ["fb_lead_id"])
    with_latency = with_columns(
        joined, sync_secs=seconds_between("submitted_at", "created_at")
    )
    return with_latency.filter(f"abs(sync_secs) <= {MATCH_DAYS * SECONDS_PER_DAY}")
