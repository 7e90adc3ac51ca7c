"""Extraction jobs that archive batches from an API response log and record their runs.

A failed pull archives nothing and does not block other pulls. A complete pull is archived before
validation, so a rejected pull can be replayed if the validation rules change.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from adledger.functions import json_values
from adledger.functions.identifiers import archive_key
from adledger.functions.sql import literal
from adledger.operators.batches import BATCH_KEY
from adledger.operators.json_objects import field_at, parse_fields
from adledger.operators.platforms import FACEBOOK
from adledger.operators.records import validate
from adledger.operators.relational import with_columns, lookup_join, aggregate_by
from adledger.plans.run_log import record_runs
from adledger.session import materialize
from adledger.settings import CRM, LOOKBACK_DAYS
from adledger.sources.archive import RawArchive
from adledger.sources.paging import (
    CRM_API,
    PULL_KEY,
    PullResults,
    build_daily_pulls,
    follow_cursors,
)
from adledger.sources.warehouse import Warehouse

# During extraction, a record's ``leads`` field takes precedence over its actions.
_FACEBOOK_EXTRACT_SPEC = replace(
    FACEBOOK, leads=replace(FACEBOOK.leads, overridden_by="leads")
)

# The parser for each CRM lead field. All but the first two fields may be missing or null.
_LEAD_FIELDS = {
    "lead_id": json_values.integer,
    "created_at": json_values.instant,
    "first_contact_at": json_values.instant,
    "phone": json_values.text,
    "phone_number": json_values.text,
    "email": json_values.text,
    "fb_lead_id": json_values.text,
    "landing_url": json_values.text,
    "counselor_id": json_values.integer,
    "notes": json_values.text,
}


def archive_ads(responses: DataFrame, archive: RawArchive) -> DataFrame:
    """Archive and validate Facebook pulls, and return each pull's row counts and any error.

    A pull's ``status`` is ``success``, ``invalid`` or ``extract_failed``.
    """
    pulls = follow_cursors(responses)
    records = _archive_pulls(pulls, FACEBOOK.name, archive)
    return _build_pull_report(
        pulls, validate(records, _FACEBOOK_EXTRACT_SPEC), FACEBOOK.name, "ads"
    )


def extract_ads(
    responses: DataFrame,
    archive: RawArchive,
    warehouse: Warehouse,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Run :func:`archive_ads`, log each pull, and return the report with the requested dates."""
    report = archive_ads(responses, archive)
    record_runs(warehouse, build_pull_runs(report, "extract"))
    return lookup_join(report, build_daily_pulls(report, lookback_days), PULL_KEY)


def extract_crm(
    responses: DataFrame, archive: RawArchive, warehouse: Warehouse
) -> DataFrame:
    """Archive, validate and log CRM pulls, and return a report with one row per pull.

    An outage is logged as a failed run without raising, so it does not block subsequent ad loads.
    """
    pulls = follow_cursors(responses, CRM_API)
    report = _build_pull_report(
        pulls, _validate_leads(_archive_pulls(pulls, CRM, archive)), CRM, "leads"
    )
    record_runs(warehouse, build_pull_runs(report, "extract"))
    return report


def parse_archived_exports(records: DataFrame) -> DataFrame:
    """Parse valid archived CRM records into lead exports, with the pull time as ``exported_at``."""
    id_column, *detail_columns = _LEAD_FIELDS
    return (
        _validate_leads(records)
        .filter("is_valid")
        .selectExpr(
            # Within a pull, later records get higher IDs.
            "shiftright(xxhash64(account_id, extracted_at), 1) + record_id AS export_id",
            id_column,
            "extracted_at AS exported_at",
            *detail_columns,
        )
    )


def build_pull_runs(report: DataFrame, job: str) -> DataFrame:
    """Build one run log row per pull, marked as failed if it has an ``error_message``."""
    return with_columns(
        report,
        dag_id=f"concat(platform, {literal(f'_{job}')})",
        started_at="run_at",
        status="IF(error_message IS NULL, 'success', 'failed')",
        rows_loaded="IF(error_message IS NULL, rows_extracted, 0)",
    )


def _validate_leads(records: DataFrame) -> DataFrame:
    parsed = parse_fields(
        records.filter(f"platform = {literal(CRM)}"), "payload", _LEAD_FIELDS
    )
    typed = with_columns(
        parsed,
        **{name: parser(field_at(name)) for name, parser in _LEAD_FIELDS.items()},
    )
    type_checks = (
        f"({n} IS NOT NULL OR {json_values.is_missing_or_null(field_at(n))})"
        for n in _LEAD_FIELDS
    )
    not_null_checks = ("lead_id IS NOT NULL", "created_at IS NOT NULL")
    return with_columns(typed, is_valid=" AND ".join([*not_null_checks, *type_checks]))


def _archive_pulls(pulls: PullResults, platform: str, archive: RawArchive) -> DataFrame:
    records = materialize(
        pulls.payloads.selectExpr(
            "shiftleft(bigint(page_no), 32) + position AS record_id",
            f"{literal(platform)} AS platform",
            "account_id",
            "run_at AS extracted_at",
            "payload",
        )
    )
    archive.append(records)
    return records


def _build_pull_report(
    pulls: PullResults, validated: DataFrame, platform: str, entity: str
) -> DataFrame:
    counts = aggregate_by(
        validated, BATCH_KEY, found="count(*)", valid="count_if(is_valid)"
    )
    outcomes = with_columns(
        pulls.outcomes, platform=literal(platform), extracted_at="run_at"
    )
    key_expr = archive_key("platform", "run_at", entity)
    return materialize(
        outcomes.join(counts, list(BATCH_KEY), "left").selectExpr(
            "account_id",
            "run_at",
            "platform",
            """CASE WHEN failure IS NOT NULL THEN 'extract_failed'
                    WHEN valid < found THEN 'invalid'
                    ELSE 'success' END AS status""",
            "coalesce(found, 0) AS rows_extracted",
            "coalesce(valid, 0) AS rows_validated",
            f"IF(failure IS NULL, {key_expr}, NULL) AS archive_key",
            "coalesce(failure, nullif(found - valid, 0) || ' invalid records') AS error_message",
        )
    )
