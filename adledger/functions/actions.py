"""Extract the lead count from a Facebook record's actions array."""

from collections.abc import Sequence

from adledger.functions import json_values
from adledger.functions.sql import literal

# Lead action types, highest priority first. Their counts overlap, so only one is used.
LEAD_ACTION_TYPES = ("offsite_conversion.fb_pixel_lead", "lead", "onsite_web_lead")


def extract_lead_action(
    value: str, priority: Sequence[str] = LEAD_ACTION_TYPES, strict: bool = True
) -> str:
    """Extract a struct with ``lead_type`` and ``leads`` from a JSON value of any type.

    For an array, use the last entry of the highest-priority type present, even if its count is 0.
    An unparseable count makes both fields null; if ``strict`` is false, only lead-type entries are
    checked. A scalar integer is used as the count, and any other value yields zero leads.
    """
    priority_cases = " ".join(
        f"WHEN {literal(name)} THEN {n}" for n, name in enumerate(reversed(priority))
    )
    entries = f"try_cast({value} AS array<struct<action_type: string, value: variant>>)"
    ranked_entries = f"""transform({entries}, entry -> named_struct(
        'trust', CASE entry.action_type {priority_cases} END,
        'lead_type', entry.action_type,
        'leads', IF(entry.value IS NULL, 0, {json_values.integer("entry.value")})))"""
    selected = f"""aggregate({ranked_entries}, {_untyped_lead_action("0")}, (best, entry) -> CASE
        WHEN entry.trust IS NULL AND NOT {strict} THEN best
        WHEN best.leads IS NULL OR entry.leads IS NULL THEN {_untyped_lead_action("NULL")}
        WHEN entry.trust >= coalesce(best.trust, 0) THEN entry
        ELSE best END)"""
    return f"coalesce({selected}, {_untyped_lead_action(f'coalesce({json_values.integer(value)}, 0)')})"


def lead_count(
    value: str, priority: Sequence[str] = LEAD_ACTION_TYPES, strict: bool = True
) -> str:
    """Return the count from :func:`extract_lead_action`, or null if unparseable or out of range."""
    return json_values.count_or_null(
        f"{extract_lead_action(value, priority, strict)}.leads"
    )


def _untyped_lead_action(leads: str) -> str:
    return f"CAST((NULL, NULL, {leads}) AS struct<trust: int, lead_type: string, leads: bigint>)"
