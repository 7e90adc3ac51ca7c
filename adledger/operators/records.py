"""Validation and type conversion of raw ad records.

A raw record has a ``platform`` and a JSON ``payload``; its other columns pass through. Validation
requires no shuffle and parses each payload once.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from adledger.functions.actions import extract_lead_action
from adledger.functions.sql import pushdown_barrier, literal, is_in
from adledger.operators.json_objects import field_at, parse_fields
from adledger.operators.platforms import (
    ALL_PLATFORMS,
    FACEBOOK,
    STAGING_COLUMNS,
    Field,
    Platform,
)
from adledger.operators.relational import aggregate_by


def filter_by_platform(records: DataFrame, platform: Platform) -> DataFrame:
    """Return the records for the given platform."""
    return records.filter(f"platform = {literal(platform.name)}")


def _parse_field_expr(field: Field) -> str:
    return field.read(f"coalesce({', '.join(map(field_at, field.paths))})")


def _invalid_fields_expr(platform: Platform) -> str:
    sorted_fields = sorted(
        (field.path, column) for column, field in platform.fields.items()
    )
    null_checks = ", ".join(
        f"IF({column} IS NULL, {literal(path)}, NULL)" for path, column in sorted_fields
    )
    return f"concat_ws(',', {null_checks})"


def _case_by_platform(expressions: Mapping[str, str]) -> str:
    platforms_by_expr = defaultdict(list)
    for platform, expr in expressions.items():
        platforms_by_expr[expr].append(platform)
    *branch_exprs, default_expr = platforms_by_expr
    branches = " ".join(
        f"WHEN {is_in('platform', platforms_by_expr[expr])} THEN {expr}"
        for expr in branch_exprs
    )
    return f"CASE {branches} ELSE {default_expr} END" if branch_exprs else default_expr


def validate(records: DataFrame, platform: Platform = FACEBOOK) -> DataFrame:
    """Validate the records of a single platform. See :func:`validate_all`."""
    return validate_all(records, [platform])


def validate_all(
    records: DataFrame, platforms: Sequence[Platform] = ALL_PLATFORMS
) -> DataFrame:
    """Validate records for ``platforms``, adding the staging columns, ``errors`` and ``is_valid``.

    ``errors`` is a sorted, comma-separated list of invalid fields, whose columns are null. It is
    ``payload`` if the payload is not a JSON object, and empty for a valid record. The records are
    scanned once, and each is parsed with its own platform's field mapping.
    """
    paths = (
        path
        for platform in platforms
        for field in platform.fields.values()
        for path in field.paths
    )
    staging_exprs = (
        f"{_case_by_platform({platform.name: _parse_field_expr(platform.fields[column]) for platform in platforms})} AS {column}"
        for column in STAGING_COLUMNS
    )
    invalid_fields = _case_by_platform(
        {platform.name: _invalid_fields_expr(platform) for platform in platforms}
    )
    errors_expr = f"IF(_unreadable, 'payload', {invalid_fields})"
    records = records.filter(
        is_in("platform", [platform.name for platform in platforms])
    )
    return (
        parse_fields(records, "payload", paths)
        .selectExpr(
            "* EXCEPT (fields)", "fields IS NULL AS _unreadable", *staging_exprs
        )
        .selectExpr("*", f"{pushdown_barrier(errors_expr)} AS errors")
        .selectExpr("* EXCEPT (_unreadable)", "errors = '' AS is_valid")
    )


def count_outcomes(validated_records: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count ``records`` per group and ``outcome``: ``valid``, or each invalid field of a record."""
    outcome_expr = "explode(split(IF(is_valid, 'valid', errors), ',')) AS outcome"
    return aggregate_by(
        validated_records.selectExpr(*group_by, outcome_expr),
        [*group_by, "outcome"],
        records="count(*)",
    )


def summarize_field_errors(validated_records: DataFrame) -> DataFrame:
    """Count invalid records per platform and ``field``, with the first and last extraction times.

    A field that fails in many records from one batch onward was probably renamed by the platform.
    """
    field_errors = validated_records.filter("NOT is_valid").selectExpr(
        "*", "explode(split(errors, ',')) AS field"
    )
    return aggregate_by(
        field_errors,
        ["platform", "field"],
        records="count(*)",
        first_seen_at="min(extracted_at)",
        last_seen_at="max(extracted_at)",
    )


def resolve_leads(records: DataFrame) -> DataFrame:
    """Compare the loading and extraction lead counts of each Facebook record that is a JSON object.

    Loading always counts from ``actions`` (``loading_leads``, ``lead_type``). A record that was
    preprocessed upstream may have its own ``leads`` field, which takes precedence in extraction
    (``extraction_leads``, ``source_field``). ``agree`` indicates whether the two counts match.
    """
    parsed_records = parse_fields(
        filter_by_platform(records, FACEBOOK), "payload", ["actions", "leads"]
    )
    return (
        parsed_records.filter("fields IS NOT NULL")
        .selectExpr("*", f"{extract_lead_action('fields.actions')} AS _action")
        .selectExpr(
            "* EXCEPT (fields, _action)",
            """CASE WHEN fields.leads IS NOT NULL THEN 'leads'
                    WHEN fields.actions IS NOT NULL THEN 'actions'
                    ELSE 'none' END AS source_field""",
            f"""IF(fields.leads IS NULL, _action, {extract_lead_action("fields.leads")}).leads
                AS extraction_leads""",
            "_action.leads AS loading_leads",
            "_action.lead_type",
        )
        .selectExpr("*", "extraction_leads <=> loading_leads AS agree")
    )
