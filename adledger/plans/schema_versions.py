"""Detect schema drift: fields added to or removed from a platform's raw records."""

from pyspark.sql import DataFrame

from adledger.functions.times import utc_date
from adledger.operators.json_objects import parse_json
from adledger.operators.relational import (
    with_columns,
    lookup_join,
    newest,
    aggregate_by,
    union_all,
)
from adledger.sources.warehouse import Warehouse


def get_daily_fields(records: DataFrame) -> DataFrame:
    """Return the sorted top-level ``field_names`` of JSON objects per platform and run date."""
    group_keys = ["platform", "detected_on"]
    parsed = parse_json(records, "payload", "map<string, variant>", "members")
    # Records share only a few distinct field lists, so deduplicate them before exploding.
    field_lists = parsed.filter("members IS NOT NULL").selectExpr(
        "platform",
        f"{utc_date('extracted_at')} AS detected_on",
        "map_keys(members) AS shape",
    )
    fields = field_lists.distinct().selectExpr(
        *group_keys, "explode_outer(shape) AS name"
    )
    return aggregate_by(fields, group_keys, field_names="sort_array(collect_set(name))")


def detect_new_versions(
    daily_fields: DataFrame, known_versions: DataFrame | None = None
) -> DataFrame:
    """Return a new schema version for each day whose fields differ from the previous day's.

    Only days after the platform's latest entry in ``known_versions`` are considered.
    """
    daily_fields = with_columns(daily_fields, version="int(NULL)")
    if known_versions is not None:
        latest = newest(known_versions, ["platform"], ["version"]).selectExpr(
            *daily_fields.columns
        )
        daily_fields = lookup_join(
            daily_fields,
            latest.selectExpr("platform", "detected_on AS since"),
            ["platform"],
        )
        daily_fields = union_all(
            [
                latest,
                daily_fields.filter("since IS NULL OR detected_on > since").drop(
                    "since"
                ),
            ]
        )

    window = "OVER (PARTITION BY platform ORDER BY detected_on)"
    changes = with_columns(
        daily_fields,
        previous=f"lag(field_names) {window}",
        known=f"coalesce(max(version) {window}, 0)",
    ).filter("version IS NULL AND NOT field_names <=> previous")
    return with_columns(changes, previous="coalesce(previous, array())").selectExpr(
        "platform",
        f"known + row_number() {window} AS version",
        "detected_on",
        "array_join(field_names, ',') AS fields",
        "array_join(array_except(field_names, previous), ',') AS added",
        "array_join(array_except(previous, field_names), ',') AS removed",
        "sha2(to_json(field_names), 256) AS schema_hash",
        "field_names",
    )


def record_schema_versions(records: DataFrame, warehouse: Warehouse) -> None:
    """Append new schema versions. Records must cover whole run days and arrive in date order."""
    table = warehouse.table("schema_versions")
    known_versions = table.read() if table.exists() else None
    table.append_missing(
        detect_new_versions(get_daily_fields(records), known_versions),
        ["platform", "version"],
    )
