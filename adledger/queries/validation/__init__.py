"""Queries that validate archived records and cast them to typed columns."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adledger.functions.sql import literal
from adledger.operators.platforms import STAGING_COLUMNS
from adledger.operators.records import (
    summarize_field_errors,
    resolve_leads,
    validate,
    validate_all,
)
from adledger.queries.inputs import Inputs
from adledger.session import observe_with_callback
from adledger.settings import PLATFORMS

log = logging.getLogger(__name__)


def insight_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and field errors of each raw Facebook record."""
    return validate(Inputs(spark, data_dir).records()).selectExpr(
        "record_id", "is_valid", "errors"
    )


def leads_from_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Facebook record's lead count and its source action type."""
    resolved = resolve_leads(Inputs(spark, data_dir).records())
    return resolved.selectExpr("record_id", "lead_type", "loading_leads AS leads")


def leads_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each Facebook record's lead count between the extraction and loading stages."""
    return resolve_leads(Inputs(spark, data_dir).records()).selectExpr(
        "record_id", "source_field", "extraction_leads", "loading_leads", "agree"
    )


def staging_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid Facebook records as typed staging rows, regardless of errors in their batch."""
    valid = validate(Inputs(spark, data_dir).records()).filter("is_valid")
    return valid.selectExpr("record_id", "account_id", "extracted_at", *STAGING_COLUMNS)


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each Facebook batch is accepted for loading, with its error counts."""
    return Inputs(spark, data_dir).facebook_verdicts().drop("platform")


def platform_adapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records from all platforms in the common staging schema.

    The rejected record count per platform is logged once the result has been read.
    """
    validated = observe_with_callback(
        validate_all(Inputs(spark, data_dir).records()),
        partial(log.warning, "Rejected records per platform: %s"),
        **{
            name: f"count_if(platform = {literal(name)} AND NOT is_valid)"
            for name in PLATFORMS
        },
    )
    return validated.filter("is_valid").selectExpr(
        "record_id", "platform", *STAGING_COLUMNS
    )


def platform_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors per platform and field, with their first and last occurrence."""
    return summarize_field_errors(validate_all(Inputs(spark, data_dir).records()))
