"""Validation of archived batches and deduplication of restated data.

A batch is everything one run extracted for one account. It restates about a week of data, so its
metrics replace those of earlier batches and are never added to them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from adledger.functions.sql import map_lookup
from adledger.functions.times import utc_date
from adledger.operators.platforms import STAGING_COLUMNS, Platform
from adledger.operators.records import filter_by_platform, validate
from adledger.operators.relational import (
    broadcast_if_fits,
    broadcast_if_small,
    byte_size_expr,
    with_columns,
    lookup_join,
    newest,
    aggregate_by,
    union_all,
    semi_join,
    anti_join,
)
from adledger.operators.spend import (
    FACT_COLUMNS,
    FACT_GRAIN,
    FACT_KEY,
    WITHIN_CUTOFF,
    METRIC_SUMS,
    clean_ads,
    with_office,
    with_ratios,
)
from adledger.session import materialize, materialize_with_metrics

ACCOUNT_KEY = ("platform", "account_id")
BATCH_KEY = (*ACCOUNT_KEY, "extracted_at")
TYPED_COLUMNS = (*BATCH_KEY, *STAGING_COLUMNS, "is_valid")

# When batches share a fact key, the one that sorts last by these columns takes precedence.
BATCH_ORDER = ("extracted_at", "account_id")


def aggregate_batches(validated: DataFrame) -> DataFrame:
    """Aggregate validated records to the fact grain per batch, counting data quality failures.

    This is the only record-level shuffle. Validation results and fact rows both derive from it.
    """
    return aggregate_by(
        clean_ads(validated),
        [*BATCH_ORDER, *FACT_GRAIN],
        **METRIC_SUMS,
        rows_extracted="count(*)",
        rows_invalid="count_if(NOT is_valid)",
        rows_over_clicked="count_if(is_valid AND clicks > impressions AND impressions > 0)",
    )


def validate_batches(totals: DataFrame) -> DataFrame:
    """Return one validation result per batch in :func:`aggregate_batches` output, with its counts.

    A batch is ``accepted`` unless it has an invalid record, a record with more clicks than
    impressions, or a fact key with multiple campaign names.
    """
    count_exprs = {
        name: f"sum({name})" for name in totals.columns if name.startswith("rows_")
    }
    name_count_expr = "count_if(rows_invalid < rows_extracted)"
    key_counts = aggregate_by(
        totals, [*BATCH_ORDER, *FACT_KEY], **count_exprs, names=name_count_expr
    )
    batches = aggregate_by(
        key_counts, BATCH_KEY, **count_exprs, conflicting_keys="count_if(names > 1)"
    )
    return with_columns(
        batches, accepted="rows_invalid + rows_over_clicked + conflicting_keys = 0"
    )


class BatchQualityGate:
    """Validates :func:`aggregate_batches` output once and filters out rejected batches."""

    def __init__(self, totals: DataFrame):
        self.verdicts, metrics = materialize_with_metrics(
            validate_batches(totals),
            rejected="count_if(NOT accepted)",
            bytes=byte_size_expr(BATCH_KEY),
        )
        self.rejected = self.verdicts.filter("NOT accepted")
        self.rejected_count = metrics["rejected"]
        self._barred = broadcast_if_fits(
            self.rejected.selectExpr(*BATCH_KEY), metrics["bytes"]
        )

    def admit(self, df: DataFrame) -> DataFrame:
        """Drop rows that belong to a rejected batch."""
        return anti_join(df, self._barred, BATCH_KEY)


def get_accepted_totals(validated: DataFrame) -> tuple[DataFrame, BatchQualityGate]:
    """Return accepted batches' totals (one row per batch and fact key) and the quality gate."""
    totals = materialize(aggregate_batches(validated))
    quality_gate = BatchQualityGate(totals)
    return quality_gate.admit(totals), quality_gate


def _parse_typed_records(
    records: DataFrame, platform: Platform
) -> tuple[DataFrame, bool]:
    """Return the validated records, materialized without payloads, and whether all are valid."""
    typed = validate(records, platform).selectExpr(*TYPED_COLUMNS)
    typed, metrics = materialize_with_metrics(typed, invalid="count_if(NOT is_valid)")
    return typed, not metrics["invalid"]


def _filter_to_latest_batches(df: DataFrame, batches: DataFrame) -> DataFrame:
    latest = aggregate_by(batches, ACCOUNT_KEY, extracted_at="max(extracted_at)")
    return semi_join(df, broadcast_if_small(latest), BATCH_KEY)


def get_latest_valid_batches(records: DataFrame, platform: Platform) -> DataFrame:
    """Return the typed records of each account's latest batch with no invalid records.

    The latest batch is nearly always valid, so older ones are parsed only for accounts where it
    is not.
    """
    records = filter_by_platform(records, platform)
    latest, all_valid = _parse_typed_records(
        _filter_to_latest_batches(records, records), platform
    )
    if all_valid:
        return latest
    invalid_batches = broadcast_if_small(
        aggregate_by(
            latest.filter("NOT is_valid"), ACCOUNT_KEY, spoiled_at="max(extracted_at)"
        )
    )
    older_records = lookup_join(records, invalid_batches, ACCOUNT_KEY).filter(
        "extracted_at < spoiled_at"
    )
    history, _ = _parse_typed_records(older_records, platform)
    valid_batches = aggregate_by(history, BATCH_KEY, is_valid="every(is_valid)").filter(
        "is_valid"
    )
    return anti_join(latest, invalid_batches, ACCOUNT_KEY).unionByName(
        _filter_to_latest_batches(history, valid_batches)
    )


def drop_late_by_run_day(
    staged: DataFrame, watermarks: DataFrame | None, lookback_days: Mapping[str, int]
) -> DataFrame:
    """Drop late-arriving rows as if each run day were loaded sequentially.

    A dropped row is older than the fact table's latest date, so it never advances the watermark.
    Each day's starting watermark is therefore a running maximum over earlier days, seeded with the
    stored ``watermarks``, and any number of days can be backfilled in one pass. ``lookback_days``
    is keyed by platform.
    """
    staged = with_columns(staged, run_date=utc_date("extracted_at"))
    run_days = aggregate_by(
        staged, ["platform", "run_date"], high_water_mark="max(date)"
    )
    if watermarks is not None:
        run_days = union_all(
            [run_days, watermarks.selectExpr("platform", "high_water_mark")]
        )
    prev_watermark = """max(high_water_mark) OVER (
        PARTITION BY platform ORDER BY run_date NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    cutoff_expr = (
        f"date_sub({prev_watermark}, {map_lookup('platform', lookback_days)}) AS cutoff"
    )
    cutoffs = broadcast_if_small(
        run_days.selectExpr("platform", "run_date", cutoff_expr)
    )
    with_cutoff = lookup_join(staged, cutoffs, ["platform", "run_date"])
    return with_cutoff.filter(WITHIN_CUTOFF).drop("run_date", "cutoff")


def get_latest_fact_rows(totals: DataFrame, offices: Sequence[str]) -> DataFrame:
    """Deduplicate to one fact row per key, taken from the latest batch containing that key.

    That batch replaces the ad set's entire day, so any ad it omits is dropped. ``updated_at`` and
    ``account_id`` identify the source batch.
    """
    latest = with_columns(
        newest(totals, FACT_KEY, BATCH_ORDER), updated_at="extracted_at"
    )
    return with_ratios(with_office(latest, offices)).selectExpr(
        *FACT_COLUMNS, "account_id"
    )
