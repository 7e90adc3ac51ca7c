"""Reports that diagnose data quality issues in more detail than pass/fail checks."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from adledger.functions.identifiers import fact_key_label
from adledger.functions.ratios import cast_money, percent, sum_money
from adledger.functions.sql import literal
from adledger.functions.times import is_stale, micros_between
from adledger.operators.relational import add_up, with_columns, aggregate_by
from adledger.operators.spend import FACT_GRAIN, FACT_KEY, clean_ads
from adledger.reports.spend import with_month
from adledger.settings import FRESHNESS_HOURS, UNKNOWN_OFFICE


def find_duplicate_keys(fact: DataFrame) -> DataFrame:
    """Return fact keys with multiple rows, e.g. when a campaign has two names on the same day."""
    return aggregate_by(
        fact,
        FACT_KEY,
        grain_key=fact_key_label(*FACT_KEY),
        row_count="count(*)",
        spend=sum_money("spend"),
    ).filter("row_count > 1")


def find_implausible_rows(fact: DataFrame, cpl_limit: Decimal) -> DataFrame:
    """Return fact rows with zero spend or a cost per lead at or above ``cpl_limit``."""
    return fact.filter(f"spend = 0 OR cpl >= {cpl_limit}").selectExpr(
        *FACT_GRAIN,
        "IF(spend = 0, 'no_spend', 'cpl_too_high') AS reason",
        "spend",
        "leads",
        "cpl",
    )


def feed_freshness(
    df: DataFrame,
    timestamp_col: str,
    platforms: Sequence[str],
    as_of: datetime,
    max_age_hours: int = FRESHNESS_HOURS,
) -> DataFrame:
    """Check the age of each expected platform's latest row. Platforms with no rows also fail."""
    stack_args = ", ".join(
        f"{literal(name)}, max(IF(platform = {literal(name)}, {timestamp_col}, NULL))"
        for name in platforms
    )
    return with_columns(
        df.selectExpr(f"stack({len(platforms)}, {stack_args}) AS (platform, newest)"),
        age_hours=f"{micros_between('newest', literal(as_of))} / 3.6e9",
        status=f"IF({is_stale('newest', as_of, max_age_hours)}, 'fail', 'pass')",
    )


def reconcile_spend(raw_ads: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile source and fact spend by platform and month, with floor and rounding adjustments."""
    group_cols = ["platform", "month"]
    amount_exprs = {
        "source_spend": "spend",
        "floor_adjustment": "IF(spend < 0, -spend, 0)",
        "rounding_adjustment": "IF(spend >= 0, round(spend, 2) - spend, 0)",
    }
    source = with_columns(with_month(raw_ads), **amount_exprs).selectExpr(
        *group_cols,
        "1 AS source_rows",
        "int(spend IS NULL) AS null_spend_rows",
        *amount_exprs,
    )
    totals = add_up(
        group_cols,
        source,
        with_month(fact).selectExpr(
            *group_cols, "1 AS fact_rows", "spend AS fact_spend"
        ),
    )
    cast_exprs = {name: f"CAST({name} AS decimal(24,4))" for name in amount_exprs}
    return with_columns(totals, **cast_exprs, fact_spend=cast_money("fact_spend"))


def unknown_office_share(fact: DataFrame) -> DataFrame:
    """Compute the percentage of fact rows and spend with an unknown office, per platform."""
    is_unknown = f"office = {literal(UNKNOWN_OFFICE)}"
    totals = aggregate_by(
        fact,
        ["platform"],
        fact_rows="count(*)",
        unknown_rows=f"count_if({is_unknown})",
        spend=sum_money("spend"),
        unknown_spend=sum_money(f"IF({is_unknown}, spend, 0)"),
    )
    return with_columns(
        totals,
        unknown_rows_pct=percent("unknown_rows", "fact_rows"),
        unknown_spend_pct=percent("unknown_spend", "spend"),
    )


def summarize_duplicate_ads(raw_ads: DataFrame) -> DataFrame:
    """Summarize duplicate daily ad rows and their excess spend by platform and month.

    The fact table sums every input row, so duplicates for an ad and date overstate its totals. The
    row with the highest spend is treated as the correct one.
    """
    cleaned_ads = clean_ads(raw_ads.filter("ad_id IS NOT NULL AND date IS NOT NULL"))
    daily_ads = aggregate_by(
        cleaned_ads,
        [*FACT_KEY, "ad_id"],
        extra="count(*) - 1",
        surplus="sum(spend) - max(spend)",
    )
    return aggregate_by(
        with_month(daily_ads.filter("extra > 0")),
        ["platform", "month"],
        repeated_ad_days="count(*)",
        extra_rows="sum(extra)",
        extra_spend=sum_money("surplus"),
    )


def unmapped_ad_sets(enriched_spend: DataFrame) -> DataFrame:
    """Return ad sets with spend but no office from either the mapping or the campaign name."""
    return aggregate_by(
        enriched_spend.filter(
            "office_source = 'none' AND campaign_id IS NOT NULL AND spend > 0"
        ),
        ["platform", "campaign_id", "ad_set_id"],
        unassigned_spend=sum_money("spend"),
        first_date="min(date)",
        last_date="max(date)",
    )
