"""Transform loaded ad rows into the spend fact, and filter late-arriving rows from later loads."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from adledger.functions.campaign_names import office_from_name
from adledger.functions.ratios import click_through_pct, cost_per, cast_money, sum_money
from adledger.functions.sql import literal, is_in
from adledger.operators.relational import (
    broadcast_if_small,
    with_columns,
    lookup_join,
    newest,
    aggregate_by,
    union_all,
)
from adledger.settings import LOOKBACK_DAYS, OFFICES, UNKNOWN_OFFICE

FACT_KEY = ("date", "platform", "campaign_id", "ad_set_id")
FACT_GRAIN = ("date", "platform", "campaign_id", "campaign_name", "ad_set_id")

METRIC_SUMS = {
    "spend": cast_money("sum(spend)"),
    "impressions": "sum(impressions)",
    "clicks": "sum(clicks)",
    "leads": "sum(leads)",
}
METRICS = tuple(METRIC_SUMS)
FACT_COLUMNS = (*FACT_GRAIN, "office", *METRICS, "cpl", "ctr_pct", "updated_at")

# Predicate for rows that may still update the fact. Requires the platform's cutoff to be joined.
WITHIN_CUTOFF = "(cutoff IS NULL OR coalesce(date >= cutoff, false))"

_CLEANING_EXPRS = {
    "ad_set_id": "coalesce(ad_set_id, 'unknown')",
    "ad_id": "coalesce(ad_id, 'unknown')",
    "spend": "CAST(greatest(spend, 0) AS decimal(12,2))",
    "impressions": "bigint(greatest(impressions, 0))",
    "clicks": "bigint(greatest(clicks, 0))",
    "leads": "greatest(leads, 0)",
}
_AD_COLUMNS = ("campaign_id", "campaign_name", "ad_set_id", "ad_id", "date", "platform")
_STAGING_EXPRS = [
    f"{_CLEANING_EXPRS.get(name, name)} AS {name}"
    for name in (*_AD_COLUMNS, *METRICS, "loaded_at")
]


def clean_ads(raw_ads: DataFrame) -> DataFrame:
    """Fill in missing IDs, round spend to cents and floor every metric at zero."""
    return with_columns(raw_ads, **_CLEANING_EXPRS)


def stage_ads(raw_ads: DataFrame) -> DataFrame:
    """Build the staging model: clean every loaded row and drop the ad set and ad names."""
    return raw_ads.selectExpr(*_STAGING_EXPRS)


def staged_ads_view(table: str) -> str:
    """Return the view SQL equivalent to applying :func:`stage_ads` to a catalog table."""
    return f"SELECT {', '.join(_STAGING_EXPRS)} FROM {table}"


def with_office(df: DataFrame, offices: Sequence[str] = OFFICES) -> DataFrame:
    """Add an ``office`` column derived from the campaign name."""
    return with_columns(df, office=office_from_name("campaign_name", offices))


def with_ratios(totals: DataFrame) -> DataFrame:
    """Add ``cpl`` and ``ctr_pct``, always computed from each row's totals, never from averages."""
    return with_columns(
        totals,
        cpl=cost_per("spend", "leads"),
        ctr_pct=click_through_pct("clicks", "impressions"),
    )


def spend_fact(
    staged_ads: DataFrame, as_of: datetime, offices: Sequence[str] = OFFICES
) -> DataFrame:
    """Aggregate daily spend per ad set, with its office, cost per lead and click-through rate.

    The campaign name is part of the grain, so a key with two campaign names produces two rows.
    """
    totals = with_ratios(
        with_office(aggregate_by(staged_ads, FACT_GRAIN, **METRIC_SUMS), offices)
    )
    return with_columns(totals, updated_at=literal(as_of)).selectExpr(*FACT_COLUMNS)


def filter_lookback_window(
    df: DataFrame, run_date: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return rows dated on ``run_date`` or up to ``days`` before it, adding ``age_days``."""
    start_date = literal(run_date - timedelta(days=days))
    end_date = literal(run_date)
    recent_rows = df.filter(f"date >= {start_date} AND date <= {end_date}")
    return with_columns(recent_rows, age_days=f"datediff({end_date}, date)")


def get_high_water_marks(
    fact: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each platform's latest date and the ``cutoff`` before which its metrics are final.

    High-water marks are tracked per platform so that a lagging platform loses no days.
    """
    cutoff = f"date_sub(max(date), {lookback_days})"
    return aggregate_by(fact, ["platform"], high_water_mark="max(date)", cutoff=cutoff)


def drop_late_rows(staged_ads: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Keep only rows on or after their platform's cutoff, or all rows if it has no cutoff."""
    cutoffs = broadcast_if_small(high_water_marks.selectExpr("platform", "cutoff"))
    return (
        lookup_join(staged_ads, cutoffs, ["platform"])
        .filter(WITHIN_CUTOFF)
        .drop("cutoff")
    )


def summarize_late_rows(
    staged_ads: DataFrame, high_water_marks: DataFrame
) -> DataFrame:
    """Return the row counts and spend that :func:`drop_late_rows` keeps and drops per platform."""
    daily_totals = aggregate_by(
        staged_ads, ["platform", "date"], row_count="count(*)", spend="sum(spend)"
    )
    return aggregate_by(
        high_water_marks.join(daily_totals, "platform", "full"),
        ["platform", "high_water_mark", "cutoff"],
        rows_kept=f"coalesce(sum(IF({WITHIN_CUTOFF}, row_count, 0)), 0)",
        rows_dropped=f"coalesce(sum(IF({WITHIN_CUTOFF}, 0, row_count)), 0)",
        spend_kept=sum_money(f"IF({WITHIN_CUTOFF}, spend, 0)"),
        spend_dropped=sum_money(f"IF({WITHIN_CUTOFF}, 0, spend)"),
    )


def preview_upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the upsert action for each fact key, with its spend and leads before and after."""
    combined = union_all(
        [
            existing.selectExpr(*FACT_KEY, "spend AS old_spend", "leads AS old_leads"),
            incoming.selectExpr(*FACT_KEY, "spend AS new_spend", "leads AS new_leads"),
        ]
    )
    return aggregate_by(
        combined,
        FACT_KEY,
        action="""CASE WHEN sum(old_leads) IS NULL THEN 'inserted'
                       WHEN sum(new_leads) IS NULL THEN 'kept'
                       ELSE 'replaced' END""",
        spend_before=cast_money("sum(old_spend)"),
        spend_after=cast_money("coalesce(sum(new_spend), sum(old_spend))"),
        leads_before="sum(old_leads)",
        leads_after="coalesce(sum(new_leads), sum(old_leads))",
    )


def resolve_offices(
    spend: DataFrame, ad_set_offices: DataFrame, offices: Sequence[str] = OFFICES
) -> DataFrame:
    """Override ``office`` with the ad set's latest valid mapping, and record its source.

    ``office_source`` is ``map`` if a mapping exists, ``name`` if the office comes from the campaign
    name, and ``none`` otherwise.
    """
    ad_set_key = ["platform", "campaign_id", "ad_set_id"]
    latest_mappings = newest(
        ad_set_offices.filter(is_in("office", offices)), ad_set_key, ["mapping_id"]
    )
    return with_columns(
        lookup_join(
            spend,
            latest_mappings.selectExpr(*ad_set_key, "office AS _mapped"),
            ad_set_key,
        ),
        office="coalesce(_mapped, office)",
        office_source=f"""CASE WHEN _mapped IS NOT NULL THEN 'map'
                               WHEN office = {literal(UNKNOWN_OFFICE)} THEN 'none'
                               ELSE 'name' END""",
    ).drop("_mapped")
