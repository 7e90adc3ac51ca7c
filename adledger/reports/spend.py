"""Spend dashboards.

The input metrics are additive, so ``spend`` may be the fact table or staged ad rows with an office.
Either is pre-aggregated before the shuffle, and campaign windows see one row per day or month.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions.ratios import cost_per, cast_money, percent, ratio
from adledger.functions.times import month_start
from adledger.operators.campaigns import CAMPAIGN_KEY, LATEST_NAME_EXPR
from adledger.operators.relational import (
    with_columns,
    top_n_per_key,
    lookup_join,
    newest,
    aggregate_by,
)
from adledger.operators.spend import METRIC_SUMS, METRICS, with_ratios
from adledger.session import materialize

_SPEND_AND_LEADS = {name: METRIC_SUMS[name] for name in ("spend", "leads")}
_PER_CAMPAIGN = "PARTITION BY platform, campaign_id"


def with_month(spend: DataFrame) -> DataFrame:
    """Add ``month``, the first day of each row's month, or null if ``date`` is null."""
    return with_columns(spend, month=month_start("date"))


def _filter_dated_campaigns(spend: DataFrame) -> DataFrame:
    return with_month(spend.filter("date IS NOT NULL AND campaign_id IS NOT NULL"))


def campaign_days(spend: DataFrame) -> DataFrame:
    """Sum ``spend`` by campaign and date. Dates with no rows are omitted."""
    return aggregate_by(
        _filter_dated_campaigns(spend),
        [*CAMPAIGN_KEY, "date"],
        spend=METRIC_SUMS["spend"],
    )


def cpl_by_campaign(spend: DataFrame) -> DataFrame:
    """Return each campaign's latest name, totals, cost per lead and click-through rate."""
    totals_by_name = aggregate_by(
        spend, [*CAMPAIGN_KEY, "campaign_name"], last_date="max(date)", **METRIC_SUMS
    )
    name_expr = f"IF(campaign_id IS NULL, NULL, {LATEST_NAME_EXPR})"
    return with_ratios(
        aggregate_by(
            totals_by_name, CAMPAIGN_KEY, campaign_name=name_expr, **METRIC_SUMS
        )
    )


def office_monthly(spend: DataFrame) -> DataFrame:
    """Compute campaign counts, totals and ratios by office and month."""
    campaign_totals = aggregate_by(
        with_month(spend), ["office", "month", *CAMPAIGN_KEY], **METRIC_SUMS
    )
    return with_ratios(
        aggregate_by(
            campaign_totals,
            ["office", "month"],
            campaigns="count(campaign_id)",
            **METRIC_SUMS,
        )
    )


def compare_platforms(spend: DataFrame) -> DataFrame:
    """Compute each platform's totals, ratios and share of overall spend."""
    platform_totals = materialize(aggregate_by(spend, ["platform"], **METRIC_SUMS))
    with_total = platform_totals.withColumn(
        "total", platform_totals.selectExpr("sum(spend)").scalar()
    )
    return with_columns(
        with_ratios(with_total), spend_share_pct=percent("spend", "total")
    ).drop("total")


def executive_summary(spend: DataFrame) -> DataFrame:
    """Roll up totals and ratios by month, office and platform, labeling subtotals in ``level``."""
    group_cols = ["month", "office", "platform"]
    level_expr = """CASE grouping_id() WHEN 0 THEN 'platform' WHEN 1 THEN 'office' WHEN 3 THEN 'month'
                                  ELSE 'total' END"""
    measures = [
        F.expr(f"{sql} AS {name}")
        for name, sql in {"level": level_expr, **METRIC_SUMS}.items()
    ]
    # Pre-aggregate to the finest grain so the rollup does not copy every input row once per level.
    rolled_up = (
        aggregate_by(with_month(spend), group_cols, **METRIC_SUMS)
        .rollup(*group_cols)
        .agg(*measures)
    )
    return with_ratios(rolled_up.selectExpr("level", *group_cols, *METRICS))


def top_campaigns(spend: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top campaigns by spend for each office and month, with their share of its spend."""
    group_cols = ["office", "month"]
    dated_spend = _filter_dated_campaigns(spend)
    campaign_totals = materialize(
        aggregate_by(dated_spend, [*group_cols, *CAMPAIGN_KEY], **_SPEND_AND_LEADS)
    )
    top_n = top_n_per_key(
        campaign_totals,
        group_cols,
        "spend DESC, platform, campaign_id",
        limit,
        "spend_rank",
    )
    return top_n.join(
        aggregate_by(campaign_totals, group_cols, total="sum(spend)"), group_cols
    ).selectExpr(
        *group_cols,
        "spend_rank",
        *CAMPAIGN_KEY,
        *_SPEND_AND_LEADS,
        f"{cost_per('spend', 'leads')} AS cpl",
        f"{percent('spend', 'total')} AS spend_share_pct",
    )


def pacing(spend: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compare month-to-date campaign spend with the latest budget. A ``pace`` of 1 is on plan."""
    join_keys = [*CAMPAIGN_KEY, "month"]
    latest_budgets = newest(
        with_columns(budgets, month=month_start("budget_month")),
        join_keys,
        ["budget_id"],
    )
    mtd_spend_expr = cast_money(
        f"sum(spend) OVER ({_PER_CAMPAIGN}, month ORDER BY date)"
    )
    daily_spend = with_columns(
        with_month(campaign_days(spend)), mtd_spend=mtd_spend_expr
    )
    pace_expr = ratio("mtd_spend * day(last_day(date))", "budget * day(date)")
    return lookup_join(
        daily_spend, latest_budgets.selectExpr(*join_keys, "budget"), join_keys
    ).selectExpr(
        *CAMPAIGN_KEY,
        "date",
        "spend",
        "mtd_spend",
        "budget",
        f"IF(budget > 0, {pace_expr}, NULL) AS pace",
    )


def month_over_month(spend: DataFrame) -> DataFrame:
    """Compare monthly campaign totals with the previous calendar month (null if it has no rows)."""
    monthly_totals = aggregate_by(
        _filter_dated_campaigns(spend), [*CAMPAIGN_KEY, "month"], **_SPEND_AND_LEADS
    )
    month_window = f"OVER ({_PER_CAMPAIGN} ORDER BY month)"
    is_consecutive = f"lag(month) {month_window} = add_months(month, -1)"
    with_previous = with_columns(
        monthly_totals,
        previous_spend=f"IF({is_consecutive}, lag(spend) {month_window}, NULL)",
        previous_leads=f"IF({is_consecutive}, lag(leads) {month_window}, NULL)",
    )
    return with_columns(
        with_previous,
        spend_change=cast_money("spend - previous_spend"),
        spend_change_pct=percent("spend - previous_spend", "previous_spend"),
        leads_change_pct=percent("leads - previous_leads", "previous_leads"),
    )


def detect_spikes(spend: DataFrame, days: int = 7, num_stddevs: float = 3) -> DataFrame:
    """Flag daily campaign spend that exceeds a rolling threshold.

    The threshold is the mean of the preceding ``days`` plus ``num_stddevs`` standard deviations.
    """
    baseline_window = f"""OVER ({_PER_CAMPAIGN} ORDER BY unix_date(date)
                       RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING)"""
    # Whole cents are exact as doubles, so the mean of a constant baseline has no rounding error.
    with_baseline = with_columns(
        with_columns(campaign_days(spend), cents="double(spend * 100)"),
        baseline_days=f"int(count(cents) {baseline_window})",
        usual=f"avg(cents) {baseline_window} + {num_stddevs} * stddev_samp(cents) {baseline_window}",
    )
    flagged = with_columns(
        with_baseline,
        threshold="usual / 100",
        is_spike="coalesce(cents > usual, false)",
    )
    return flagged.drop("cents", "usual")
