"""Reports on how metrics change as later batches restate them.

``totals`` holds the metrics reported by every accepted batch: one row per batch and fact key.
"""

from pyspark.sql import DataFrame

from adledger.functions.ratios import cast_money, ratio, sum_money
from adledger.functions.times import utc_date
from adledger.operators.batches import BATCH_ORDER
from adledger.operators.relational import (
    with_columns,
    lookup_join,
    newest,
    aggregate_by,
)
from adledger.operators.spend import FACT_KEY, METRIC_SUMS, METRICS
from adledger.settings import LOOKBACK_DAYS

_BATCH_ORDER_WINDOW = (
    f"OVER (PARTITION BY {', '.join(FACT_KEY)} ORDER BY {', '.join(BATCH_ORDER)})"
)
_RUN_DATE = utc_date("extracted_at")


def restatement_history(totals: DataFrame) -> DataFrame:
    """Return each key's first version and every later one that changed a metric, with deltas."""
    metrics_struct = f"struct({', '.join(METRICS)})"
    changed = with_columns(
        totals, same=f"{metrics_struct} <=> lag({metrics_struct}) {_BATCH_ORDER_WINDOW}"
    ).filter("NOT same")
    return changed.selectExpr(
        *FACT_KEY,
        f"row_number() {_BATCH_ORDER_WINDOW} AS version",
        "extracted_at",
        *METRICS,
        f"{cast_money(f'spend - lag(spend) {_BATCH_ORDER_WINDOW}')} AS spend_change",
        f"leads - lag(leads) {_BATCH_ORDER_WINDOW} AS leads_change",
    )


def _with_age(totals: DataFrame) -> DataFrame:
    """Add ``age_days``, the number of days from each row's date to the latest run date."""
    latest_run_date = totals.selectExpr(f"max({_RUN_DATE})").scalar()
    return with_columns(
        totals.withColumn("last_day", latest_run_date),
        age_days="datediff(last_day, date)",
    )


def maturity(totals: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Compare the leads and spend reported by each age from 0 to ``days`` with their final values.

    Only keys at least ``days`` old are included, because more recent ones are not final yet.
    """
    # The value at each age is a cumulative sum of deltas; late deltas affect only the final totals.
    reporting_age_expr = f"least(greatest(datediff({_RUN_DATE}, date), 0), {days + 1})"
    mature = with_columns(
        _with_age(totals).filter(f"age_days >= {days}"), stated_at=reporting_age_expr
    )
    deltas = with_columns(
        newest(mature, [*FACT_KEY, "stated_at"], BATCH_ORDER),
        leads=f"leads - lag(leads, 1, 0) {_BATCH_ORDER_WINDOW}",
        spend=f"spend - lag(spend, 1, 0) {_BATCH_ORDER_WINDOW}",
    )
    stack_args = ", ".join(
        f"""{age}, coalesce(sum(IF(stated_at <= {age}, leads, 0)), 0), coalesce(sum(leads), 0),
            {sum_money(f"IF(stated_at <= {age}, spend, 0)")}, {sum_money("spend")}"""
        for age in range(days + 1)
    )
    totals_by_age = aggregate_by(
        deltas, ["stated_at"], leads="sum(leads)", spend="sum(spend)"
    ).selectExpr(
        f"stack({days + 1}, {stack_args})"
        " AS (age_days, known_leads, final_leads, known_spend, final_spend)"
    )
    return with_columns(totals_by_age, leads_share=ratio("known_leads", "final_leads"))


def nowcast(totals: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Estimate final leads and cost per lead by campaign and recent date, using :func:`maturity`."""
    factors = maturity(totals, days).selectExpr(
        "age_days", f"coalesce({ratio('final_leads', 'known_leads')}, 1) AS factor"
    )
    recent = _with_age(totals).filter(f"age_days >= 0 AND age_days < {days}")
    campaign_totals = aggregate_by(
        newest(recent, FACT_KEY, BATCH_ORDER),
        ["date", "platform", "campaign_id", "age_days"],
        spend=METRIC_SUMS["spend"],
        leads=METRIC_SUMS["leads"],
    )
    return with_columns(
        lookup_join(campaign_totals, factors, ["age_days"]),
        expected_leads="leads * factor",
        expected_cpl=ratio("spend", "leads * factor"),
    )
