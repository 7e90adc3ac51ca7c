"""Approximate percentiles, distinct counts and heavy hitters from bounded-size sketches."""

from pyspark.sql import DataFrame

from adledger.functions.sql import is_in
from adledger.functions.times import month_start, seconds_between, utc_month
from adledger.operators.relational import with_columns, aggregate_by
from adledger.session import materialize_with_metrics

_PERCENTILES = (50, 90, 99)

# A percentile's rank error is at most the row count divided by this value.
_RANK_ACCURACY = 2_000

# Distinct counts are exact up to 2 ** 14 values, with a standard error of 0.8 percent above that.
_SKETCH_BITS = 14


def _approx_percentiles_expr(value_expr: str) -> str:
    fractions = ", ".join(str(percentile / 100) for percentile in _PERCENTILES)
    return f"percentile_approx({value_expr}, array({fractions}), {_RANK_ACCURACY})"


def _percentile_columns(suffix: str) -> list[str]:
    return [
        f"percentiles[{i}] AS p{percentile}_{suffix}"
        for i, percentile in enumerate(_PERCENTILES)
    ]


def wait_percentiles(leads: DataFrame) -> DataFrame:
    """Estimate percentiles of seconds to first contact for contacted leads, by office and month."""
    contacted = leads.filter("first_contact_at >= created_at")
    return aggregate_by(
        with_columns(contacted, month=utc_month("created_at")),
        ["office", "month"],
        contacted="count(*)",
        percentiles=_approx_percentiles_expr(
            seconds_between("created_at", "first_contact_at")
        ),
    ).selectExpr("office", "month", "contacted", *_percentile_columns("secs"))


def cpl_percentiles(fact: DataFrame) -> DataFrame:
    """Compute the range and approximate percentiles of row-level CPL, by platform and office."""
    group_cols = ["platform", "office"]
    return aggregate_by(
        fact.filter("leads > 0"),
        group_cols,
        fact_rows="count(*)",
        min_cpl="min(cpl)",
        percentiles=_approx_percentiles_expr("cpl"),
        max_cpl="max(cpl)",
    ).selectExpr(
        *group_cols, "fact_rows", "min_cpl", *_percentile_columns("cpl"), "max_cpl"
    )


def active_ads(raw_ads: DataFrame) -> DataFrame:
    """Estimate the number of distinct delivered ads per platform by day, by month and overall.

    Daily sketches are built once and unioned for the longer periods. A theta sketch depends only
    on the set of IDs, so row order and duplicates do not affect it.
    """
    delivered = raw_ads.filter(
        "date IS NOT NULL AND ad_id IS NOT NULL AND impressions > 0"
    )
    # Hash the IDs because the sketch ignores empty strings.
    sketch_expr = f"theta_sketch_agg(xxhash64(ad_id), {_SKETCH_BITS})"
    daily_sketches = aggregate_by(
        delivered, ["platform", "date"], ad_rows="count(*)", ads=sketch_expr
    )
    periods_expr = f"stack(3, 'day', date, 'month', {month_start('date')}, 'all', NULL) AS (level, period)"
    return aggregate_by(
        daily_sketches.selectExpr("*", periods_expr),
        ["platform", "level", "period"],
        ad_rows="sum(ad_rows)",
        active_ads=f"theta_sketch_estimate(theta_union_agg(ads, {_SKETCH_BITS}))",
    )


def shared_contacts(leads: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find likely placeholder phones and emails, used by at least ``min_share`` of all leads.

    A frequent-items sketch yields a bounded candidate set with no false negatives and without
    shuffling the contacts. Only those candidates are then counted.
    """
    contact_cols = ["phone", "email"]
    contacts, metrics = materialize_with_metrics(
        leads.selectExpr(*contact_cols), leads="count(*)"
    )
    phones, emails = contacts.freqItems(contact_cols, support=min_share / 2).first()
    candidates = [contact for contact in (*phones, *emails) if contact is not None]
    unpivoted = contacts.unpivot([], contact_cols, "contact_type", "contact")
    return aggregate_by(
        unpivoted.filter(is_in("contact", candidates)),
        unpivoted.columns,
        estimated_leads="count(*)",
    ).filter(f"estimated_leads >= {min_share} * {metrics['leads']}")
