"""Sales reports on CRM leads: attribution, sync rate, response time and conversion."""

from pyspark.sql import DataFrame

from adledger.functions.ratios import percent, ratio, sum_money
from adledger.functions.times import micros_between, utc_date, utc_month
from adledger.operators.quantiles import exact_quantiles
from adledger.operators.relational import with_columns, aggregate_by
from adledger.session import materialize

_BUCKET_MICROS = 10_000_000


def unattributed_share(persons: DataFrame) -> DataFrame:
    """Compute the percentage of unique leads not attributed to a campaign, by office and month."""
    counts = aggregate_by(
        with_columns(persons, month=utc_month("created_at")),
        ["office", "month"],
        leads="count(*)",
        unattributed="count_if(source_type = 'organic')",
    )
    return with_columns(counts, unattributed_pct=percent("unattributed", "leads"))


def sync_rate(forms: DataFrame) -> DataFrame:
    """Compute the share of submitted forms synced to the CRM, by platform and day."""
    counts = aggregate_by(
        with_columns(forms, date=utc_date("submitted_at")),
        ["platform", "date"],
        form_leads="count(*)",
        matched="count_if(is_synced)",
    )
    return with_columns(counts, sync_rate=ratio("matched", "form_leads"))


def speed_to_lead(persons: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of time to first contact by office.

    Leads that were never contacted, or whose contact predates their creation, are counted separately.
    """
    wait_expr = micros_between("created_at", "first_contact_at")
    wait_times = materialize(persons.selectExpr("office", f"{wait_expr} AS wait"))
    counts = aggregate_by(
        wait_times,
        ["office"],
        leads="count(*)",
        uncontacted="count_if(wait IS NULL)",
        negative_waits="count_if(wait < 0)",
        mean_secs="avg(IF(wait >= 0, wait, NULL)) / 1e6",
    )
    probabilities = {"median": 0.5, "p90": 0.9}
    quantiles = exact_quantiles(
        wait_times.filter("wait >= 0"),
        ["office"],
        "wait",
        probabilities,
        _BUCKET_MICROS,
    )
    return counts.join(quantiles, "office", "left").selectExpr(
        *counts.columns, *(f"{name} / 1e6 AS {name}_secs" for name in probabilities)
    )


def counselor_performance(persons: DataFrame) -> DataFrame:
    """Compute conversion by counselor and office. ``persons`` must include contract totals."""
    counts = aggregate_by(
        persons,
        ["counselor_id", "office"],
        leads="count(*)",
        converted="count_if(contracts > 0)",
        contracts="sum(contracts)",
        contract_value=sum_money("contract_value"),
    )
    return with_columns(counts, conversion_rate=ratio("converted", "leads"))


def funnel(persons: DataFrame) -> DataFrame:
    """Count created, contacted and signed leads per monthly cohort. Signing implies contact."""
    counts = aggregate_by(
        with_columns(persons, month=utc_month("created_at")),
        ["month", "office", "source_type"],
        created="count(*)",
        contacted="count_if(first_contact_at IS NOT NULL OR contracts > 0)",
        signed="count_if(contracts > 0)",
    )
    return with_columns(
        counts,
        contact_rate=ratio("contacted", "created"),
        sign_rate=ratio("signed", "contacted"),
    )
