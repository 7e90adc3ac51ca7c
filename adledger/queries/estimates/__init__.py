"""Queries based on full-table sketches and statistical models."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from adledger.functions.times import in_period
from adledger.models import conversion, forecast, response
from adledger.operators.counselors import with_counselor_office
from adledger.queries.inputs import Inputs
from adledger.reports import estimates
from adledger.reports.spend import campaign_days
from adledger.session import materialize, new_scratch_path


def speed_to_lead_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of time to first contact by office and month, over all leads."""
    inputs = Inputs(spark, data_dir)
    return estimates.wait_percentiles(
        with_counselor_office(inputs.leads(), inputs.postings())
    )


def cpl_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily cost-per-lead quantiles by platform and office, for setting thresholds."""
    return estimates.cpl_percentiles(Inputs(spark, data_dir).spend_fact())


def active_ads_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each platform's distinct count of delivered ads by day, by month and overall."""
    return estimates.active_ads(Inputs(spark, data_dir).table("raw_ads"))


def shared_contacts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency phones and emails that merge unrelated leads into one person."""
    return estimates.shared_contacts(Inputs(spark, data_dir).leads())


def lead_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model lead response to spend and the marginal cost per lead, by platform and office."""
    return response.fit_lead_response(Inputs(spark, data_dir).spend_fact())


def spend_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2026, 3, 25)
) -> DataFrame:
    """Return forecast and actual spend per active campaign for the week beginning ``start``."""
    daily_spend = materialize(campaign_days(Inputs(spark, data_dir).spend()))
    return forecast.with_actuals(
        forecast.forecast_spend(daily_spend, start), daily_spend
    )


def lead_conversion_model(
    spark: SparkSession,
    data_dir: str,
    trained_until: datetime = datetime(2026, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Train and save a conversion model on leads up to ``trained_until``, then score the rest."""
    inputs = Inputs(spark, data_dir)
    enriched_leads = inputs.credited(
        with_counselor_office(inputs.leads(), inputs.postings())
    )
    leads = materialize(
        conversion.with_outcome(enriched_leads, inputs.table("crm_contracts"))
    )
    train_filter = in_period("created_at", None, trained_until)
    model_path = new_scratch_path(spark, "conversion-model")
    conversion.train(leads.filter(train_filter), model_path)
    scored = conversion.score(leads.filter(f"NOT {train_filter}"), model_path)
    return scored.selectExpr("lead_id", "signed", "score")
