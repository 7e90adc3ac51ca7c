"""Daily spend forecasts for active campaigns.

A forecast is the campaign's level times a weekday effect, or zero if the campaign has probably
ended. Weekday effects and the probability that an inactive campaign resumes are estimated from
the full history of all campaigns. Working in log space makes the level robust to isolated spikes.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions.ratios import cast_money
from adledger.functions.sql import literal
from adledger.operators.campaigns import CAMPAIGN_KEY
from adledger.operators.relational import with_columns, aggregate_by

HORIZON_DAYS = 7

# Half-life of the exponentially decaying weights used to estimate a campaign's level.
HALF_LIFE_DAYS = 5

_CAMPAIGN_WINDOW = "PARTITION BY platform, campaign_id"


def _weekday_effects(history: DataFrame) -> DataFrame:
    """Return each weekday's mean log-spend deviation from the campaign mean (at most 7 rows)."""
    centred = with_columns(
        history, deviation=f"log_spend - avg(log_spend) OVER ({_CAMPAIGN_WINDOW})"
    )
    return aggregate_by(centred, ["weekday"], effect="avg(deviation)")


def _resume_probabilities(history: DataFrame) -> DataFrame:
    """Estimate the probability that spend resumes within a week, by days inactive (7 rows)."""
    gap_days = f"age - lead(age) OVER ({_CAMPAIGN_WINDOW} ORDER BY age DESC) - 1"
    # Exclude gaps that began in the last two weeks, as they may not have had time to end.
    mature_gaps = with_columns(history, silence=gap_days).filter(
        f"age > {2 * HORIZON_DAYS}"
    )
    gap_counts = aggregate_by(mature_gaps, ["silence"], cases="count(*)").selectExpr(
        "*", f"explode(sequence(0, {HORIZON_DAYS - 1})) AS silent_days"
    )
    return aggregate_by(
        gap_counts.filter("silence IS NULL OR silence >= silent_days"),
        ["silent_days"],
        resumes=f"sum(IF(silence < silent_days + {HORIZON_DAYS}, cases, 0)) / sum(cases)",
    )


def forecast_spend(daily_spend: DataFrame, start: date) -> DataFrame:
    """Return a week of ``forecast_spend`` from ``start`` for campaigns with spend the week before.

    ``daily_spend`` holds spend per campaign and date, and is read several times. Dates on or after
    ``start`` are ignored. ``baseline_spend`` is the unweighted daily mean of the previous week.
    """
    start_sql = literal(start)
    history = with_columns(
        daily_spend.filter(f"date < {start_sql} AND spend > 0"),
        age=f"datediff({start_sql}, date)",
        weekday="weekday(date)",
        log_spend="ln(spend)",
    )
    effects = F.broadcast(_weekday_effects(history))
    resume_probs = F.broadcast(_resume_probabilities(history))
    weight = f"pow(0.5, age / {HALF_LIFE_DAYS})"
    active_campaigns = aggregate_by(
        history.join(effects, "weekday"),
        CAMPAIGN_KEY,
        level=f"try_divide(sum({weight} * (log_spend - effect)), sum({weight}))",
        silent_days="min(age) - 1",
        baseline_spend=f"double(sum(IF(age <= {HORIZON_DAYS}, spend, 0))) / {HORIZON_DAYS}",
    ).filter(f"silent_days < {HORIZON_DAYS}")

    horizon = active_campaigns.selectExpr(
        "*", f"explode(sequence(0, {HORIZON_DAYS - 1})) AS ahead"
    )
    horizon = with_columns(
        with_columns(horizon, date=f"date_add({start_sql}, ahead)"),
        weekday="weekday(date)",
    )
    forecast_expr = "IF(resumes < 0.5, 0, round(exp(level + coalesce(effect, 0)), 2))"
    return (
        horizon.join(effects, "weekday", "left")
        .join(resume_probs, "silent_days", "left")
        .selectExpr(
            *CAMPAIGN_KEY,
            "date",
            "baseline_spend",
            f"{forecast_expr} AS forecast_spend",
        )
    )


def with_actuals(forecast: DataFrame, daily_spend: DataFrame) -> DataFrame:
    """Join ``actual_spend`` onto a forecast, defaulting to 0 for dates with no spend."""
    join_key = [*CAMPAIGN_KEY, "date"]
    return forecast.join(daily_spend, join_key, "left").selectExpr(
        *join_key,
        f"{cast_money('coalesce(spend, 0)')} AS actual_spend",
        "baseline_spend",
        "forecast_spend",
    )
