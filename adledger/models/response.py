"""Linear model of lead response to spend."""

from pyspark.sql import DataFrame

from adledger.operators.relational import with_columns, aggregate_by


def _spread(x: str, y: str) -> str:
    """Build SQL for two columns' covariance times the squared row count, exact barring overflow."""
    sum_xy = f"sum({x} * {y})"
    exact = f"""try_subtract(try_multiply(count(*), {sum_xy}),
                             try_multiply(sum({x}), sum({y})))"""
    approximate = f"count(*) * double({sum_xy}) - double(sum({x})) * sum({y})"
    return f"coalesce(double({exact}), {approximate})"


def fit_lead_response(fact: DataFrame) -> DataFrame:
    """Fit a least-squares regression of leads on spend over the fact rows, per platform and office.

    ``marginal_cpl`` is the cost of one additional lead. The sums are exact integers, so the result
    does not depend on row order, and a flat line has a slope of exactly zero.
    """
    observations = with_columns(
        fact,
        cents="CAST(spend * 100 AS decimal(20,0))",
        leads="CAST(leads AS decimal(17,0))",
    )
    stats = aggregate_by(
        observations,
        ["platform", "office"],
        fact_rows="count(*)",
        mean_spend="double(sum(cents)) / 100 / count(*)",
        mean_leads="double(sum(leads)) / count(*)",
        in_spend=_spread("cents", "cents"),
        in_leads=_spread("leads", "leads"),
        shared=_spread("cents", "leads"),
    )
    return with_columns(stats, slope="try_divide(100 * shared, in_spend)").selectExpr(
        "platform",
        "office",
        "fact_rows",
        "slope",
        "mean_leads - slope * mean_spend AS intercept",
        "try_divide(shared * shared, in_spend * in_leads) AS r_squared",
        "IF(slope > 0, 1 / slope, NULL) AS marginal_cpl",
    )
