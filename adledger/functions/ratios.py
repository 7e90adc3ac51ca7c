"""Monetary totals and derived ratios. Every ratio is null when its denominator is zero."""

MONEY_TYPE = "decimal(22,2)"


def cast_money(amount: str) -> str:
    """Cast an amount to the decimal type used for all monetary totals."""
    return f"CAST({amount} AS {MONEY_TYPE})"


def sum_money(amount: str) -> str:
    """Sum an amount, returning 0 when there are no non-null values."""
    return cast_money(f"coalesce(sum({amount}), 0)")


def _divide_half_up(doubled_bigint: str, doubled_decimal: str, divisor: str) -> str:
    """Divide and round half up to an integer, given twice the non-negative dividend.

    Decimal division already rounds, so rounding its result risks double rounding. Integer division
    is exact, and much faster in 64 bits; ``doubled_bigint`` is null on 64-bit overflow.
    """
    quotient = (
        f"coalesce({doubled_bigint} div {divisor}, {doubled_decimal} div {divisor})"
    )
    return f"IF({divisor} > 0, ({quotient} + 1) div 2, NULL)"


def cost_per(spend: str, count: str) -> str:
    """Divide non-negative spend by a count, rounding the exact quotient half up to cents."""
    cents = _divide_half_up(
        f"try_cast({spend} * 200 AS bigint)", f"({spend} * 200)", count
    )
    return cast_money(f"{cents} * 0.01")


def click_through_pct(clicks: str, impressions: str) -> str:
    """Compute CTR as a percentage, rounding the exact quotient half up to 4 decimal places."""
    doubled_bigint = f"try_multiply({clicks}, 2000000L)"
    millionths = _divide_half_up(doubled_bigint, f"({clicks} * 2000000BD)", impressions)
    return f"CAST({millionths} * 0.0001 AS decimal(26,4))"


def ratio(part: str, whole: str) -> str:
    """Divide ``part`` by ``whole`` without rounding."""
    return f"try_divide(double({part}), double({whole}))"


def percent(part: str, whole: str) -> str:
    """Return ``part`` as a percentage of ``whole`` without rounding."""
    return f"try_divide(100 * double({part}), double({whole}))"
