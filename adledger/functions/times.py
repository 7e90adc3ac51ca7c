"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from adledger.functions.sql import literal

SECONDS_PER_DAY = 86_400


def time_bucket(timestamp: str, seconds: int) -> str:
    """Return the index of a timestamp's ``seconds``-long bucket, counted from the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / {seconds})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({time_bucket(timestamp, SECONDS_PER_DAY)}))"


def utc_hhmmss(timestamp: str) -> str:
    """Format a timestamp's UTC time of day as HHMMSS."""
    second = f"pmod(unix_seconds({timestamp}), {SECONDS_PER_DAY})"
    return f"format_string('%02d%02d%02d', {second} div 3600, {second} div 60 % 60, {second} % 60)"


def utc_midnight(day: str) -> str:
    """Return the timestamp of midnight UTC at the start of a date."""
    return f"timestamp_seconds(bigint(unix_date({day})) * {SECONDS_PER_DAY})"


def month_start(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return month_start(utc_date(timestamp))


def add_hours(timestamp: str, hours: int) -> str:
    """Add elapsed hours to a timestamp, unaffected by daylight saving time."""
    return f"timestamp_micros(unix_micros({timestamp}) + {hours * 3_600_000_000})"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return f"({micros_between(start, end)} / 1e6)"


def whole_seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, rounded half away from zero."""
    return f"(round({micros_between(start, end)}, -6) div 1000000)"


def is_stale(timestamp: str, as_of: datetime, max_age_hours: int) -> str:
    """Check whether a timestamp is null or more than ``max_age_hours`` before ``as_of``."""
    return f"coalesce({add_hours(timestamp, max_age_hours)} < {literal(as_of)}, true)"


def in_period(timestamp: str, since: datetime | None, until: datetime | None) -> str:
    """Check whether a timestamp is in ``[since, until)``. None leaves that side unbounded."""
    bounds = [(">=", since), ("<", until)]
    predicates = [f"{timestamp} {op} {literal(bound)}" for op, bound in bounds if bound]
    return " AND ".join(predicates) or "true"


def in_date_range(timestamp: str, first_day: date | None, last_day: date | None) -> str:
    """Check whether a timestamp is in an inclusive UTC date range. Supports predicate pushdown."""
    since = first_day and datetime.combine(first_day, time(), UTC)
    until = last_day and datetime.combine(last_day + timedelta(days=1), time(), UTC)
    return in_period(timestamp, since, until)
