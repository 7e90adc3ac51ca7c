"""Helpers for building SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from itertools import chain


def literal(value: str | int | date | datetime) -> str:
    """Format a value as a SQL literal. Naive datetimes are treated as UTC."""
    if isinstance(value, datetime):
        return (
            f"TIMESTAMP_LTZ '{value.replace(tzinfo=value.tzinfo or UTC).isoformat()}'"
        )
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Spark applies ${...} variable substitution even inside quoted strings.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return str(value)


def literal_list(values: Iterable[str | int]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(literal(value) for value in values)


def is_in(value: str, allowed: Iterable[str | int]) -> str:
    """Check whether ``value`` is in ``allowed``, which may be empty."""
    literals = literal_list(allowed)
    return f"({value} IN ({literals}))" if literals else "false"


def map_lookup(value: str, mapping: Mapping[str, str | int]) -> str:
    """Look up ``value`` in a small static mapping, returning null if the key is missing."""
    return f"try_element_at(map({literal_list(chain.from_iterable(mapping.items()))}), {value})"


def _anchor_pattern(pattern: str) -> str:
    return literal(rf"\A(?:{pattern})\z")


def matches(text: str, pattern: str) -> str:
    """Check whether ``text``, including any trailing newline, fully matches a regex."""
    return f"({text} RLIKE {_anchor_pattern(pattern)})"


def matching_or_empty(text: str, pattern: str) -> str:
    """Return ``text`` if it fully matches a regex, else an empty string."""
    return f"regexp_extract({text}, {_anchor_pattern(pattern)}, 0)"


def pushdown_barrier(value: str) -> str:
    """Wrap ``value`` in a no-op generator to block predicate pushdown.

    The optimizer inlines a column's expression into any filter on that column, which repeats
    expensive work such as JSON parsing. It cannot do so across a generator.
    """
    return f"explode_outer(array({value}))"


def let(body: str, /, **bindings: str) -> str:
    """Evaluate ``body`` with named bindings, each of which may reference earlier ones.

    Each binding is evaluated once per row, even when ``body`` references it inside a lambda.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
