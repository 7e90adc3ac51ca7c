"""Strict parsers that convert JSON variant values to typed columns.

Each parser returns null for a missing, null or invalid value, and never raises.
Decoding a variant is expensive, so each parser does it only once in the common case.

Strings and plain decimal numbers are parsed exactly. A variant would store any other number as a
double, so JSON goes through :func:`normalize_json_numbers` before it is parsed.
"""

import re
from collections.abc import Iterable

from adledger.functions.sql import let, literal, matches, matching_or_empty

_INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_DECIMAL_PATTERN = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
# Longer exponents are very slow to rescale, and can only underflow to zero or overflow.
_AMOUNT_PATTERN = rf" *\+?{_DECIMAL_PATTERN}(?:[eE][+-]?0*[0-9]{{1,3}})? *"
_UNDERFLOW_PATTERN = rf" *\+?{_DECIMAL_PATTERN}[eE]-0*[1-9][0-9]{{3,}} *"
_ZERO_PATTERN = r" *[+-]?(?:0+(?:\.0*)?|\.0+)(?:[eE][+-]?[0-9]+)? *"

_DATE_PART_PATTERNS = {
    "YYYY": "(?<y>(?!0000)[0-9]{4})",
    "MM": "(?<m>[0-9]{2})",
    "DD": "(?<d>[0-9]{2})",
}

_TOKEN_PATTERN = r"""(?s)"(?:[^"\\]++|\\.)*+"|[-+.0-9eE]++|."""
_NUMBER_PATTERN = r"(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?"
_LONG_OR_SCIENTIFIC_PATTERN = r":\s*+-?+[0-9](?:[0-9.]{37}|[0-9.]*+[eE])"
_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9:]{5})"


def normalize_json_numbers(json: str) -> str:
    """Rewrite numeric JSON fields below 10^19 as plain decimals of at most 38 digits.

    Any nonzero digits after the 18th decimal place become a sticky 1 in the 19th. This preserves
    the number's sign and the result of any coarser rounding. Malformed JSON stays malformed.
    """

    def extract_group(group: int) -> str:
        return f"regexp_extract(token, {literal(_NUMBER_PATTERN)}, {group})"

    plain_decimal = let(
        f"""CASE WHEN digits = '' THEN '0' WHEN point > 19 THEN token ELSE concat(
            {extract_group(1)}, IF(point > 0, rpad(digits, point, '0'), '0'), '.', rpad(fraction, 18, '0'),
            int(substring(fraction, 19) RLIKE '[1-9]')) END""",
        digits=f"trim(LEADING '0' FROM {extract_group(2)} || {extract_group(3)})",
        point=f"""int(greatest(-19, least(20,
            length(digits) - length({extract_group(3)}) + coalesce(try_cast({extract_group(4)} AS double), 0))))""",
        fraction="repeat('0', -point) || substring(digits, greatest(point, 0) + 1)",
    )
    rewritten = f"""transform(regexp_extract_all({json}, {literal(_TOKEN_PATTERN)}, 0),
        token -> IF({matches("token", _NUMBER_PATTERN)}, {plain_decimal}, token))"""
    return f"IF({json} RLIKE {literal(_LONG_OR_SCIENTIFIC_PATTERN)}, array_join({rewritten}, ''), {json})"


def get_field(value: str, path: str) -> str:
    """Return the value at a dotted path in a JSON object."""
    return f"try_variant_get({value}, '$.{path}')"


def is_missing_or_null(value: str) -> str:
    """Check whether a value is missing or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def is_number(value: str) -> str:
    """Check whether a value is a JSON number, as opposed to a numeric string."""
    return f"(schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)')"


def text(value: str) -> str:
    """Return an unescaped JSON string. Numbers are rejected, as they lose an ID's leading zeros."""
    return f"IF(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def fields_as_strings(value: str, field_names: Iterable[str]) -> list[str]:
    """Extract fields of a JSON object as string columns with the same names."""
    return [f"{text(get_field(value, name))} AS {name}" for name in field_names]


def integer(value: str) -> str:
    """Parse an integer string or a JSON number as a bigint, truncating numbers toward zero."""
    parsed = (
        f"try_cast({matching_or_empty(f'string({value})', _INTEGER_PATTERN)} AS bigint)"
    )
    truncated = f"IF({is_number(value)}, try_cast({value} AS bigint), NULL)"
    return f"coalesce({parsed}, {truncated})"


def count_or_null(number: str) -> str:
    """Cast an integer to a 32-bit count, returning null if it is negative or overflows."""
    return f"try_cast(nullif(greatest({number}, -1), -1) AS int)"


def count(value: str) -> str:
    """Parse an integer from 0 to 2147483647."""
    return count_or_null(integer(value))


def optional_count(value: str) -> str:
    """Parse a count, defaulting to 0 when it is missing or null."""
    return count_or_null(f"IF({is_missing_or_null(value)}, 0, {integer(value)})")


def _non_negative(value: str, decimal_type: str) -> str:
    value_str = f"string({value})"
    parsed = (
        f"try_cast({matching_or_empty(value_str, _AMOUNT_PATTERN)} AS {decimal_type})"
    )
    return f"coalesce({parsed}, IF({matches(value_str, f'{_ZERO_PATTERN}|{_UNDERFLOW_PATTERN}')}, 0BD, NULL))"


def amount(value: str) -> str:
    """Parse a non-negative number or numeric string, then round half up to ``decimal(12,4)``."""
    return _non_negative(value, "decimal(12,4)")


def amount_in_micros(value: str) -> str:
    """Parse an amount reported in micros and convert it to currency units."""
    return f"try_cast({_non_negative(value, 'decimal(31,16)')} * 0.000001 AS decimal(12,4))"


def calendar_date(value: str, layout: str = "YYYY-MM-DD") -> str:
    """Parse a valid date string that exactly matches ``layout``, a format of YYYY, MM and DD."""
    pattern = re.sub(
        "|".join(_DATE_PART_PATTERNS),
        lambda match: _DATE_PART_PATTERNS[match[0]],
        re.escape(layout),
    )
    date_str = matching_or_empty(text(value), pattern)
    if layout != "YYYY-MM-DD":
        part_order = sorted(_DATE_PART_PATTERNS, key=layout.index)
        iso_template = "-".join(
            f"${part_order.index(part) + 1}" for part in _DATE_PART_PATTERNS
        )
        date_str = f"regexp_replace({date_str}, {literal(pattern)}, '{iso_template}')"
    return f"try_cast({date_str} AS date)"


def instant(value: str) -> str:
    """Parse a valid ISO 8601 timestamp string that includes seconds and a time zone."""
    return f"try_cast({matching_or_empty(text(value), _TIMESTAMP_PATTERN)} AS timestamp_ltz)"
