"""Clean and normalize free-text fields from lead forms."""

from adledger.functions.sql import literal

_WHITESPACE = literal(" \t\r\n")
_REPLACEMENT_CHARACTER = "�"


def trim_to_null(text: str) -> str:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return f"nullif(btrim({text}, {_WHITESPACE}), '')"


def phone_digits(phone: str) -> str:
    """Return the digits of a phone number, or null if it has none."""
    return f"nullif(regexp_replace({phone}, '[^0-9]+', ''), '')"


def normalize_email(email: str) -> str:
    """Trim and lowercase an email address for matching."""
    return f"lower({trim_to_null(email)})"


def query_parameter(url: str, name: str) -> str:
    """Return the undecoded value of the first query parameter called ``name``, or null if empty.

    Landing page URLs are often invalid, so only the query string needs to be well formed.
    """
    pattern = literal(rf"\A[^?#]*\?(?:[^#]*?&)??\Q{name}\E=([^&#]*)")
    return f"nullif(regexp_extract({url}, {pattern}, 1), '')"


def percent_decode(encoded: str) -> str:
    """Decode form-encoded UTF-8 text, returning null for an invalid escape or byte sequence."""
    has_invalid_escape = f"{encoded} RLIKE '%(?![0-9A-Fa-f]{{2}})'"
    # Spark decodes invalid bytes as U+FFFD, so mask existing U+FFFD characters to tell them apart.
    masked = f"regexp_replace({encoded}, '(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}', '_')"
    has_invalid_bytes = (
        f"contains(try_url_decode({masked}), '{_REPLACEMENT_CHARACTER}')"
    )
    return f"IF({has_invalid_escape} OR {has_invalid_bytes}, NULL, try_url_decode({encoded}))"
