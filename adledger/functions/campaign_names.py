"""Parse and validate campaign names of the form PLATFORM_MARKET_OFFICE_YYYYQn_OBJECTIVE."""

import re
from collections.abc import Sequence

from adledger.functions.sql import literal, matches, map_lookup
from adledger.settings import OFFICES, UNKNOWN_OFFICE

# Allowed values for the first and last parts of a campaign name.
PLATFORM_CODES = ("FB", "GG", "TT", "ZL")
OBJECTIVES = ("Lead", "Conv", "View", "Message", "Traffic")


def _name_part(name: str, position: int) -> str:
    return f"split_part({name}, '_', {position})"


def _regex_alternation(values: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, values))})"


def office_from_name(name: str, offices: Sequence[str] = OFFICES) -> str:
    """Return the name's third part if it exactly matches an office, else ``UNKNOWN_OFFICE``."""
    # This runs for every ad row, and is several times faster than splitting the whole name.
    office_part = (
        f"substring_index(substring_index(concat({name}, '__'), '_', 3), '_', -1)"
    )
    matched_office = map_lookup(office_part, {office: office for office in offices})
    return f"coalesce({matched_office}, {literal(UNKNOWN_OFFICE)})"


def is_conventional(name: str, offices: Sequence[str] = OFFICES) -> str:
    """Check whether all five parts follow the naming convention. A null name yields false."""
    parts = [
        _regex_alternation(PLATFORM_CODES),
        "[^_]+",
        _regex_alternation(offices),
        "[0-9]{4}Q[1-4]",
    ]
    return f"coalesce({matches(name, '_'.join([*parts, _regex_alternation(OBJECTIVES)]))}, false)"


def parse_name_parts(name: str, offices: Sequence[str] = OFFICES) -> dict[str, str]:
    """Parse a name into columns. If the name is invalid, all parts except the office are null."""
    is_valid = is_conventional(name, offices)
    return {
        "is_conventional": is_valid,
        "platform_code": f"IF({is_valid}, {_name_part(name, 1)}, NULL)",
        "market": f"IF({is_valid}, {_name_part(name, 2)}, NULL)",
        "office": office_from_name(name, offices),
        "year": f"IF({is_valid}, int(left({_name_part(name, 4)}, 4)), NULL)",
        "quarter": f"IF({is_valid}, int(right({_name_part(name, 4)}, 1)), NULL)",
        "objective": f"IF({is_valid}, {_name_part(name, 5)}, NULL)",
    }
