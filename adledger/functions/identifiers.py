"""Build account IDs, archive keys, fact key labels and partition values."""

from adledger.functions.sql import matches
from adledger.functions.times import utc_hhmmss, utc_date


def add_account_prefix(account_id: str) -> str:
    """Add the ``act_`` prefix required by the insights API, unless it is already present."""
    return f"IF(startswith({account_id}, 'act_'), {account_id}, concat('act_', {account_id}))"


def date_partition_values(day: str) -> dict[str, str]:
    """Return the zero-padded year, month and day partition values for a date."""
    patterns = {"year": "yyyy", "month": "MM", "day": "dd"}
    return {
        name: f"date_format({day}, '{pattern}')" for name, pattern in patterns.items()
    }


def safe_partition_value(text: str) -> str:
    """Return ``text`` if it is path-safe, else an MD5-based name. Handles empty and null input."""
    digest = f"concat('md5-', coalesce(md5({text}), 'null'))"
    return f"IF({matches(text, '[a-z0-9_]{1,64}')}, {text}, {digest})"


def archive_key(platform: str, extracted_at: str, entity: str = "ads") -> str:
    """Build the archive key that identifies a batch within its account.

    For example ``raw/facebook/ads/year=2026/month=03/day=05/facebook_2026-03-05_020114.json``.
    """
    day = utc_date(extracted_at)
    partition_path = ", ".join(
        f"'/{name}=', {value}" for name, value in date_partition_values(day).items()
    )
    file_name = (
        f"{platform}, '_', string({day}), '_', {utc_hhmmss(extracted_at)}, '.json'"
    )
    return (
        f"concat('raw/', {platform}, '/{entity}', {partition_path}, '/', {file_name})"
    )


def fact_key_label(day: str, platform: str, campaign_id: str, ad_set_id: str) -> str:
    """Build a readable fact key label. Null without a date or campaign; not guaranteed unique."""
    parts = [f"string({day})", platform, campaign_id, f"coalesce({ad_set_id}, 'null')"]
    return "concat({})".format(", '_', ".join(parts))
