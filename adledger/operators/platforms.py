"""Schema mappings for each ad platform's raw records.

To add a platform, declare the source path and parser for each staging column. Validation, staging,
the daily job, replay and streaming are all driven by that mapping.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from adledger.functions import actions
from adledger.functions.json_values import (
    amount,
    amount_in_micros,
    calendar_date,
    count,
    optional_count,
    text,
)
from adledger.settings import LOOKBACK_DAYS

STAGING_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "ad_set_id",
    "ad_set_name",
    "ad_id",
    "ad_name",
    "date",
    "spend",
    "impressions",
    "clicks",
    "leads",
)


@dataclass(frozen=True)
class Field:
    """A source field's dotted path and its parser, which gives a typed value or null if invalid."""

    path: str
    read: Callable[[str], str] = text
    # Alternative path that takes precedence when present in the record.
    overridden_by: str | None = None

    @property
    def paths(self) -> list[str]:
        """Source paths in order of precedence."""
        return [path for path in (self.overridden_by, self.path) if path]


@dataclass(frozen=True)
class Platform:
    """An ad platform's name, source-to-staging field mapping, and restatement lookback window."""

    name: str
    campaign_id: Field
    campaign_name: Field
    ad_set_id: Field
    ad_set_name: Field
    ad_id: Field
    ad_name: Field
    date: Field
    spend: Field
    impressions: Field
    clicks: Field
    leads: Field
    lookback_days: int = LOOKBACK_DAYS

    @property
    def fields(self) -> dict[str, Field]:
        """Source fields keyed by staging column."""
        return {column: getattr(self, column) for column in STAGING_COLUMNS}


FACEBOOK = Platform(
    name="facebook",
    campaign_id=Field("campaign_id"),
    campaign_name=Field("campaign_name"),
    ad_set_id=Field("adset_id"),
    ad_set_name=Field("adset_name"),
    ad_id=Field("ad_id"),
    ad_name=Field("ad_name"),
    date=Field("date_start", calendar_date),
    spend=Field("spend", amount),
    impressions=Field("impressions", count),
    clicks=Field("clicks", count),
    leads=Field("actions", actions.lead_count),
)

GOOGLE = Platform(
    name="google",
    campaign_id=Field("campaign.id"),
    campaign_name=Field("campaign.name"),
    ad_set_id=Field("ad_group.id"),
    ad_set_name=Field("ad_group.name"),
    ad_id=Field("ad.id"),
    ad_name=Field("ad.name"),
    date=Field("day", calendar_date),
    spend=Field("metrics.cost_micros", amount_in_micros),
    impressions=Field("metrics.impressions", count),
    clicks=Field("metrics.clicks", count),
    leads=Field("metrics.conversions", optional_count),
)

TIKTOK = Platform(
    name="tiktok",
    campaign_id=Field("campaign_id"),
    campaign_name=Field("campaign_name"),
    ad_set_id=Field("adgroup_id"),
    ad_set_name=Field("adgroup_name"),
    ad_id=Field("ad_id"),
    ad_name=Field("ad_name"),
    date=Field("stat_day", calendar_date),
    spend=Field("metrics.spend", amount),
    impressions=Field("metrics.impressions", count),
    clicks=Field("metrics.clicks", count),
    leads=Field("metrics.leads", optional_count),
)

ZALO = Platform(
    name="zalo",
    campaign_id=Field("campaignId"),
    campaign_name=Field("campaignName"),
    ad_set_id=Field("groupId"),
    ad_set_name=Field("groupName"),
    ad_id=Field("adId"),
    ad_name=Field("adName"),
    date=Field("day", partial(calendar_date, layout="DD/MM/YYYY")),
    spend=Field("cost", amount),
    impressions=Field("views", count),
    clicks=Field("clicks", count),
    leads=Field("forms", optional_count),
)

ALL_PLATFORMS = (FACEBOOK, GOOGLE, TIKTOK, ZALO)
