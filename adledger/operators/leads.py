"""CRM lead staging, campaign attribution, and reconciliation with platform forms."""

from pyspark.sql import DataFrame

from adledger.functions import contacts
from adledger.operators.relational import (
    with_columns,
    top_n_per_key,
    lookup_join,
    newest,
    null_salted_lookup_join,
    union_all,
    anti_join,
)

LEAD_COLUMNS = (
    "lead_id",
    "created_at",
    "first_contact_at",
    "phone",
    "email",
    "fb_lead_id",
    "landing_url",
    "counselor_id",
)

# Sort key that orders a lead's exports from oldest to newest.
EXPORT_ORDER = ("exported_at", "export_id")

# The CRM renamed ``phone_number`` to ``phone``, so either field is accepted.
_NORMALIZATION_EXPRS = {
    "phone": f"coalesce({contacts.phone_digits('phone')}, {contacts.phone_digits('phone_number')})",
    "email": contacts.normalize_email("email"),
    "fb_lead_id": contacts.trim_to_null("fb_lead_id"),
    "landing_url": contacts.trim_to_null("landing_url"),
}
_STAGING_EXPRS = [
    f"{_NORMALIZATION_EXPRS.get(name, name)} AS {name}" for name in LEAD_COLUMNS
]


def get_latest_leads(exports: DataFrame) -> DataFrame:
    """Return the latest export row for each lead, with contact details normalized for matching."""
    latest = newest(exports, ["lead_id"], EXPORT_ORDER)
    return latest.selectExpr(*_STAGING_EXPRS, "export_id", "exported_at")


def stage_leads(exports: DataFrame) -> DataFrame:
    """Build the CRM staging model: :func:`get_latest_leads` without the export metadata columns."""
    return get_latest_leads(exports).selectExpr(*LEAD_COLUMNS)


def staged_leads_view(table: str) -> str:
    """Return the SQL for a view equivalent to :func:`stage_leads` over a catalog table."""
    order_by = ", ".join(f"{column} DESC" for column in EXPORT_ORDER)
    recency_expr = (
        f"row_number() OVER (PARTITION BY lead_id ORDER BY {order_by}) AS recency"
    )
    return f"SELECT {', '.join(_STAGING_EXPRS)} FROM (SELECT *, {recency_expr} FROM {table}) WHERE recency = 1"


def with_campaign_tag(leads: DataFrame) -> DataFrame:
    """Add ``_tag``, the campaign name decoded from the landing URL's ``utm_campaign`` parameter."""
    tagged_leads = with_columns(
        leads, _tag=contacts.query_parameter("landing_url", "utm_campaign")
    )
    return with_columns(tagged_leads, _tag=contacts.percent_decode("_tag"))


def deduplicate_forms(platform_leads: DataFrame) -> DataFrame:
    """Deduplicate form submissions, which platforms may redeliver as exact duplicates."""
    columns = ("fb_lead_id", "platform", "campaign_id", "submitted_at")
    return platform_leads.selectExpr(*columns).distinct()


def campaigns_by_name(ads: DataFrame) -> DataFrame:
    """Map each campaign name to one ``campaign``, breaking ties by lowest platform, then ID."""
    columns = ("campaign_name", "platform", "campaign_id")
    campaigns = ads.filter("campaign_id IS NOT NULL").selectExpr(*columns).distinct()
    first_per_name = top_n_per_key(
        campaigns, ["campaign_name"], "platform, campaign_id", 1, "rank"
    )
    return first_per_name.selectExpr(
        "campaign_name", "struct(platform, campaign_id) AS campaign"
    )


def attribute(leads: DataFrame, platform_leads: DataFrame, ads: DataFrame) -> DataFrame:
    """Attribute each lead by adding its ``source_type``, ``platform`` and ``campaign_id``.

    The source is ``form`` if the lead's form ID matches a platform form with a campaign. Otherwise
    it is ``website`` if the landing URL's tag matches a campaign name in ``ads``. All other leads
    are ``organic``.
    """
    form_campaigns = (
        platform_leads.filter("campaign_id IS NOT NULL")
        .selectExpr("fb_lead_id", "platform", "campaign_id")
        .distinct()
        .selectExpr("fb_lead_id", "struct(platform, campaign_id) AS _by_form")
    )
    tag_campaigns = campaigns_by_name(ads).selectExpr(
        "campaign_name AS _tag", "campaign AS _by_tag"
    )
    leads_with_form = null_salted_lookup_join(
        with_campaign_tag(leads), form_campaigns, "fb_lead_id", spread_by="lead_id"
    )
    return null_salted_lookup_join(
        leads_with_form, tag_campaigns, "_tag", spread_by="lead_id"
    ).selectExpr(
        *leads.columns,
        """CASE WHEN _by_form IS NOT NULL THEN 'form'
                WHEN _by_tag IS NOT NULL THEN 'website'
                ELSE 'organic' END AS source_type""",
        "coalesce(_by_form, _by_tag).platform AS platform",
        "coalesce(_by_form, _by_tag).campaign_id AS campaign_id",
    )


def _synced_form_ids(leads: DataFrame) -> DataFrame:
    return leads.filter("fb_lead_id IS NOT NULL").selectExpr("fb_lead_id").distinct()


def with_sync_status(platform_leads: DataFrame, leads: DataFrame) -> DataFrame:
    """Deduplicate forms and add ``is_synced``, true if any CRM lead references the form."""
    synced_ids = with_columns(_synced_form_ids(leads), is_synced="true")
    forms = lookup_join(deduplicate_forms(platform_leads), synced_ids, ["fb_lead_id"])
    return with_columns(forms, is_synced="is_synced IS NOT NULL")


def reconcile(platform_leads: DataFrame, leads: DataFrame) -> DataFrame:
    """Reconcile CRM leads with platform forms, keeping unmatched rows from both sides.

    ``status`` is ``matched``, ``crm_only`` or ``platform_only``. This is a full outer join written
    as a left join plus an anti join, because Spark cannot split skewed partitions in a full outer
    join, and all leads without a form share a null join key.
    """
    forms = deduplicate_forms(platform_leads)
    leads = leads.selectExpr("fb_lead_id", "lead_id", "created_at")
    crm_leads = null_salted_lookup_join(leads, forms, "fb_lead_id", spread_by="lead_id")
    unmatched_forms = anti_join(forms, _synced_form_ids(leads), ["fb_lead_id"])
    return union_all(
        [
            with_columns(
                crm_leads, status="IF(submitted_at IS NULL, 'crm_only', 'matched')"
            ),
            with_columns(unmatched_forms, status="'platform_only'"),
        ]
    ).selectExpr(
        "fb_lead_id",
        "lead_id",
        "status",
        "platform",
        "campaign_id",
        "submitted_at",
        "created_at",
    )
