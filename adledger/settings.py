"""Business defaults shared by the jobs and reports."""

# The offices that campaigns can be run for, and the label used when none is known.
OFFICES = ("HCM", "HN", "DN")
UNKNOWN_OFFICE = "UNKNOWN"

# The ad platforms that feed the spend fact table, and the source name used to log the CRM.
PLATFORMS = ("facebook", "google", "tiktok", "zalo")
CRM = "crm"

# Platforms attribute conversions up to this many days back, so each run re-fetches that window.
LOOKBACK_DAYS = 7

# A daily feed is stale once it is one hour overdue.
FRESHNESS_HOURS = 25

# Archive partitions older than this are rarely read, so they are stored compressed.
COMPACT_AFTER_DAYS = 30

# No real person submits more leads than this, so a phone or email above the limit is a placeholder.
MAX_LEADS_PER_CONTACT = 25
