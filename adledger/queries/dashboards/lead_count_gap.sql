WITH campaigns AS (
    SELECT platform, campaign_id FROM raw_ads UNION SELECT platform, campaign_id FROM platform_leads
),
reported AS (SELECT platform, campaign_id, sum(leads) AS leads FROM fct_ad_spend GROUP BY ALL),
forms AS (
    SELECT
        platform, campaign_id,
        count(DISTINCT fb_lead_id) AS submitted,
        count(*) FILTER (status = 'platform_only') AS lost
    FROM leads_reconciled
    GROUP BY ALL
),
credited AS (
    SELECT platform, campaign_id, count(*) AS entries, count(*) FILTER (is_survivor) AS survivors
    FROM lead_attribution
    JOIN lead_dedup USING (lead_id)
    GROUP BY ALL
)
SELECT
    platform, campaign_id,
    coalesce(leads, 0)::BIGINT AS reported_leads,
    coalesce(submitted, 0) AS form_leads,
    coalesce(lost, 0) AS unsynced_forms,
    coalesce(entries, 0) AS crm_entries,
    coalesce(entries - survivors, 0) AS duplicates,
    coalesce(survivors, 0) AS crm_leads,
    reported_leads - coalesce(survivors, 0) AS gap
FROM campaigns
LEFT JOIN reported USING (platform, campaign_id)
LEFT JOIN forms USING (platform, campaign_id)
LEFT JOIN credited USING (platform, campaign_id)
WHERE campaign_id IS NOT NULL
