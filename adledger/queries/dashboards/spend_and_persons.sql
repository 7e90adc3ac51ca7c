-- The fact's rows and the credited persons, one below the other.
SELECT date, platform, campaign_id, spend, leads AS reported_leads, 0 AS crm_leads FROM fct_ad_spend
UNION ALL
SELECT (created_at AT TIME ZONE 'UTC')::DATE, platform, campaign_id, 0, 0, 1
FROM fct_leads
WHERE source_type != 'organic'
