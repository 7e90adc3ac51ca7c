SELECT
    office,
    office != 'UNKNOWN' AS is_configured,
    count(DISTINCT (platform, campaign_id)) FILTER (campaign_id IS NOT NULL) AS campaign_count
FROM (SELECT unnest(['HCM', 'HN', 'DN', 'UNKNOWN']) AS office)
LEFT JOIN fct_ad_spend USING (office)
GROUP BY ALL
