SELECT test_name, platform, campaign_id, ad_set_id, ad_id, date, spend, impressions, clicks, leads
FROM (
    SELECT 'not_null_campaign_id' AS test_name, * FROM raw_ads WHERE campaign_id IS NULL
    UNION ALL SELECT 'not_null_date', * FROM raw_ads WHERE date IS NULL
    UNION ALL SELECT 'not_null_spend', * FROM raw_ads WHERE spend IS NULL
    UNION ALL
    SELECT 'accepted_platform', * FROM raw_ads WHERE platform NOT IN ('facebook', 'google', 'tiktok', 'zalo')
    UNION ALL SELECT 'spend_non_negative', * FROM raw_ads WHERE spend < 0
    UNION ALL SELECT 'leads_non_negative', * FROM raw_ads WHERE leads < 0
    UNION ALL
    SELECT 'clicks_leq_impressions', * FROM raw_ads WHERE clicks > impressions AND impressions != 0
)
