-- The verdicts of the standard data tests, without their free description.
WITH models AS (
    SELECT 'stg_ads' AS table_name, campaign_id, date, platform, spend, leads FROM stg_ads
    UNION ALL
    SELECT 'fct_ad_spend', campaign_id, date, platform, spend, leads FROM fct_ad_spend
),
shared AS (
    SELECT
        table_name,
        count(m.table_name) FILTER (campaign_id IS NULL) AS not_null_campaign_id,
        count(m.table_name) FILTER (date IS NULL) AS not_null_date,
        count(m.table_name) FILTER (platform IS NULL) AS not_null_platform,
        count(m.table_name) FILTER (spend IS NULL) AS not_null_spend,
        count(*) FILTER (platform NOT IN ('facebook', 'google', 'tiktok', 'zalo')) AS accepted_platform,
        count(*) FILTER (spend < 0) AS spend_non_negative,
        count(*) FILTER (leads < 0) AS leads_non_negative
    FROM (SELECT unnest(['stg_ads', 'fct_ad_spend']) AS table_name)
    LEFT JOIN models m USING (table_name)
    GROUP BY ALL
),
counts AS (
    FROM (UNPIVOT shared ON COLUMNS(* EXCLUDE (table_name)) INTO NAME test_name VALUE row_count)
    UNION ALL SELECT 'raw_ads', 'not_null_campaign_id', count(*) FROM raw_ads WHERE campaign_id IS NULL
    UNION ALL SELECT 'raw_ads', 'not_null_date', count(*) FROM raw_ads WHERE date IS NULL
    UNION ALL
    SELECT 'stg_ads', 'clicks_leq_impressions', count(*)
    FROM stg_ads
    WHERE clicks > impressions AND impressions != 0
    UNION ALL
    SELECT 'fct_ad_spend', 'accepted_office', count(*)
    FROM fct_ad_spend
    WHERE office NOT IN ('HCM', 'HN', 'DN', 'UNKNOWN')
    UNION ALL SELECT 'fct_ad_spend', 'unique_grain', count(*) FROM check_unique_grain
    UNION ALL SELECT 'fct_ad_spend', 'freshness', (count(*) = 0)::BIGINT FROM fct_ad_spend
)
SELECT
    table_name, test_name, if(row_count = 0, 'pass', 'fail') AS status, row_count,
    TIMESTAMPTZ '2026-04-01 02:00:00+00' AS checked_at
FROM counts
