WITH expected AS (
    SELECT table_name, unnest(['facebook', 'google', 'tiktok', 'zalo']) AS platform
    FROM (SELECT unnest(['raw_ads', 'platform_leads']) AS table_name)
    UNION ALL SELECT 'crm_leads', 'crm'
),
written AS (
    SELECT 'raw_ads' AS table_name, platform, loaded_at AS written_at FROM raw_ads
    UNION ALL SELECT 'platform_leads', platform, submitted_at FROM platform_leads
    UNION ALL SELECT 'crm_leads', 'crm', exported_at FROM crm_leads
)
SELECT
    table_name, platform,
    max(written_at) AS newest,
    (epoch_us(TIMESTAMPTZ '2026-04-01 02:00:00+00') - epoch_us(newest)) / 3.6e9 AS age_hours,
    if(age_hours <= 25, 'pass', 'fail') AS status
FROM expected
LEFT JOIN written USING (table_name, platform)
GROUP BY table_name, platform
