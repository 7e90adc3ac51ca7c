SELECT p.* EXCLUDE (platform_code), first_date, last_date, name_count
FROM (
    SELECT
        platform, campaign_id,
        first(campaign_name ORDER BY campaign_name IS NULL, date DESC NULLS LAST, campaign_name DESC) AS name,
        min(date) AS first_date,
        max(date) AS last_date,
        count(DISTINCT campaign_name) AS name_count
    FROM fct_ad_spend
    GROUP BY ALL
) c
JOIN campaign_name_parts p
    ON p.platform = c.platform AND p.campaign_id = c.campaign_id
    AND p.campaign_name IS NOT DISTINCT FROM c.name
