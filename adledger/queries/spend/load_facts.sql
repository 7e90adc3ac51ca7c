-- The fact rows of the first load and of the next one. Ratios are rounded in integers, exactly.
SELECT
    *,
    ((200 * spend + leads)::HUGEINT // nullif(2 * leads, 0) * 0.01)::DECIMAL(22, 2) AS cpl,
    ((2000000::HUGEINT * clicks + impressions) // nullif(2 * impressions, 0) * 0.0001)::DECIMAL(26, 4)
        AS ctr_pct
FROM (
    SELECT
        is_next, date, platform, campaign_id, campaign_name,
        coalesce(ad_set_id, 'unknown') AS ad_set_id,
        if(split_part(campaign_name, '_', 3) IN ('HCM', 'HN', 'DN'),
           split_part(campaign_name, '_', 3), 'UNKNOWN') AS office,
        sum(if(spend > 0, round(spend, 2), 0))::DECIMAL(22, 2) AS spend,
        sum(if(impressions > 0, impressions, 0))::BIGINT AS impressions,
        sum(if(clicks > 0, clicks, 0))::BIGINT AS clicks,
        sum(if(leads > 0, leads, 0))::BIGINT AS leads
    FROM (SELECT *, false AS is_next FROM raw_ads UNION ALL SELECT *, true FROM raw_ads_next)
    GROUP BY ALL
)
