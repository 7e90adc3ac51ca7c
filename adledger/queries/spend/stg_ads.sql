SELECT
    campaign_id, campaign_name,
    coalesce(ad_set_id, 'unknown') AS ad_set_id,
    coalesce(ad_id, 'unknown') AS ad_id,
    date, platform,
    if(spend > 0, round(spend, 2), 0)::DECIMAL(12, 2) AS spend,
    if(impressions > 0, impressions, 0)::BIGINT AS impressions,
    if(clicks > 0, clicks, 0)::BIGINT AS clicks,
    if(leads > 0, leads, 0) AS leads,
    loaded_at
FROM raw_ads
