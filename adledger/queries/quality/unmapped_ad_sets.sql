SELECT
    platform, campaign_id, ad_set_id,
    sum(spend)::DECIMAL(22, 2) AS unassigned_spend,
    min(date) AS first_date,
    max(date) AS last_date
FROM spend_enriched
WHERE office = 'UNKNOWN' AND campaign_id IS NOT NULL AND spend > 0
GROUP BY ALL
