SELECT
    date, platform, campaign_id, ad_set_id,
    date || '_' || platform || '_' || campaign_id || '_' || ad_set_id AS grain_key,
    count(*) AS row_count,
    sum(spend)::DECIMAL(22, 2) AS spend
FROM fct_ad_spend
GROUP BY ALL
HAVING count(*) > 1
