SELECT
    date, platform, campaign_id, campaign_name, ad_set_id,
    if(spend = 0, 'no_spend', 'cpl_too_high') AS reason,
    spend, leads, cpl
FROM fct_ad_spend
WHERE NOT (spend > 0 AND (cpl IS NULL OR cpl < 100))
