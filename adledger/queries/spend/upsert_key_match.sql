WITH stored AS (
    SELECT struct_pack(date, platform, campaign_id, ad_set_id) AS key, sum(spend) AS spend, sum(leads) AS leads
    FROM fct_ad_spend
    GROUP BY ALL
),
restated AS (
    SELECT struct_pack(date, platform, campaign_id, ad_set_id) AS key, sum(spend) AS spend, sum(leads) AS leads
    FROM restated_facts
    GROUP BY ALL
)
SELECT
    unnest(coalesce(s.key, r.key)),
    CASE WHEN s.spend IS NULL THEN 'inserted' WHEN r.spend IS NULL THEN 'kept' ELSE 'replaced' END AS action,
    s.spend::DECIMAL(22, 2) AS spend_before,
    coalesce(r.spend, s.spend)::DECIMAL(22, 2) AS spend_after,
    s.leads::BIGINT AS leads_before,
    coalesce(r.leads, s.leads)::BIGINT AS leads_after
FROM stored s
FULL JOIN restated r ON s.key IS NOT DISTINCT FROM r.key
