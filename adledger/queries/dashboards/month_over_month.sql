WITH months AS (
    SELECT platform, campaign_id, month, sum(spend)::DECIMAL(22, 2) AS spend, sum(leads)::BIGINT AS leads
    FROM campaign_days
    GROUP BY ALL
)
SELECT
    m.*,
    p.spend AS previous_spend,
    p.leads AS previous_leads,
    (m.spend - p.spend)::DECIMAL(22, 2) AS spend_change,
    100 * (m.spend - p.spend) / nullif(p.spend, 0) AS spend_change_pct,
    100 * (m.leads - p.leads) / nullif(p.leads, 0) AS leads_change_pct
FROM months m
LEFT JOIN months p
    ON p.platform = m.platform AND p.campaign_id = m.campaign_id AND p.month + INTERVAL 1 MONTH = m.month
