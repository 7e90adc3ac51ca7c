SELECT
    *,
    ((200 * spend + reported_leads)::HUGEINT // nullif(2 * reported_leads, 0) * 0.01)::DECIMAL(22, 2)
        AS platform_cpl,
    ((200 * spend + crm_leads)::HUGEINT // nullif(2 * crm_leads, 0) * 0.01)::DECIMAL(22, 2) AS crm_cpl
FROM (
    SELECT
        date_trunc('month', date)::DATE AS month, platform, campaign_id,
        sum(spend)::DECIMAL(22, 2) AS spend,
        sum(reported_leads)::BIGINT AS reported_leads,
        sum(crm_leads)::BIGINT AS crm_leads
    FROM spend_and_persons
    GROUP BY ALL
)
