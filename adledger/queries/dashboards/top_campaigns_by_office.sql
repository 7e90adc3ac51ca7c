SELECT
    office, month,
    (row_number() OVER (PARTITION BY office, month ORDER BY spend DESC, platform, campaign_id))::INT
        AS spend_rank,
    platform, campaign_id, spend, leads,
    ((200 * spend + leads)::HUGEINT // nullif(2 * leads, 0) * 0.01)::DECIMAL(22, 2) AS cpl,
    100 * spend / nullif(sum(spend) OVER (PARTITION BY office, month), 0) AS spend_share_pct
FROM (
    SELECT
        office, month, platform, campaign_id,
        sum(spend)::DECIMAL(22, 2) AS spend, sum(leads)::BIGINT AS leads
    FROM spend_with_month
    WHERE date IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY spend_rank <= 5
