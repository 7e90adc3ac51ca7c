SELECT
    platform, spend, impressions, clicks, leads, cpl, ctr_pct,
    100 * spend / nullif(sum(spend) OVER (), 0) AS spend_share_pct
FROM spend_totals
WHERE grain = 'platform'
