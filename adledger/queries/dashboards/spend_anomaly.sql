SELECT
    d.platform, d.campaign_id, d.date, d.spend,
    count(b.spend)::INT AS baseline_days,
    avg(b.spend) + 3 * stddev_samp(b.spend) AS threshold,
    CASE WHEN baseline_days < 2 THEN false
         WHEN min(b.spend) = max(b.spend) THEN d.spend > max(b.spend)
         ELSE d.spend > threshold END AS is_spike
FROM campaign_days d
LEFT JOIN campaign_days b
    ON b.platform = d.platform AND b.campaign_id = d.campaign_id AND b.date BETWEEN d.date - 7 AND d.date - 1
GROUP BY d.platform, d.campaign_id, d.date, d.spend
