SELECT
    platform,
    date_trunc('month', date)::DATE AS month,
    count(*) FILTER (copy = 2) AS repeated_ad_days,
    count(*) AS extra_rows,
    sum(if(spend > 0, round(spend, 2), 0))::DECIMAL(22, 2) AS extra_spend
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY date, platform, campaign_id, coalesce(ad_set_id, 'unknown'), ad_id
            ORDER BY spend DESC NULLS LAST
        ) AS copy
    FROM raw_ads
    WHERE ad_id IS NOT NULL AND date IS NOT NULL
)
WHERE copy > 1
GROUP BY ALL
