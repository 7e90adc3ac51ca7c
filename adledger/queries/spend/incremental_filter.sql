WITH judged AS (
    SELECT
        platform, high_water_mark,
        if(loaded, high_water_mark IS NULL OR coalesce(date >= high_water_mark - 7, false), NULL) AS kept,
        if(spend > 0, round(spend, 2), 0) AS spend
    FROM (SELECT platform, max(date) AS high_water_mark FROM raw_ads GROUP BY ALL)
    FULL JOIN (SELECT *, true AS loaded FROM raw_ads_next) USING (platform)
)
SELECT
    platform, high_water_mark,
    high_water_mark - 7 AS cutoff,
    count(*) FILTER (kept) AS rows_kept,
    count(*) FILTER (NOT kept) AS rows_dropped,
    coalesce(sum(spend) FILTER (kept), 0)::DECIMAL(22, 2) AS spend_kept,
    coalesce(sum(spend) FILTER (NOT kept), 0)::DECIMAL(22, 2) AS spend_dropped
FROM judged
GROUP BY ALL
