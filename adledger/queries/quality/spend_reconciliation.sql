SELECT s.*, fact_rows, fact_spend
FROM (
    SELECT
        platform,
        date_trunc('month', date)::DATE AS month,
        count(*) AS source_rows,
        count(*) - count(spend) AS null_spend_rows,
        coalesce(sum(spend), 0)::DECIMAL(24, 4) AS source_spend,
        coalesce(-sum(spend) FILTER (spend < 0), 0)::DECIMAL(24, 4) AS floor_adjustment,
        coalesce(sum(round(spend, 2) - spend) FILTER (spend >= 0), 0)::DECIMAL(24, 4)
            AS rounding_adjustment
    FROM raw_ads
    GROUP BY ALL
) s
JOIN (SELECT platform, month, row_count AS fact_rows, spend AS fact_spend FROM monthly_export) f
    ON f.platform = s.platform AND f.month IS NOT DISTINCT FROM s.month
