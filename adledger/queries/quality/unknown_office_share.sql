SELECT
    *,
    100 * unknown_rows / fact_rows AS unknown_rows_pct,
    100 * unknown_spend / nullif(spend, 0) AS unknown_spend_pct
FROM (
    SELECT
        platform,
        count(*) AS fact_rows,
        count(*) FILTER (office = 'UNKNOWN') AS unknown_rows,
        sum(spend)::DECIMAL(22, 2) AS spend,
        sum(if(office = 'UNKNOWN', spend, 0))::DECIMAL(22, 2) AS unknown_spend
    FROM fct_ad_spend
    GROUP BY ALL
)
