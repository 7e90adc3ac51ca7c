SELECT
    month, platform, office AS previous_office,
    if(split_part(campaign_name, '_', 3) = 'HCM+HN', 'HCM+HN', office) AS office,
    count(*) AS fact_rows,
    sum(spend)::DECIMAL(22, 2) AS spend,
    sum(leads)::BIGINT AS leads
FROM spend_with_month
GROUP BY 1, 2, 3, 4
