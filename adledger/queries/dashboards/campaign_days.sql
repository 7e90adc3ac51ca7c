-- Each campaign's totals per date.
SELECT platform, campaign_id, date, month, sum(spend)::DECIMAL(22, 2) AS spend, sum(leads) AS leads
FROM spend_with_month
WHERE date IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY ALL
