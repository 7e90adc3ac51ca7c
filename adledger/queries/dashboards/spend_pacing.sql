WITH budgets AS MATERIALIZED (
    SELECT platform, campaign_id, date_trunc('month', budget_month)::DATE AS month, budget
    FROM campaign_budgets
    QUALIFY budget_id = max(budget_id) OVER (PARTITION BY platform, campaign_id, month)
)
SELECT
    platform, campaign_id, date, spend,
    (sum(spend) OVER (PARTITION BY platform, campaign_id, month ORDER BY date))::DECIMAL(22, 2)
        AS mtd_spend,
    budget,
    if(budget > 0, mtd_spend / (budget * day(date) / day(last_day(date))), NULL) AS pace
FROM campaign_days
LEFT JOIN budgets USING (platform, campaign_id, month)
