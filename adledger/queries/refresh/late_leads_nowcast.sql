WITH recent AS (
    SELECT
        date, campaign_id,
        ((SELECT max(run_day) FROM batch_facts WHERE platform = 'facebook') - date)::INT AS age_days,
        sum(spend)::DECIMAL(22, 2) AS spend,
        sum(leads)::BIGINT AS leads
    FROM raw_replay
    GROUP BY date, campaign_id
)
SELECT
    recent.*,
    if(known_leads = 0, 1, final_leads / known_leads) AS factor,
    leads * factor AS expected_leads,
    spend / nullif(expected_leads, 0) AS expected_cpl
FROM recent
JOIN attribution_maturity USING (age_days)
WHERE age_days <= 6
