WITH statements AS (
    SELECT * FROM batch_facts WHERE platform = 'facebook' QUALIFY date <= max(run_day) OVER () - 7
),
known AS (
    SELECT * FROM (SELECT *, unnest(range(8))::INT AS age_days FROM statements)
    WHERE run_day <= date + age_days
    QUALIFY row_number() OVER (
        PARTITION BY age_days, date, campaign_id, ad_set_id ORDER BY updated_at DESC, account_id DESC
    ) = 1
),
mature AS (SELECT * FROM raw_replay WHERE date IN (SELECT date FROM statements))
SELECT
    age_days,
    coalesce(sum(leads), 0)::BIGINT AS known_leads,
    (SELECT coalesce(sum(leads), 0)::BIGINT FROM mature) AS final_leads,
    coalesce(sum(spend), 0)::DECIMAL(22, 2) AS known_spend,
    (SELECT coalesce(sum(spend), 0)::DECIMAL(22, 2) FROM mature) AS final_spend,
    known_leads / (SELECT nullif(sum(leads), 0) FROM mature) AS leads_share
FROM (SELECT unnest(range(8))::INT AS age_days)
LEFT JOIN known USING (age_days)
GROUP BY age_days
