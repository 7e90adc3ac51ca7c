-- The lead fact with each person's month of creation and contracts.
SELECT
    p.*,
    date_trunc('month', p.created_at AT TIME ZONE 'UTC')::DATE AS month,
    count(contract_id) AS contracts,
    coalesce(sum(contract_value), 0) AS contract_value
FROM fct_leads p
LEFT JOIN fct_contracts ON person_id = p.lead_id
GROUP BY ALL
