WITH facts AS (
    SELECT office, date, spend, NULL AS source_type, NULL AS contract_id, NULL AS contract_value
    FROM spend_enriched
    UNION ALL
    SELECT office, created_at AT TIME ZONE 'UTC', NULL, source_type, NULL, NULL FROM fct_leads
    UNION ALL
    SELECT office, signed_at AT TIME ZONE 'UTC', NULL, NULL, contract_id, contract_value FROM fct_contracts
)
SELECT
    *,
    ((200 * spend + paid_leads)::HUGEINT // nullif(2 * paid_leads, 0) * 0.01)::DECIMAL(22, 2) AS crm_cpl
FROM (
    SELECT
        office,
        date_trunc('month', date)::DATE AS month,
        coalesce(sum(spend), 0)::DECIMAL(22, 2) AS spend,
        count(source_type) AS crm_leads,
        count(*) FILTER (source_type != 'organic') AS paid_leads,
        count(contract_id) AS contracts,
        coalesce(sum(contract_value), 0)::DECIMAL(22, 2) AS contract_value
    FROM facts
    GROUP BY ALL
)
