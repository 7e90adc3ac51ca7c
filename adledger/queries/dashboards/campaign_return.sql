SELECT
    *,
    ((200 * spend + contracts)::HUGEINT // nullif(2 * contracts, 0) * 0.01)::DECIMAL(22, 2)
        AS cost_per_contract,
    contract_value / nullif(spend, 0) AS return_on_spend
FROM (
    SELECT
        platform, campaign_id,
        coalesce(spend, 0)::DECIMAL(22, 2) AS spend,
        coalesce(persons, 0) AS crm_leads,
        coalesce(contracts, 0)::BIGINT AS contracts,
        coalesce(worth, 0)::DECIMAL(22, 2) AS contract_value
    FROM (SELECT platform, campaign_id, sum(spend) AS spend FROM fct_ad_spend GROUP BY ALL)
    FULL JOIN (
        SELECT
            platform, campaign_id,
            count(*) AS persons, sum(contracts) AS contracts, sum(contract_value) AS worth
        FROM person_outcomes
        GROUP BY ALL
    ) USING (platform, campaign_id)
    WHERE campaign_id IS NOT NULL
)
