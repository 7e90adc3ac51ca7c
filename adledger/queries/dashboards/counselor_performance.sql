SELECT
    counselor_id, office,
    count(*) AS leads,
    count(*) FILTER (contracts > 0) AS converted,
    sum(contracts)::BIGINT AS contracts,
    sum(contract_value)::DECIMAL(22, 2) AS contract_value,
    converted / leads AS conversion_rate
FROM person_outcomes
GROUP BY counselor_id, office
