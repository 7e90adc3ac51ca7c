SELECT
    contract_id, c.lead_id, person_id, signed_at, contract_value,
    source_type, platform, campaign_id, counselor_id, coalesce(office, 'UNKNOWN') AS office
FROM (SELECT DISTINCT * FROM crm_contracts WHERE signed_at IS NOT NULL) c
LEFT JOIN lead_dedup USING (lead_id)
LEFT JOIN fct_leads person ON person.lead_id = person_id
