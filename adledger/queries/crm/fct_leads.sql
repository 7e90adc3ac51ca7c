SELECT
    lead_id, l.created_at, first_contact_at, lead_count,
    source_type, platform, campaign_id, l.counselor_id, office
FROM stg_crm_leads l
JOIN lead_dedup USING (lead_id)
JOIN lead_attribution USING (lead_id)
JOIN counselor_as_of USING (lead_id)
WHERE is_survivor
