SELECT
    lead_id, l.counselor_id, created_at,
    coalesce(at_the_time.office, 'UNKNOWN') AS office,
    coalesce(today.office, 'UNKNOWN') AS current_office
FROM stg_crm_leads l
LEFT JOIN dim_counselor_scd2 at_the_time
    ON at_the_time.counselor_id = l.counselor_id
    AND at_the_time.valid_from <= created_at
    AND created_at < coalesce(at_the_time.valid_to, 'infinity')
LEFT JOIN dim_counselor_scd2 today ON today.counselor_id = l.counselor_id AND today.is_current
