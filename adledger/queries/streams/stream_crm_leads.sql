SELECT
    lead_id, created_at, first_contact_at,
    coalesce(
        nullif(regexp_replace(phone, '[^0-9]', '', 'g'), ''),
        nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '')
    ) AS phone,
    nullif(lower(trim(email, e' \t\r\n')), '') AS email,
    nullif(trim(fb_lead_id, e' \t\r\n'), '') AS fb_lead_id,
    nullif(trim(landing_url, e' \t\r\n'), '') AS landing_url,
    counselor_id, export_id, exported_at
FROM crm_leads
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY exported_at DESC, export_id DESC) = 1
