SELECT
    platform,
    (submitted_at AT TIME ZONE 'UTC')::DATE AS date,
    count(DISTINCT fb_lead_id) AS form_leads,
    count(DISTINCT fb_lead_id) FILTER (status = 'matched') AS matched,
    matched / form_leads AS sync_rate
FROM leads_reconciled
WHERE status != 'crm_only'
GROUP BY platform, date
