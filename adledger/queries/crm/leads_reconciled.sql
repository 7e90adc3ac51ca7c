SELECT
    fb_lead_id, lead_id,
    CASE WHEN lead_id IS NULL THEN 'platform_only' WHEN platform IS NULL THEN 'crm_only' ELSE 'matched' END
        AS status,
    platform, campaign_id, submitted_at, created_at
FROM (SELECT DISTINCT * FROM platform_leads)
FULL JOIN stg_crm_leads USING (fb_lead_id)
