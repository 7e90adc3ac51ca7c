SELECT DISTINCT
    f.fb_lead_id, lead_id, created_at, platform, campaign_id, submitted_at,
    (epoch_us(created_at) - epoch_us(submitted_at)) / 1e6 AS sync_secs
FROM platform_leads f
JOIN crm_leads e ON trim(e.fb_lead_id, e' \t\r\n') = f.fb_lead_id AND f.fb_lead_id != ''
WHERE abs(epoch_us(created_at) - epoch_us(submitted_at)) <= 7 * 86400e6
