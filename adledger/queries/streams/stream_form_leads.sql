SELECT
    (submitted_at AT TIME ZONE 'UTC')::DATE AS date,
    platform, campaign_id,
    count(DISTINCT fb_lead_id) AS form_leads,
    min(submitted_at) AS first_submitted_at,
    max(submitted_at) AS last_submitted_at
FROM platform_leads
GROUP BY ALL
