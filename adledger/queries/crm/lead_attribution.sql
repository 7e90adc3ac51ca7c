WITH tagged AS (
    SELECT
        lead_id, fb_lead_id,
        string_split(regexp_extract(split_part(landing_url, '#', 1), '(?s)\?(.*)', 1), '&') AS parts,
        [part[14:] FOR part IN parts IF starts_with(part, 'utm_campaign=')][1] AS escaped,
        if(contains(regexp_replace(escaped, '%[0-9A-Fa-f]{2}', '', 'g'), '%'),
           NULL, nullif(try(url_decode(replace(escaped, '+', ' '))), '')) AS tag
    FROM stg_crm_leads
),
forms AS (
    SELECT DISTINCT fb_lead_id, platform, campaign_id FROM platform_leads WHERE campaign_id IS NOT NULL
),
named AS (
    SELECT campaign_name, platform, campaign_id FROM raw_ads WHERE campaign_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign_name ORDER BY platform, campaign_id) = 1
)
SELECT
    lead_id,
    CASE WHEN f.campaign_id IS NOT NULL THEN 'form'
         WHEN n.campaign_id IS NOT NULL THEN 'website'
         ELSE 'organic' END AS source_type,
    coalesce(f.platform, n.platform) AS platform,
    coalesce(f.campaign_id, n.campaign_id) AS campaign_id
FROM tagged
LEFT JOIN forms f USING (fb_lead_id)
LEFT JOIN named n ON n.campaign_name = tag
