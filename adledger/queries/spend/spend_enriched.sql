SELECT
    date, platform, campaign_id, campaign_name, ad_set_id,
    coalesce(mapped, f.office) AS office,
    CASE WHEN mapped IS NOT NULL THEN 'map' WHEN f.office = 'UNKNOWN' THEN 'none' ELSE 'name' END
        AS office_source,
    spend, leads
FROM fct_ad_spend f
LEFT JOIN (
    SELECT platform, campaign_id, ad_set_id, arg_max(office, mapping_id) AS mapped
    FROM ad_set_offices
    WHERE office IN ('HCM', 'HN', 'DN')
    GROUP BY ALL
) USING (platform, campaign_id, ad_set_id)
