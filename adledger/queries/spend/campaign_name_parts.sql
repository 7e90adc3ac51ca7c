SELECT
    platform, campaign_id, campaign_name,
    coalesce(
        len(part) = 5 AND part[1] IN ('FB', 'GG', 'TT', 'ZL') AND part[2] != '' AND office != 'UNKNOWN'
        AND regexp_full_match(part[4], '[0-9]{4}Q[1-4]')
        AND part[5] IN ('Lead', 'Conv', 'View', 'Message', 'Traffic'),
        false
    ) AS is_conventional,
    if(is_conventional, part[1], NULL) AS platform_code,
    if(is_conventional, part[2], NULL) AS market,
    office,
    if(is_conventional, try_cast(part[4][:4] AS INT), NULL) AS year,
    if(is_conventional, try_cast(part[4][6] AS INT), NULL) AS quarter,
    if(is_conventional, part[5], NULL) AS objective
FROM (
    SELECT DISTINCT platform, campaign_id, campaign_name, office, string_split(campaign_name, '_') AS part
    FROM fct_ad_spend
)
