-- Every JSON object of the four platforms in the staging columns, with the paths that it breaks.
WITH layouts (platform, spend_unit, paths) AS (
    VALUES
        ('facebook', 1,
         'campaign_id campaign_name adset_id adset_name ad_id ad_name date_start spend '
         || 'impressions clicks actions'),
        ('google', 0.000001,
         'campaign.id campaign.name ad_group.id ad_group.name ad.id ad.name day '
         || 'metrics.cost_micros metrics.impressions metrics.clicks metrics.conversions'),
        ('tiktok', 1,
         'campaign_id campaign_name adgroup_id adgroup_name ad_id ad_name stat_day '
         || 'metrics.spend metrics.impressions metrics.clicks metrics.leads'),
        ('zalo', 1,
         'campaignId campaignName groupId groupName adId adName day cost views clicks forms')
),
fields AS (
    SELECT *, unnest(string_split(paths, ' ')) AS path, unnest(range(1, 12)) AS slot FROM layouts
),
written AS (
    SELECT *, json_type(document, '$.' || path) AS kind, document ->> ('$.' || path) AS text
    FROM record_objects
    JOIN fields USING (platform)
    LEFT JOIN leads_from_actions USING (record_id)
),
parsed AS (
    SELECT
        *,
        CASE WHEN slot != 7 OR kind != 'VARCHAR' THEN NULL
             WHEN platform = 'zalo' THEN try_strptime(text, '%d/%m/%Y')::DATE
             ELSE try_strptime(text, '%Y-%m-%d')::DATE END AS day,
        CASE WHEN slot = 8 AND try_cast(text AS DOUBLE) BETWEEN 0 AND 1e14
              AND regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             THEN try_cast(round(text::DECIMAL(30, 15) * spend_unit, 4) AS DECIMAL(12, 4)) END AS amount,
        CASE WHEN slot < 9 THEN NULL
             WHEN path = 'actions' THEN leads
             WHEN slot = 11 AND text IS NULL THEN 0
             WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN try_cast(text AS BIGINT)
             WHEN kind = 'DOUBLE' THEN try_cast(trunc(text::DOUBLE) AS BIGINT) END AS n
    FROM written
),
checked AS (
    SELECT
        record_id, platform, account_id, extracted_at, slot, path,
        CASE WHEN slot < 7 AND kind = 'VARCHAR' THEN text
             WHEN text IN (strftime(day, '%Y-%m-%d'), strftime(day, '%d/%m/%Y')) AND year(day) > 0
             THEN day::VARCHAR
             WHEN n BETWEEN 0 AND 2147483647 THEN n::VARCHAR
             ELSE amount::VARCHAR END AS value
    FROM parsed
)
SELECT
    record_id, platform, account_id, extracted_at, errors,
    v[1] AS campaign_id, v[2] AS campaign_name, v[3] AS ad_set_id, v[4] AS ad_set_name,
    v[5] AS ad_id, v[6] AS ad_name, v[7]::DATE AS date, v[8]::DECIMAL(12, 4) AS spend,
    v[9]::INT AS impressions, v[10]::INT AS clicks, v[11]::INT AS leads
FROM (
    SELECT
        record_id, platform, account_id, extracted_at,
        list(value ORDER BY slot) AS v,
        coalesce(string_agg(path, ',' ORDER BY path) FILTER (value IS NULL), '') AS errors
    FROM checked
    GROUP BY ALL
)
