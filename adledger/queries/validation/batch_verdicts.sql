-- The verdict on every batch of every platform.
WITH conflicts AS (
    SELECT platform, account_id, extracted_at, count(*) AS conflicts
    FROM (
        SELECT platform, account_id, extracted_at, date, campaign_id, ad_set_id
        FROM typed_records
        WHERE errors = ''
        GROUP BY ALL
        HAVING count(DISTINCT campaign_name) > 1
    )
    GROUP BY ALL
)
SELECT
    platform, account_id, extracted_at,
    count(*) AS rows_extracted,
    count(*) FILTER (errors IS DISTINCT FROM '') AS rows_invalid,
    count(*) FILTER (errors = '' AND clicks > impressions AND impressions > 0) AS rows_over_clicked,
    coalesce(max(conflicts), 0) AS conflicting_keys,
    rows_invalid = 0 AND rows_over_clicked = 0 AND conflicting_keys = 0 AS accepted
FROM archive_records
LEFT JOIN typed_records USING (record_id, platform, account_id, extracted_at)
LEFT JOIN conflicts USING (platform, account_id, extracted_at)
GROUP BY platform, account_id, extracted_at
