SELECT
    platform, field,
    count(*) AS records,
    min(extracted_at) AS first_seen_at,
    max(extracted_at) AS last_seen_at
FROM (
    SELECT platform, extracted_at, unnest(string_split(coalesce(errors, 'payload'), ',')) AS field
    FROM archive_records
    LEFT JOIN typed_records USING (record_id, platform, extracted_at)
    WHERE platform IN ('facebook', 'google', 'tiktok', 'zalo')
)
WHERE field != ''
GROUP BY ALL
