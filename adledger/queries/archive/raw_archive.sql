SELECT
    platform, account_id, extracted_at,
    'raw/' || platform || strftime(extracted_at AT TIME ZONE 'UTC', '/ads/year=%Y/month=%m/day=%d/')
        || platform || strftime(extracted_at AT TIME ZONE 'UTC', '_%Y-%m-%d_%H%M%S.json') AS archive_key,
    count(*) AS record_count,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM archive_records
GROUP BY ALL
