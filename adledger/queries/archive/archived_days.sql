-- Each archived day after compaction. Its size in storage is left out.
SELECT
    platform,
    (extracted_at AT TIME ZONE 'UTC')::DATE AS run_date,
    run_date < DATE '2026-03-02' AS compacted,
    count(*) AS batch_count,
    sum(record_count)::BIGINT AS record_count,
    sum(payload_bytes)::BIGINT AS payload_bytes
FROM raw_archive
GROUP BY ALL
