-- The run log of the facebook batches, without the free error text and the finishing time.
SELECT
    account_id,
    extracted_at AS started_at,
    platform,
    (extracted_at AT TIME ZONE 'UTC')::DATE AS run_date,
    if(accepted, 'success', 'failed') AS status,
    rows_extracted,
    if(accepted, rows_extracted, 0) AS rows_loaded,
    archive_key
FROM batch_verdicts
JOIN raw_archive USING (platform, account_id, extracted_at)
WHERE platform = 'facebook'
