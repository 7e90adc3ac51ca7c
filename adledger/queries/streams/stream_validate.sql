SELECT run_date, outcome, count(*) AS records
FROM (
    SELECT
        (extracted_at AT TIME ZONE 'UTC')::DATE AS run_date,
        unnest(if(is_valid, ['valid'], string_split(errors, ','))) AS outcome
    FROM insight_validate
    JOIN archive_records USING (record_id)
)
GROUP BY ALL
