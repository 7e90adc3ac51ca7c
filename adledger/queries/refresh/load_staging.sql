SELECT * EXCLUDE (record_id, extracted_at), TIMESTAMPTZ '2026-04-01 02:00:00+00' AS loaded_at
FROM staging_row
SEMI JOIN (
    SELECT account_id, max(extracted_at) AS extracted_at
    FROM validation_gate
    WHERE rows_invalid = 0
    GROUP BY ALL
) USING (account_id, extracted_at)
