SELECT record_id, coalesce(errors = '', false) AS is_valid, coalesce(errors, 'payload') AS errors
FROM archive_records a
LEFT JOIN typed_records USING (record_id)
WHERE a.platform = 'facebook'
