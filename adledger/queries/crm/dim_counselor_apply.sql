WITH stated AS (
    SELECT * FROM counselor_history WHERE recorded_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'
    QUALIFY change_id = max(change_id) OVER (PARTITION BY counselor_id, effective_at)
),
moved AS (
    SELECT * FROM stated
    WINDOW in_order AS (PARTITION BY counselor_id ORDER BY effective_at)
    QUALIFY row_number() OVER in_order = 1 OR office IS DISTINCT FROM lag(office) OVER in_order
),
before AS (
    SELECT *, lead(effective_at) OVER (PARTITION BY counselor_id ORDER BY effective_at) AS valid_to
    FROM moved
)
SELECT
    d.*,
    CASE WHEN b.counselor_id IS NULL THEN 'new'
         WHEN b.office IS DISTINCT FROM d.office OR b.valid_to IS DISTINCT FROM d.valid_to THEN 'changed'
         ELSE 'unchanged' END AS change
FROM dim_counselor_scd2 d
LEFT JOIN before b ON b.counselor_id = d.counselor_id AND b.effective_at = d.valid_from
