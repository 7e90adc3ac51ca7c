WITH stated AS (
    SELECT * FROM counselor_history
    QUALIFY change_id = max(change_id) OVER (PARTITION BY counselor_id, effective_at)
),
moved AS (
    SELECT * FROM stated
    WINDOW in_order AS (PARTITION BY counselor_id ORDER BY effective_at)
    QUALIFY row_number() OVER in_order = 1 OR office IS DISTINCT FROM lag(office) OVER in_order
)
SELECT
    counselor_id,
    effective_at AS valid_from,
    lead(effective_at) OVER (PARTITION BY counselor_id ORDER BY effective_at) AS valid_to,
    office,
    valid_to IS NULL AS is_current
FROM moved
