SELECT * EXCLUDE (is_next), TIMESTAMPTZ '2026-04-01 02:00:00+00' AS updated_at
FROM load_facts
WHERE NOT is_next
