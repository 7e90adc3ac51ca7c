SELECT
    dag_id,
    finished_at AS last_success_at,
    finished_at + INTERVAL 25 HOUR AS stale_since,
    lead(finished_at) OVER (PARTITION BY dag_id ORDER BY finished_at) AS recovered_at
FROM (
    SELECT DISTINCT dag_id, finished_at FROM run_history
    WHERE status = 'success' AND finished_at IS NOT NULL
)
QUALIFY coalesce(recovered_at, TIMESTAMPTZ '2026-04-01 02:00:00+00') > stale_since
