SELECT
    dag_id,
    run_id AS last_run_id,
    status AS last_status,
    finished_at AS last_finished_at,
    error_message AS last_error,
    max(finished_at) FILTER (status = 'success') OVER (PARTITION BY dag_id) AS last_success_at,
    coalesce(last_success_at < TIMESTAMPTZ '2026-03-31 01:00:00+00', true) AS is_stale
FROM run_history
QUALIFY row_number() OVER (PARTITION BY dag_id ORDER BY finished_at DESC NULLS LAST, run_id DESC) = 1
