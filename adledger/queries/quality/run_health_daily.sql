SELECT
    platform, run_date,
    count(*) AS runs,
    count(*) FILTER (status = 'success') AS successes,
    count(*) FILTER (status = 'failed') AS failures,
    coalesce(sum(rows_loaded) FILTER (status = 'success'), 0)::BIGINT AS rows_loaded,
    count(DISTINCT dag_id) AS jobs,
    count(DISTINCT dag_id) FILTER (status = 'success') AS jobs_succeeded,
    count(DISTINCT dag_id) FILTER (
        status = 'success' AND finished_at AT TIME ZONE 'UTC' <= run_date + INTERVAL 3 HOUR
    ) AS jobs_on_time
FROM run_history
GROUP BY ALL
