SELECT run_id, dag_id, status, sign(micros) * ((abs(micros) + 500000) // 1000000) AS duration_secs
FROM (SELECT *, epoch_us(finished_at) - epoch_us(started_at) AS micros FROM run_history)
