SELECT
    account_id,
    (fetched_at AT TIME ZONE 'UTC')::DATE AS date,
    count(*) AS calls,
    count(*) FILTER (is_throttled) AS throttled,
    count(*) FILTER (http_status != 200 AND NOT is_throttled) AS other_errors,
    max(in_last_hour) AS peak_hour_calls,
    max(in_last_hour) > 200 AS over_quota
FROM (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY account_id ORDER BY epoch_us(fetched_at)
            RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
        ) AS in_last_hour
    FROM api_replies
)
GROUP BY ALL
