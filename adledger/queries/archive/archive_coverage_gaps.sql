WITH runs AS (
    SELECT account_id, (extracted_at AT TIME ZONE 'UTC')::DATE AS day, accepted FROM validation_gate
),
calendar AS (
    SELECT account_id, unnest(range(min(day), max(day), INTERVAL 1 DAY))::DATE AS date
    FROM runs
    GROUP BY account_id
),
uncovered AS (
    SELECT *, date - (row_number() OVER (PARTITION BY account_id ORDER BY date))::INT AS stretch
    FROM calendar c
    WHERE NOT EXISTS (
        FROM runs r
        WHERE r.account_id = c.account_id AND accepted AND c.date BETWEEN r.day - 7 AND r.day - 1
    )
)
SELECT account_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS days
FROM uncovered
GROUP BY account_id, stretch
