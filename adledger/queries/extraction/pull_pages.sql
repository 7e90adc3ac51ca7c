-- The pages of each complete pull, found by following its cursors one at a time.
WITH RECURSIVE attempts AS (
    SELECT * FROM api_replies
    QUALIFY row_number() OVER (PARTITION BY account_id, run_at, after_cursor ORDER BY response_id) <= 4
),
answers AS (
    SELECT * FROM attempts WHERE NOT is_throttled
    QUALIFY row_number() OVER (PARTITION BY account_id, run_at, after_cursor ORDER BY response_id) = 1
),
good_pages AS (
    SELECT
        account_id, run_at, after_cursor, response_id,
        CASE WHEN json_type(document, '$.paging.next') = 'VARCHAR'
              AND json_type(document, '$.paging.cursors.after') = 'VARCHAR'
              AND (document ->> '$.paging.next') != ''
             THEN nullif(document ->> '$.paging.cursors.after', '') END AS next_cursor
    FROM answers
    WHERE http_status = 200 AND document IS NOT NULL
),
walk AS (
    SELECT *, 1 AS page_no, []::VARCHAR[] AS sent FROM good_pages WHERE after_cursor IS NULL
    UNION ALL
    SELECT p.*, w.page_no + 1, list_append(w.sent, p.after_cursor)
    FROM walk w
    JOIN good_pages p
        ON p.account_id = w.account_id AND p.run_at = w.run_at AND p.after_cursor = w.next_cursor
    WHERE NOT list_contains(w.sent, p.after_cursor)
)
SELECT account_id, run_at, page_no, response_id FROM walk
QUALIFY bool_or(next_cursor IS NULL) OVER (PARTITION BY account_id, run_at)
