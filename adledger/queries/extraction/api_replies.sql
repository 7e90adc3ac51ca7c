-- Each response with its prefixed account, its body if that is a JSON object, and its meaning.
SELECT
    *,
    http_status = 429 OR coalesce(
        http_status != 200
        AND json_type(document, '$.error.code') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND try_cast(document ->> '$.error.code' AS DOUBLE) IN (17, 32, 613),
        false
    ) AS is_throttled
FROM (
    SELECT
        * REPLACE (if(starts_with(account_id, 'act_'), '', 'act_') || account_id AS account_id),
        if(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL) AS document
    FROM api_responses
)
