-- The lead count that the actions field, and the leads field, of each facebook object stands for.
WITH sources AS (
    SELECT record_id, unnest(['actions', 'leads']) AS field, document
    FROM record_objects
    WHERE platform = 'facebook'
),
entries AS (
    SELECT
        record_id, field,
        unnest(document -> field -> '$[*]') AS entry,
        generate_subscripts(document -> field -> '$[*]', 1) AS position
    FROM sources
),
-- Position 0 stands for the field's own value.
candidates AS (
    SELECT record_id, field, 0 AS position, NULL AS action_type, document -> field AS value
    FROM sources
    UNION ALL
    SELECT record_id, field, position, entry ->> 'action_type', coalesce(entry -> 'value', '0')
    FROM entries
    WHERE json_type(entry) = 'OBJECT'
),
integers AS (
    SELECT
        *,
        list_position(['offsite_conversion.fb_pixel_lead', 'lead', 'onsite_web_lead'], action_type)
            AS priority,
        CASE WHEN regexp_full_match(value ->> '$', ' *[+-]?[0-9]+ *')
             THEN try_cast(value ->> '$' AS BIGINT)
             WHEN json_type(value) = 'DOUBLE' THEN try_cast(trunc(value::DOUBLE) AS BIGINT) END AS n
    FROM candidates
),
judged AS (
    SELECT *, bool_or(position > 0 AND n IS NULL) OVER (PARTITION BY record_id, field) AS broken
    FROM integers
)
SELECT
    record_id, field,
    if(broken, NULL, action_type) AS lead_type,
    if(broken, NULL, coalesce(n, 0)) AS leads
FROM judged
WHERE position = 0 OR priority IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id, field ORDER BY priority NULLS LAST, position DESC) = 1
