-- The versions of each platform's set of fields, without their hash.
WITH days AS (
    SELECT
        platform,
        (extracted_at AT TIME ZONE 'UTC')::DATE AS detected_on,
        list_sort(list_distinct(flatten(list(json_keys(document))))) AS names
    FROM record_objects
    GROUP BY ALL
),
changes AS (
    SELECT *, lag(names) OVER (PARTITION BY platform ORDER BY detected_on) AS previous FROM days
    QUALIFY names IS DISTINCT FROM previous
)
SELECT
    platform,
    (row_number() OVER (PARTITION BY platform ORDER BY detected_on))::INT AS version,
    detected_on,
    coalesce(array_to_string(names, ','), '') AS fields,
    coalesce(array_to_string([n FOR n IN names IF n NOT IN coalesce(previous, [])], ','), '') AS added,
    coalesce(array_to_string([n FOR n IN previous IF n NOT IN names], ','), '') AS removed
FROM changes
