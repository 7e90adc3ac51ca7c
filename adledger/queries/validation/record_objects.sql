-- The archived records whose payload is a well-formed JSON object.
SELECT * EXCLUDE (payload), try_cast(payload AS JSON) AS document
FROM archive_records
WHERE json_type(try_cast(payload AS JSON)) = 'OBJECT'
