-- The elements of every good page. Their JSON text is left out, as its spelling is open.
SELECT
    response_id, position::INT AS position, account_id,
    if(json_type(e, '$.campaign_id') = 'VARCHAR', e ->> '$.campaign_id', NULL) AS campaign_id,
    if(json_type(e, '$.ad_id') = 'VARCHAR', e ->> '$.ad_id', NULL) AS ad_id,
    if(json_type(e, '$.date_start') = 'VARCHAR', e ->> '$.date_start', NULL) AS date_start,
    if(json_type(e, '$.spend') = 'VARCHAR', e ->> '$.spend', NULL) AS spend
FROM (
    SELECT
        response_id, account_id,
        unnest(document -> '$.data[*]') AS e,
        generate_subscripts(document -> '$.data[*]', 1) AS position
    FROM api_replies
    WHERE http_status = 200 AND json_type(document, '$.data') = 'ARRAY'
)
