-- Every lead is linked with the first lead of its phone and of its email, and links are closed over.
WITH RECURSIVE ranked AS (
    SELECT *, row_number() OVER (ORDER BY created_at, lead_id) AS arrival FROM stg_crm_leads
),
spokes AS (
    SELECT arrival AS a, min(arrival) OVER (PARTITION BY phone) AS b FROM ranked WHERE phone IS NOT NULL
    UNION
    SELECT arrival, min(arrival) OVER (PARTITION BY email) FROM ranked WHERE email IS NOT NULL
),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached (origin, arrival) AS (
    SELECT arrival, arrival FROM ranked
    UNION
    SELECT origin, b FROM reached JOIN links ON a = arrival WHERE origin < b
)
SELECT
    member.lead_id,
    survivor.lead_id AS person_id,
    member.lead_id = survivor.lead_id AS is_survivor,
    count(*) OVER (PARTITION BY survivor.lead_id) AS lead_count
FROM (SELECT arrival, min(origin) AS origin FROM reached GROUP BY ALL) grouped
JOIN ranked member ON member.arrival = grouped.arrival
JOIN ranked survivor ON survivor.arrival = grouped.origin
