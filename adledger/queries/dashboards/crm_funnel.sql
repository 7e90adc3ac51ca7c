SELECT
    month, office, source_type,
    count(*) AS created,
    count(*) FILTER (contracts > 0 OR first_contact_at IS NOT NULL) AS contacted,
    count(*) FILTER (contracts > 0) AS signed,
    contacted / created AS contact_rate,
    signed / nullif(contacted, 0) AS sign_rate
FROM person_outcomes
GROUP BY month, office, source_type
