SELECT
    office, month,
    count(*) AS leads,
    count(*) FILTER (source_type = 'organic') AS unattributed,
    100 * unattributed / leads AS unattributed_pct
FROM person_outcomes
GROUP BY office, month
