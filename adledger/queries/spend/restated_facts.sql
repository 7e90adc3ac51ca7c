-- The fact rows of the next load that come in time.
SELECT f.* EXCLUDE (is_next), TIMESTAMPTZ '2026-04-01 02:00:00+00' AS updated_at
FROM load_facts f
LEFT JOIN (SELECT platform, max(date) - 7 AS cutoff FROM raw_ads GROUP BY ALL) USING (platform)
WHERE is_next AND (cutoff IS NULL OR date >= cutoff)
