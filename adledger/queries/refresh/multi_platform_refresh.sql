WITH cutoffs AS (
    SELECT
        platform, run_day,
        (SELECT max(date) - 7 FROM batch_facts f WHERE f.platform = d.platform AND f.run_day < d.run_day)
            AS cutoff
    FROM (SELECT DISTINCT platform, run_day FROM batch_facts) d
)
SELECT * EXCLUDE (account_id, run_day, cutoff)
FROM batch_facts
JOIN cutoffs USING (platform, run_day)
WHERE cutoff IS NULL OR date >= cutoff
QUALIFY row_number() OVER (
    PARTITION BY date, platform, campaign_id, ad_set_id ORDER BY updated_at DESC, account_id DESC
) = 1
