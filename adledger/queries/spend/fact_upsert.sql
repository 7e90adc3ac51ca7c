SELECT * REPLACE (TIMESTAMPTZ '2026-03-31 02:00:00+00' AS updated_at)
FROM fct_ad_spend stored
WHERE NOT EXISTS (
    FROM restated_facts restated
    WHERE restated.date IS NOT DISTINCT FROM stored.date
      AND restated.platform = stored.platform
      AND restated.campaign_id IS NOT DISTINCT FROM stored.campaign_id
      AND restated.ad_set_id = stored.ad_set_id
)
UNION ALL
SELECT * FROM restated_facts
