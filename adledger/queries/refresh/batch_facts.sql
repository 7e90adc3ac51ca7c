-- The fact rows that each accepted batch states.
SELECT
    * EXCLUDE (account_id, extracted_at),
    ((200 * spend + leads)::HUGEINT // nullif(2 * leads, 0) * 0.01)::DECIMAL(22, 2) AS cpl,
    ((2000000::HUGEINT * clicks + impressions) // nullif(2 * impressions, 0) * 0.0001)::DECIMAL(26, 4)
        AS ctr_pct,
    extracted_at AS updated_at,
    account_id,
    (extracted_at AT TIME ZONE 'UTC')::DATE AS run_day
FROM (
    SELECT
        account_id, extracted_at, date, platform, campaign_id, campaign_name, ad_set_id,
        if(split_part(campaign_name, '_', 3) IN ('HCM', 'HN', 'DN'),
           split_part(campaign_name, '_', 3), 'UNKNOWN') AS office,
        sum(round(spend, 2))::DECIMAL(22, 2) AS spend,
        sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks,
        sum(leads)::BIGINT AS leads
    FROM typed_records
    JOIN batch_verdicts USING (platform, account_id, extracted_at)
    WHERE accepted
    GROUP BY ALL
)
