-- The fact's sums and exactly rounded ratios at each grain that a dashboard shows.
SELECT
    *,
    ((200 * spend + leads)::HUGEINT // nullif(2 * leads, 0) * 0.01)::DECIMAL(22, 2) AS cpl,
    ((2000000::HUGEINT * clicks + impressions) // nullif(2 * impressions, 0) * 0.0001)::DECIMAL(26, 4)
        AS ctr_pct
FROM (
    SELECT
        concat_ws(
            ' ',
            if(grouping(month) = 0, 'month', NULL), if(grouping(office) = 0, 'office', NULL),
            if(grouping(platform) = 0, 'platform', NULL), if(grouping(campaign_id) = 0, 'campaign', NULL)
        ) AS grain,
        month, office, platform, campaign_id,
        count(DISTINCT (platform, campaign_id)) FILTER (campaign_id IS NOT NULL) AS campaigns,
        sum(spend)::DECIMAL(22, 2) AS spend,
        sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks,
        sum(leads)::BIGINT AS leads
    FROM spend_with_month
    GROUP BY GROUPING SETS (ROLLUP (month, office, platform), (platform), (platform, campaign_id))
    HAVING count(*) > 0
)
