SELECT platform, campaign_id, campaign_name, spend, impressions, clicks, leads, cpl, ctr_pct
FROM spend_totals
LEFT JOIN dim_campaign USING (platform, campaign_id)
WHERE grain = 'platform campaign'
